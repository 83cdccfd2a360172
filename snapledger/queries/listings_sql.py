"""Expected results of the listing queries, in DuckDB SQL."""

from snapledger.queries import common_sql as sql

_ADDED_REMOVED_COLUMNS = """obtained_on program_code program_name institution_name study_level sector modality department municipality
    credits tuition periodicity registered_on field_broad division""".split()
_MODIFIED_COLUMNS = """obtained_on change_summary program_code program_name institution_name study_level sector modality
    modality_prev department credits credits_prev tuition tuition_prev registered_on division""".split()


def _display_expr(name: str) -> str:
    if name == "obtained_on":
        return "coalesce(l.run_date::VARCHAR, '')"
    is_numeric = name.startswith(("program_code", "credits", "tuition"))
    return sql.displayed(f"l.{name}") if is_numeric else f"coalesce(l.{name}, '')"


def listing_value_expr(name: str) -> str:
    """Build the SQL for a column's display value in ledger entry ``l``, or NULL if its listing lacks the column."""
    modified_expr, added_removed_expr = (
        _display_expr(name) if name in columns else "NULL"
        for columns in (_MODIFIED_COLUMNS, _ADDED_REMOVED_COLUMNS)
    )
    return f"if(change_type = 'modified', {modified_expr}, {added_removed_expr})"


_SEARCHABLE_TEXT = f"""lower(if(change_type = 'modified', concat_ws(' ', {", ".join(map(_display_expr, _MODIFIED_COLUMNS))}),
    concat_ws(' ', {", ".join(map(_display_expr, _ADDED_REMOVED_COLUMNS))})))"""
_COMMON_FACETS = ("study_level", "sector", "division", "department")
_FACET_PREDICATE = " AND ".join(
    [
        *[
            f"(nullif(v.{name}, '') IS NULL OR v.{name} = l.{name})"
            for name in _COMMON_FACETS
        ],
        "(nullif(v.modality, '') IS NULL OR v.modality = l.modality OR change_type = 'modified')",
        "(v.run_date IS NULL OR v.run_date = l.run_date)",
    ]
)
VIEW_PREDICATE = f"""{_FACET_PREDICATE} AND contains({_SEARCHABLE_TEXT}, lower(coalesce(search_text, '')))
    AND (change_type <> 'modified' OR nullif(changed_field, '') IS NULL
        OR starts_with(change_summary, changed_field))"""
_VIEW_LEDGER_JOIN = "listing_views v JOIN ledgers l USING (change_type)"

FACET_FILTER = f"WITH {sql.LEDGER_CTES} SELECT view_id, row_pos, program_id, l.run_date FROM {_VIEW_LEDGER_JOIN} WHERE {_FACET_PREDICATE}"

TEXT_SEARCH = f"""WITH {sql.LEDGER_CTES}
SELECT view_id, row_pos, program_id, instr({_SEARCHABLE_TEXT}, lower(search_text))::INT AS match_at
FROM {_VIEW_LEDGER_JOIN} WHERE search_text <> '' AND match_at > 0"""

CHANGED_FIELD_FILTER = f"""WITH {sql.LEDGER_CTES}
SELECT view_id, row_pos, program_id, change_summary, starts_with(change_summary, changed_field) AS is_first
FROM {_VIEW_LEDGER_JOIN}
WHERE change_type = 'modified' AND changed_field <> ''
    AND (is_first OR contains(change_summary, ' | ' || changed_field))"""

MATCH_COUNT = f"""WITH {sql.LEDGER_CTES}
SELECT view_id, count(row_pos) FILTER ({VIEW_PREDICATE}) AS n_shown, count(row_pos) AS n_total
FROM listing_views v LEFT JOIN ledgers l USING (change_type) GROUP BY view_id"""


def _display_or_dash_expr(name: str) -> str:
    return f"coalesce(nullif({_display_expr(name)}, ''), '—')"


FORMATTED_LISTING = f"""WITH {sql.LEDGER_CTES}
SELECT view_id, row_pos,
    row_number() OVER (PARTITION BY view_id ORDER BY l.run_date DESC NULLS LAST, row_pos) AS position,
    {", ".join(f"{_display_or_dash_expr(name)} AS {name}" for name in _ADDED_REMOVED_COLUMNS[:4])},
    if(change_type = 'modified', {sql.format_grouped(_display_expr("credits"))}, {_display_or_dash_expr("credits")}) AS credits,
    {sql.format_grouped(_display_expr("tuition"))} AS tuition, {_display_or_dash_expr("division")} AS division
FROM {_VIEW_LEDGER_JOIN} WHERE {VIEW_PREDICATE}"""

FACET_VALUES = f"""WITH {sql.LEDGER_CTES},
cells AS (
    SELECT change_type,
        unnest(['study_level', 'sector', 'division', 'department', 'run_date',
            if(change_type = 'modified', 'first_field', 'modality')]) AS facet,
        unnest([study_level, sector, division, department, coalesce(run_date::VARCHAR, ''),
            if(change_type = 'modified', first_field, modality)]) AS value
    FROM ledgers)
SELECT *, if(facet = 'run_date', row_number() OVER (w ORDER BY value DESC),
    row_number() OVER (w ORDER BY value)) AS position
FROM (SELECT DISTINCT * FROM cells WHERE value NOT NULL) WINDOW w AS (PARTITION BY change_type, facet)"""

SORT_BY_COLUMN = f"""WITH {sql.LEDGER_CTES}
SELECT change_type, row_pos, {_display_expr("tuition")} AS tuition_text,
    row_number() OVER (w ORDER BY tuition_text DESC, run_date DESC NULLS LAST, row_pos) AS text_position,
    row_number() OVER (w ORDER BY {sql.money("tuition")} NULLS LAST, run_date DESC NULLS LAST, row_pos)
        AS value_position
FROM ledgers l WINDOW w AS (PARTITION BY change_type)"""
