"""DuckDB SQL shared by the ``*_sql`` modules: cell parsing expressions and CTEs that derive changes from raw rows.

It favours readability over performance, and deliberately uses different approaches from the Spark implementation.
"""

_PROGRAM_SELECT_LIST = """institution_id, institution_name, sector, department, municipality, program_id, program_name, modality,
    credits, duration_periods, periodicity, tuition, admission_periodicity, registered_on, field_broad, field_narrow,
    field_detailed, knowledge_core, study_level"""
PROGRAM_COLUMNS = _PROGRAM_SELECT_LIST.replace(",", " ").split()
ATTRIBUTE_COLUMNS = [name for name in PROGRAM_COLUMNS if name != "program_id"]
WATCHED_COLUMNS = ["modality", "credits", "tuition", "municipality", "study_level"]


def select_program_columns(qualifier: str) -> str:
    """Build a select list of the programme columns, qualified by a table or struct name."""
    return ", ".join(f"{qualifier}.{name}" for name in PROGRAM_COLUMNS)


def trimmed(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def normalized(expr: str) -> str:
    """Return SQL that trims and lowercases a string, yielding null if the result is empty."""
    return f"nullif(lower({trimmed(expr)}), '')"


def number(expr: str) -> str:
    """Return SQL that parses a string as a decimal, yielding null if it is invalid."""
    numeric_text = (
        rf"regexp_extract({trimmed(expr)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    return f"try_cast({numeric_text} AS DECIMAL(30, 15))"


def whole(expr: str) -> str:
    """Return SQL that parses a string as an integer, truncating toward zero."""
    return f"trunc({number(expr)})::BIGINT"


def money(expr: str) -> str:
    """Return SQL that parses a string as a decimal rounded to two places."""
    return f"round({number(expr)}, 2)::DECIMAL(18, 2)"


def date(expr: str) -> str:
    """Return SQL that parses a string as a date, yielding null if it is invalid."""
    text = rf"regexp_replace({trimmed(expr)}, '^(\d\d?/\d\d?/)(\d\d)$', '\120\2')"
    matched_text = rf"regexp_extract({text}, '^(\d{{4}}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?|\d\d?/\d\d?/\d{{4}})$')"
    return f"try_strptime({matched_text}, ['%Y-%m-%d', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S'])::DATE"


def plain(decimal_expr: str) -> str:
    """Return SQL that formats a decimal without trailing zeros. The decimal must have a non-zero scale."""
    return rf"regexp_replace(({decimal_expr})::VARCHAR, '\.?0*$', '')"


def as_text(qualifier: str, name: str) -> str:
    """Return SQL that casts a column of a cleaned row to a string."""
    return (
        plain(f"{qualifier}.tuition")
        if name == "tuition"
        else f"nullif({qualifier}.{name}::VARCHAR, '')"
    )


def differs(name: str) -> str:
    """Return a SQL predicate for whether a column differs between ``old`` and ``new`` and is not in ``absent``."""
    return f"({as_text('old', name)} IS DISTINCT FROM {as_text('new', name)} AND NOT list_contains(absent, '{name}'))"


def _summary_fragment(name: str) -> str:
    old, new = (
        f"coalesce(nullif({trimmed(as_text(side, name))}, ''), 'null')"
        for side in ("old", "new")
    )
    return f"CASE WHEN {differs(name)} AND {old} <> {new} THEN '{name}: ' || {old} || ' → ' || {new} END"


def displayed(expr: str) -> str:
    """Return SQL that formats a numeric string for listings, dropping an all-zero fraction; null becomes empty."""
    return rf"regexp_replace(coalesce({expr}, ''), '^(\d+)\.0+$', '\1')"


def format_grouped(expr: str) -> str:
    """Return SQL that formats a numeric string in Colombian style: dots for thousands and a decimal comma."""
    rounded = f"round({number(expr)}, 3)"
    integer_part = f"replace(format('{{:,}}', trunc(abs({rounded}))::BIGINT), ',', '.')"
    fraction = f"rtrim(rtrim(',' || split_part({rounded}::VARCHAR, '.', 2), '0'), ',')"
    return f"coalesce(if({rounded} < 0, '-', '') || {integer_part} || {fraction}, nullif({expr}, ''), '—')"


IS_MODIFIED = f"({' OR '.join(map(differs, WATCHED_COLUMNS))})"
CHANGE_SUMMARY = f"""coalesce(
    nullif(concat_ws(' | ', {", ".join(map(_summary_fragment, WATCHED_COLUMNS))}), ''), 'Cambio en otros campos')"""
FILE_DATE = date(
    r"replace(regexp_extract(file_name, '^Programas postgrado (\d\d-\d\d-(\d\d|\d{4}))(__\d{6})?\.xlsx$', 1), '-', '/')"
)
FILE_SUFFIX = (
    r"coalesce(try_cast(regexp_extract(file_name, '__(\d{6})\.xlsx$', 1) AS INT), -1)"
)
COUNTS_PER_TYPE = ", ".join(
    f"count(*) FILTER (change_type = '{name}') AS n_{name}"
    for name in ("added", "removed", "modified")
)
_CLEANED_SELECT_LIST = f"""* REPLACE (coalesce(credits, 0) AS credits, {money("tuition")} AS tuition,
    {date("registered_on")} AS registered_on), {whole("program_code")} AS program_id, tuition AS raw_tuition"""


def build_comparison_ctes(name: str, runs: str, rows: str) -> str:
    """Build CTEs that diff ``rows`` for each of ``runs``: ``<name>_sides``, ``<name>_rows`` and ``<name>_entries``."""
    return f"""
{name}_firsts AS (FROM {rows} QUALIFY row_number() OVER (PARTITION BY file_id, program_id ORDER BY row_pos) = 1),
{name}_joined AS (
    SELECT r.*, k.program_id, if(o.file_id IS NULL, NULL, o) AS old, if(n.file_id IS NULL, NULL, n) AS new
    FROM {runs} r
    JOIN (SELECT DISTINCT run_date, program_id FROM {runs} JOIN {rows} ON file_id IN (old_id, new_id)) k
        USING (run_date)
    LEFT JOIN {name}_firsts o ON o.file_id = r.old_id AND o.program_id = k.program_id
    LEFT JOIN {name}_firsts n ON n.file_id = r.new_id AND n.program_id = k.program_id),
{name}_sides AS MATERIALIZED (
    SELECT *, CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN {IS_MODIFIED} THEN 'modified' END
            AS change_type,
        CASE WHEN change_type = 'modified' THEN {CHANGE_SUMMARY} END AS change_summary,
        if(change_type = 'removed', 'Inactivo', 'Activo') AS status
    FROM {name}_joined),
{name}_rows AS (
    SELECT s.run_date, s.previous_date, s.change_type, s.change_summary, s.status,
        if(s.change_type = 'modified', s.old, NULL) AS old, c.*
    FROM {name}_sides s JOIN {rows} c
        ON c.program_id = s.program_id AND c.file_id = if(s.change_type = 'removed', s.old_id, s.new_id)
    WHERE s.change_type IN ('added', 'removed') OR (s.change_type = 'modified' AND c.row_pos = s.new.row_pos)),
{name}_entries AS (
    SELECT r.*, coalesce(d.division, 'Sin clasificar') AS division
    FROM {name}_rows r LEFT JOIN divisions d ON d.field IS NOT DISTINCT FROM r.field_detailed AND d.is_last
    QUALIFY row_number() OVER (PARTITION BY run_date, program_id ORDER BY row_pos DESC) = 1)"""


LOOKUP_CTES = """
divisions AS (
    SELECT field_detailed AS field, division,
        row_number() OVER (PARTITION BY field_detailed ORDER BY min(row_pos)) AS division_pos,
        row_number() OVER (PARTITION BY field_detailed ORDER BY min(row_pos) DESC) = 1 AS is_last
    FROM field_divisions GROUP BY field_detailed, division)"""

SNAPSHOT_CTES = f"""
dated AS (FROM (SELECT *, {FILE_DATE} AS file_date, {FILE_SUFFIX} AS suffix FROM archive_files)
    WHERE file_date NOT NULL),
body AS (FROM archive_rows QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY row_pos DESC) > 2),
clean AS MATERIALIZED (FROM (SELECT {_CLEANED_SELECT_LIST} FROM body) WHERE program_id NOT NULL),
sized AS (
    SELECT file_id, file_date, readable, coalesce(absent_columns, []) AS absent,
        (SELECT count(*) FROM clean WHERE clean.file_id = dated.file_id) AS n_clean
    FROM dated QUALIFY row_number() OVER (PARTITION BY file_date ORDER BY suffix DESC, file_id DESC) = 1),
row_limit AS (SELECT arg_min(n_clean, file_date) * 14 // 10 AS max_rows FROM sized WHERE readable),
chosen AS (SELECT *, readable AND n_clean <= (FROM row_limit) AS sound FROM sized),
snapshots AS (
    SELECT *, row_number() OVER (ORDER BY file_date) AS nth, row_number() OVER (ORDER BY file_date DESC) AS age
    FROM chosen WHERE sound),
snapshot_rows AS (SELECT file_date, nth, age, absent, clean.* FROM clean JOIN snapshots USING (file_id)),
firsts AS (FROM snapshot_rows QUALIFY row_number() OVER (PARTITION BY file_id, program_id ORDER BY row_pos) = 1)"""


def select_consecutive_runs(files: str) -> str:
    """Return SQL that selects one run per pair of consecutive ``files`` where both are valid."""
    return f"""
    SELECT file_date AS run_date, lag(file_date) OVER w AS previous_date, lag(file_id) OVER w AS old_id,
        file_id AS new_id, list_concat(absent, lag(absent) OVER w) AS absent
    FROM {files} WINDOW w AS (ORDER BY file_date) QUALIFY sound AND lag(sound) OVER w"""


PAIR_CTES = f"{LOOKUP_CTES}, {SNAPSHOT_CTES}, pairs AS ({select_consecutive_runs('snapshots')}), {build_comparison_ctes('pair', 'pairs', 'clean')}"
HISTORY_CTES = f"{LOOKUP_CTES}, {SNAPSHOT_CTES}, runs AS ({select_consecutive_runs('chosen')}), {build_comparison_ctes('run', 'runs', 'clean')}"

LATEST_PAIR_CTES = f"""{PAIR_CTES},
later AS (FROM snapshot_rows WHERE age = 1 AND nth > 1),
earlier AS (FROM snapshot_rows WHERE age = 2),
latest_sides AS (FROM pair_sides WHERE run_date = (SELECT max(run_date) FROM pairs)),
latest_rows AS (FROM pair_rows WHERE run_date = (SELECT max(run_date) FROM pairs))"""

ON_TIME_HISTORY_CTES = f"""
punctual AS (
    SELECT file_id, file_date, coalesce(absent_columns, []) AS absent,
        readable AND (SELECT count(*) FROM clean WHERE clean.file_id = f.file_id) <= (FROM row_limit) AS sound
    FROM dated f WHERE NOT EXISTS (FROM dated g WHERE g.file_date > f.file_date AND g.arrived_at < f.arrived_at)
    QUALIFY row_number() OVER (PARTITION BY file_date ORDER BY suffix DESC, file_id DESC) = 1),
punctual_runs AS ({select_consecutive_runs("punctual")}), {build_comparison_ctes("punctual", "punctual_runs", "clean")}"""

LATEST_DOWNLOAD_CTES = f"""{LOOKUP_CTES}, {SNAPSHOT_CTES},
download AS (
    SELECT -1::BIGINT AS file_id, * EXCLUDE (institution_status, program_status, academic_level)
    FROM (SELECT {_CLEANED_SELECT_LIST} FROM (FROM portal_rows ORDER BY row_pos DESC OFFSET 2))
    WHERE program_id NOT NULL AND institution_status = 'Activo' AND program_status = 'Activo'
        AND academic_level = 'Posgrado'),
until_today AS (
    SELECT file_id, file_date, absent, sound FROM chosen WHERE file_date <= '2026-05-18'
    UNION ALL SELECT -1, DATE '2026-05-18', [], (SELECT count(*) FROM download) <= (FROM row_limit)
    WHERE NOT EXISTS (FROM chosen WHERE file_date = '2026-05-18')),
today AS (FROM ({select_consecutive_runs("until_today")}) WHERE run_date = '2026-05-18'),
with_download AS (FROM clean UNION ALL BY NAME FROM download), {build_comparison_ctes("today", "today", "with_download")}"""

_SELECT_LIST_WITH_KEYS = (
    f"*, {whole('program_code')} AS program_id, {date('obtained_on')} AS run_date"
)

LEDGER_CTES = f"""
types AS (SELECT unnest(['added', 'removed', 'modified']) AS change_type),
ledgers AS (
    SELECT {_SELECT_LIST_WITH_KEYS},
        if(change_summary <> '', {trimmed("split_part(change_summary, ':', 1)")}, 'Otro') AS first_field
    FROM (SELECT 'added' AS change_type, * FROM ledger_added
        UNION ALL BY NAME SELECT 'removed' AS change_type, * FROM ledger_removed
        UNION ALL BY NAME SELECT 'modified' AS change_type, * FROM ledger_modified)),
modifications AS (FROM ledgers WHERE change_type = 'modified')"""

BATCHES_CTE = f"batches AS (SELECT DISTINCT ON (batch_seq, row_pos) {_SELECT_LIST_WITH_KEYS} FROM ledger_batches)"
LEGACY_CTE = f"legacy AS (SELECT {_SELECT_LIST_WITH_KEYS} FROM legacy_ledger)"
