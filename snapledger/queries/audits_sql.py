"""DuckDB reference SQL for the audit queries."""

from snapledger.queries import common_sql as sql

SIZE_GUARD = f"""WITH {sql.SNAPSHOT_CTES}
SELECT file_date AS snapshot_date, n_clean AS clean_rows, (FROM row_limit) AS max_rows, sound AS ok,
    n_clean <= 12000 AS ok_fixed,
    NOT sound OR lag(readable AND NOT sound, 1, false) OVER (ORDER BY file_date) AS blocked
FROM chosen QUALIFY readable"""

SNAPSHOT_TIMELINE = f"""WITH {sql.SNAPSHOT_CTES},
sizes AS (
    SELECT d.file_id, d.file_date AS snapshot_date, nth, age,
        (SELECT count(*) FROM archive_rows r WHERE r.file_id = d.file_id) AS raw_rows,
        (SELECT count(*) FROM clean c WHERE c.file_id = d.file_id) AS clean_rows,
        (SELECT count(DISTINCT program_id) FROM clean c WHERE c.file_id = d.file_id) AS n_programs
    FROM dated d LEFT JOIN snapshots USING (file_id) WHERE d.readable)
SELECT s.* EXCLUDE (nth, age), s.nth NOT NULL AS is_snapshot, s.age IS NOT DISTINCT FROM 1 AS is_latest,
    s.n_programs - p.n_programs AS growth
FROM sizes s LEFT JOIN sizes p ON p.nth = s.nth - 1"""

_WATCHED_VALUES = ", ".join(sql.as_text("c", name) for name in sql.WATCHED_COLUMNS)

DUPLICATE_AUDIT = f"""WITH {sql.PAIR_CTES},
sides AS (SELECT run_date, unnest(['current', 'previous']) AS side, unnest([new_id, old_id]) AS file_id FROM pairs),
repeated AS (
    SELECT run_date, side, program_id, count(*) AS copies, count(DISTINCT [{_WATCHED_VALUES}]) AS variants
    FROM sides JOIN clean c USING (file_id) JOIN pair_sides USING (run_date, program_id)
    WHERE old NOT NULL AND new NOT NULL GROUP BY ALL HAVING copies > 1)
SELECT run_date, side, count(copies) AS n_codes, coalesce(sum(copies), 0)::BIGINT AS n_rows,
    coalesce(max(copies), 0) AS max_copies, count(*) FILTER (variants > 1) AS n_conflicting
FROM sides LEFT JOIN repeated USING (run_date, side) GROUP BY ALL"""

KEY_RECONCILIATION = f"""WITH {sql.PAIR_CTES},
codes AS (
    SELECT run_date, program_id, count(*) FILTER (file_id = old_id) AS o, count(*) FILTER (file_id = new_id) AS n
    FROM pairs JOIN clean ON file_id IN (old_id, new_id) GROUP BY ALL)
SELECT run_date, previous_date, count(*) FILTER (o > 0) AS n_previous, count(*) FILTER (n > 0) AS n_current,
    count(*) FILTER (n = 0) AS n_only_previous, count(*) FILTER (o = 0) AS n_only_current,
    count(*) FILTER (o * n > 0) AS n_both,
    coalesce(sum(o) FILTER (n > 0), 0)::BIGINT AS surviving_rows_previous,
    coalesce(sum(n) FILTER (o > 0), 0)::BIGINT AS surviving_rows_current
FROM pairs LEFT JOIN codes USING (run_date) GROUP BY ALL"""

REJECTED_ROWS = f"""WITH judged AS (
    SELECT *, CASE WHEN file_id NOT IN (SELECT file_id FROM archive_files WHERE readable) THEN 'no_file'
        WHEN row_number() OVER (PARTITION BY file_id ORDER BY row_pos DESC) <= 2 THEN 'notice'
        WHEN {sql.whole("program_code")} IS NULL THEN 'bad_code' END AS reason
    FROM archive_rows),
kept AS (FROM judged WHERE reason IS NULL)
SELECT file_id, row_pos, reason, true AS dropped, program_code AS cell FROM judged WHERE reason NOT NULL
UNION ALL SELECT file_id, row_pos, 'bad_tuition', false, tuition FROM kept
    WHERE {sql.trimmed("tuition")} <> '' AND {sql.number("tuition")} IS NULL
UNION ALL SELECT file_id, row_pos, 'bad_date', false, registered_on FROM kept
    WHERE {sql.trimmed("registered_on")} <> '' AND {sql.date("registered_on")} IS NULL
UNION ALL SELECT file_id, row_pos, 'no_credits', false, NULL FROM kept WHERE credits IS NULL"""

_SHEET_COLUMNS = ["program_code", *sql.ATTRIBUTE_COLUMNS]

COLUMN_PROFILE = f"""WITH {sql.SNAPSHOT_CTES},
cells AS (
    SELECT file_id, row_pos, unnest({_SHEET_COLUMNS}) AS column_name,
        unnest([{", ".join(f"{name}::VARCHAR" for name in _SHEET_COLUMNS)}]) AS cell
    FROM archive_files LEFT JOIN body USING (file_id) WHERE readable)
SELECT file_id, column_name, count(row_pos) AS n_rows, count(row_pos) - count(cell) AS n_null,
    count(*) FILTER ({sql.trimmed("cell")} = '') AS n_blank, count(DISTINCT cell) AS n_distinct,
    max(length(cell))::INT AS max_length
FROM cells GROUP BY ALL"""

_ONLY_CASE_OR_WHITESPACE_DIFFERS = " AND ".join(
    f"(NOT {sql.differs(name)} OR {sql.normalized(f'old.{name}')} IS NOT DISTINCT FROM {sql.normalized(f'new.{name}')})"
    for name in ("modality", "municipality", "study_level")
)

FORMAT_NOISE_AUDIT = f"""WITH {sql.PAIR_CTES},
common AS (FROM pair_sides WHERE old NOT NULL AND new NOT NULL)
SELECT run_date, count(program_id) AS n_common, count(change_type) AS n_modified,
    count(change_type) FILTER (NOT {sql.differs("credits")} AND NOT {sql.differs("tuition")} AND {_ONLY_CASE_OR_WHITESPACE_DIFFERS})
        AS n_spelling_only,
    count(*) FILTER (change_type IS NULL AND coalesce(old.raw_tuition, '') <> coalesce(new.raw_tuition, '')
        AND NOT list_contains(absent, 'tuition')) AS n_format_only
FROM (SELECT run_date FROM pairs) LEFT JOIN common USING (run_date) GROUP BY ALL"""

DIFF_RULE_COMPARISON = f"""WITH {sql.PAIR_CTES},
credit_sets AS (
    SELECT run_date, program_id, coalesce(list(credits) FILTER (file_id = old_id), []) AS o,
        coalesce(list(credits) FILTER (file_id = new_id), []) AS n
    FROM pairs JOIN clean ON file_id IN (old_id, new_id) GROUP BY ALL)
SELECT run_date, coalesce(change_type, 'none') AS current_type,
    CASE WHEN list_has_all(o, n) THEN if(list_has_all(n, o), 'none', 'removed')
        ELSE if(list_has_all(n, o), 'added', 'modified') END AS legacy_type, count(*) AS n_programs
FROM pair_sides JOIN credit_sets USING (run_date, program_id) GROUP BY ALL"""

LOOKUP_COVERAGE = f"""WITH {sql.SNAPSHOT_CTES},
fields AS (SELECT field_detailed FROM field_divisions UNION SELECT field_detailed FROM snapshot_rows),
counted AS (
    SELECT field_detailed,
        (SELECT count(DISTINCT program_id) FROM snapshot_rows r
            WHERE r.field_detailed IS NOT DISTINCT FROM f.field_detailed) AS n_programs,
        (SELECT count(*) FROM field_divisions d WHERE d.field_detailed IS NOT DISTINCT FROM f.field_detailed)
            AS n_listings,
        (SELECT count(DISTINCT division) FROM field_divisions d
            WHERE d.field_detailed IS NOT DISTINCT FROM f.field_detailed) AS n_divisions
    FROM fields f)
SELECT *, CASE WHEN n_listings = 0 THEN 'unlisted' WHEN n_programs = 0 THEN 'unused' WHEN n_divisions = 0 THEN 'blank'
    WHEN n_divisions > 1 THEN 'ambiguous' ELSE 'ok' END AS state
FROM counted"""
