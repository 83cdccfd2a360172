"""DuckDB reference SQL for the archive queries."""

from snapledger.queries import common_sql as sql

_FILES_CTES = f"""
listing AS (
    SELECT 'archive' AS source, '' AS folder, file_id, file_name, arrived_at FROM archive_files
    UNION ALL SELECT 'workbooks', folder, workbook_id, file_name, arrived_at FROM workbooks),
files AS (
    FROM (SELECT *, {sql.FILE_DATE} AS snapshot_date, {sql.FILE_SUFFIX} AS suffix FROM listing)
    WHERE snapshot_date NOT NULL)"""

SNAPSHOT_CATALOG = f"""WITH {_FILES_CTES}
SELECT source, file_id, snapshot_date,
    (row_number() OVER (PARTITION BY source, folder, snapshot_date ORDER BY suffix, file_id))::INT AS revision,
    revision = count(*) OVER (PARTITION BY source, folder, snapshot_date) AS is_chosen,
    EXISTS (FROM files g WHERE g.source = f.source AND g.folder = f.folder AND g.snapshot_date > f.snapshot_date
        AND g.arrived_at < f.arrived_at) AS is_late
FROM files f"""

PREVIOUS_SNAPSHOT = f"""WITH {_FILES_CTES}
SELECT f.source, f.file_id, f.snapshot_date,
    last(g.file_id ORDER BY g.snapshot_date, g.suffix, g.file_id) AS previous_file_id,
    max(g.snapshot_date) AS previous_date, (f.snapshot_date - max(g.snapshot_date))::INT AS gap_days,
    last(g.file_id ORDER BY g.snapshot_date, g.suffix, g.file_id) FILTER (g.arrived_at <= f.arrived_at) AS known_file_id
FROM files f LEFT JOIN files g ON g.source = f.source AND g.folder = f.folder AND g.snapshot_date < f.snapshot_date
GROUP BY 1, 2, 3"""

ARCHIVE_SNAPSHOT = f"""WITH {sql.SNAPSHOT_CTES},
placed AS (
    SELECT file_date AS snapshot_date,
        (row_number() OVER (PARTITION BY file_date ORDER BY arrived_at, file_id))::INT AS revision, file_id
    FROM dated WHERE readable)
SELECT p.*, count(row_pos) AS n_rows, count(DISTINCT program_code) AS n_codes,
    coalesce(sum(length(program_name)), 0)::BIGINT AS name_chars
FROM placed p LEFT JOIN archive_rows USING (file_id) GROUP BY ALL"""

SCOPE_FILTER = f"WITH {sql.LATEST_DOWNLOAD_CTES} SELECT row_pos, {sql.select_program_columns('download')} FROM download"

NORMALIZE_SNAPSHOT = f"""WITH {sql.SNAPSHOT_CTES}
SELECT file_date AS snapshot_date, row_pos, {sql.select_program_columns("clean")} FROM clean JOIN chosen USING (file_id)
WHERE readable"""

ENRICH_LOOKUP = f"""WITH {sql.LOOKUP_CTES}, {sql.SNAPSHOT_CTES}
SELECT file_date AS snapshot_date, row_pos, coalesce(division_pos, 1)::INT AS division_pos, program_id, field_detailed,
    coalesce(division, 'Sin clasificar') AS division
FROM snapshot_rows LEFT JOIN divisions ON field IS NOT DISTINCT FROM field_detailed"""

CURRENT_CATALOG_MERGE = f"""WITH {sql.SNAPSHOT_CTES}
SELECT {sql.select_program_columns("f")}, min(f.file_date) OVER w AS first_seen, f.file_date AS last_seen,
    count(*) OVER w AS n_snapshots, if(f.age = 1, 'Activo', 'Inactivo') AS status, s.file_date AS inactive_since
FROM firsts f LEFT JOIN snapshots s ON s.nth = f.nth + 1
WINDOW w AS (PARTITION BY program_id) QUALIFY f.nth = max(f.nth) OVER w"""

CATALOG_AS_OF = f"""WITH {sql.LOOKUP_CTES}, {sql.SNAPSHOT_CTES},
months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(file_date)), max(file_date), INTERVAL 1 MONTH)))
        AS month_end
    FROM snapshots),
in_force AS (SELECT month_end, max(file_date) AS snapshot_date
    FROM months JOIN snapshots ON file_date <= month_end GROUP BY 1)
SELECT month_end, coalesce(division, 'Sin clasificar') AS division, snapshot_date, count(*) AS n_programs,
    count(DISTINCT institution_id) AS n_institutions, avg(tuition) FILTER (tuition > 0) AS mean_tuition
FROM in_force JOIN firsts ON file_date = snapshot_date
LEFT JOIN divisions ON field IS NOT DISTINCT FROM field_detailed AND is_last
GROUP BY 1, 2, 3"""
