"""Expected results of the legacy job's queries, in DuckDB SQL."""

from snapledger.queries import common_sql as sql

_VERSION_CTES = f"""{sql.LATEST_PAIR_CTES},
gone AS (FROM earlier ANTI JOIN later USING (program_id, credits)),
fresh AS (FROM later ANTI JOIN earlier USING (program_id, credits)),
version_rows AS (
    SELECT *, program_id || '-' || credits AS version_key, (SELECT max(run_date) FROM pairs) AS run_date
    FROM (SELECT 'added' AS change_type, * FROM fresh ANTI JOIN gone USING (program_id)
        UNION ALL BY NAME SELECT 'removed' AS change_type, * FROM gone ANTI JOIN fresh USING (program_id)
        UNION ALL BY NAME SELECT 'modified' AS change_type, g.*, l.credits AS credits_new, e.credits AS credits_prev
        FROM gone g SEMI JOIN fresh USING (program_id)
        JOIN later l USING (program_id) JOIN earlier e USING (program_id)))"""
_VERSION_COLUMNS = "row_pos, program_id, credits, program_name"

DIFF_BY_VERSION = f"""WITH {_VERSION_CTES}
SELECT change_type, run_date, row_pos, version_key, {sql.select_program_columns("v")}, credits_new, credits_prev
FROM version_rows v"""

VERSION_ANTI_JOIN = f"""WITH {_VERSION_CTES}
SELECT 'added' AS change_type, {_VERSION_COLUMNS} FROM fresh UNION ALL SELECT 'removed', {_VERSION_COLUMNS} FROM gone"""

VERSION_MODIFIED = f"""WITH {_VERSION_CTES}
SELECT 'modified' AS change_type, {_VERSION_COLUMNS} FROM gone SEMI JOIN fresh USING (program_id)"""

ATTACH_VERSIONS = f"""WITH {_VERSION_CTES}
SELECT change_type, {_VERSION_COLUMNS}, credits_new, credits_prev FROM version_rows WHERE change_type = 'modified'"""

EXCLUDE_MODIFIED = f"WITH {_VERSION_CTES} SELECT change_type, {_VERSION_COLUMNS} FROM version_rows WHERE change_type <> 'modified'"

LEGACY_RUN = f"""WITH {_VERSION_CTES}, {sql.LEGACY_CTE},
offered AS (
    SELECT 'ledger' AS origin, change_type, row_pos, version_key, program_id, run_date, program_name, division
    FROM legacy
    UNION ALL SELECT 'run', change_type, row_pos, version_key, program_id, run_date, program_name, d.division
    FROM version_rows LEFT JOIN divisions d ON d.field IS NOT DISTINCT FROM field_detailed AND division_pos = 1
    WHERE NOT EXISTS (FROM snapshots WHERE age <= 2 AND len(absent) > 0))
SELECT *, if(program_id IN (SELECT program_id FROM snapshot_rows WHERE age = 1), 'Activo', 'Inactivo') AS status
FROM offered QUALIFY row_number() OVER (PARTITION BY change_type, version_key ORDER BY origin, row_pos) = 1"""

LEDGER_INSERT_NEW = f"""WITH {sql.LEGACY_CTE}, {sql.BATCHES_CTE}
SELECT * FROM (
    SELECT 'ledger' AS origin, 0::BIGINT AS batch_seq, row_pos, change_type, version_key, program_id, run_date, division
    FROM legacy
    UNION ALL SELECT 'batch', batch_seq, row_pos, change_type,
        program_id || '-' || coalesce({sql.whole("if(change_type = 'modified', credits_prev, credits)")}, 0),
        program_id, run_date, division
    FROM batches WHERE program_id NOT NULL)
QUALIFY row_number() OVER (PARTITION BY change_type, version_key ORDER BY origin DESC, batch_seq, row_pos) = 1"""

MIGRATE_LEGACY_LEDGER = f"""WITH {sql.LEGACY_CTE}, {sql.LEDGER_CTES},
judged AS (
    SELECT *, CASE WHEN program_id IS NULL OR run_date IS NULL THEN 'invalid'
        WHEN EXISTS (FROM ledgers e WHERE e.change_type = l.change_type AND e.program_id = l.program_id
            AND e.run_date = l.run_date) THEN 'present'
        WHEN row_number() OVER (PARTITION BY change_type, program_id, run_date ORDER BY row_pos) > 1 THEN 'repeat'
        ELSE 'inserted' END AS action
    FROM legacy l)
SELECT row_pos, change_type, program_id, run_date, action, coalesce(division, 'Sin clasificar') AS division,
    CASE WHEN action = 'inserted' AND change_type = 'modified' THEN 'credits: '
        || coalesce({sql.plain(sql.number("credits_prev"))}, 'null') || ' → '
        || coalesce({sql.plain(sql.number("credits_new"))}, 'null') END AS change_summary
FROM judged"""
