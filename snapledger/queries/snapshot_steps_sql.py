"""Expected results of the steps from raw rows to detected changes, in DuckDB SQL."""

from snapledger.queries import common_sql as sql

_WATCHED_COLUMNS = ", ".join(sql.WATCHED_COLUMNS)
_MODIFICATIONS = "latest_sides WHERE change_type = 'modified'"

DROP_FOOTER = (
    f"WITH {sql.SNAPSHOT_CTES} SELECT file_id, row_pos, program_code FROM body"
)

SELECT_REQUIRED = f"SELECT row_pos, {sql.select_program_columns('p').replace('program_id', 'program_code')} FROM portal_rows p"

CLEAN_KEY = f"""
SELECT file_id, row_pos, program_code, {sql.whole("program_code")} AS program_id FROM archive_rows
WHERE program_id NOT NULL"""

KEEP_FIRST = f"WITH {sql.SNAPSHOT_CTES} SELECT file_date AS snapshot_date, program_id, row_pos, {_WATCHED_COLUMNS} FROM firsts"

VERSION_KEY = f"""WITH {sql.SNAPSHOT_CTES}
SELECT file_date AS snapshot_date, row_pos, program_id || '-' || credits AS version_key FROM snapshot_rows"""

DISTINCT_ROWS = f"""WITH {sql.LOOKUP_CTES}, {sql.SNAPSHOT_CTES}
SELECT DISTINCT field_detailed, coalesce(division, 'Sin clasificar') AS division
FROM snapshot_rows LEFT JOIN divisions ON field IS NOT DISTINCT FROM field_detailed"""

LATEST_SNAPSHOT_SIZE = f"""WITH {sql.SNAPSHOT_CTES},
newest AS (FROM dated WHERE readable ORDER BY file_date DESC, suffix DESC, file_id DESC LIMIT 1)
SELECT max(file_date) AS snapshot_date, count(row_pos) AS n FROM newest LEFT JOIN archive_rows USING (file_id)"""

KEY_EXCEPT = f"""WITH {sql.LATEST_PAIR_CTES}
SELECT *, true AS in_current FROM (SELECT program_id FROM later EXCEPT SELECT program_id FROM earlier)
UNION ALL SELECT *, false FROM (SELECT program_id FROM earlier EXCEPT SELECT program_id FROM later)"""

KEY_INTERSECT = f"WITH {sql.LATEST_PAIR_CTES} SELECT program_id FROM later INTERSECT SELECT program_id FROM earlier"

ADDED_ROWS = f"""WITH {sql.LATEST_PAIR_CTES}
SELECT row_pos, {sql.select_program_columns("later")} FROM later ANTI JOIN earlier USING (program_id)"""

REMOVED_ROWS = f"""WITH {sql.LATEST_PAIR_CTES}
SELECT row_pos, {sql.select_program_columns("earlier")} FROM earlier ANTI JOIN later USING (program_id)"""

SURVIVING_ROWS = f"""WITH {sql.LATEST_PAIR_CTES}
SELECT 'current' AS side, row_pos, program_id, {_WATCHED_COLUMNS} FROM later SEMI JOIN earlier USING (program_id)
UNION ALL SELECT 'previous', row_pos, program_id, {_WATCHED_COLUMNS} FROM earlier SEMI JOIN later USING (program_id)"""

ALIGN_SNAPSHOTS = f"""WITH {sql.LATEST_PAIR_CTES}
SELECT * FROM (SELECT program_id, min(row_pos) AS row_pos, count(*) AS copies FROM later GROUP BY 1)
JOIN (SELECT program_id, min(row_pos) AS row_pos_prev, count(*) AS copies_prev FROM earlier GROUP BY 1)
    USING (program_id)"""

_CHANGED_COLUMN_NAMES = ", ".join(
    f"if({sql.differs(name)}, '{name}', NULL)" for name in sql.WATCHED_COLUMNS
)

CHANGED_ROWS = f"""WITH {sql.LATEST_PAIR_CTES}
SELECT program_id, concat_ws(',', {_CHANGED_COLUMN_NAMES}) AS changed_columns FROM {_MODIFICATIONS}"""

DESCRIBE_CHANGES = f"WITH {sql.LATEST_PAIR_CTES} SELECT program_id, change_summary FROM {_MODIFICATIONS}"

BEFORE_AFTER_COLUMNS = f"""WITH {sql.LATEST_PAIR_CTES}
SELECT program_id, {", ".join(f"new.{name}" for name in sql.WATCHED_COLUMNS)},
    {", ".join(f"old.{name} AS {name}_prev" for name in sql.WATCHED_COLUMNS)}
FROM {_MODIFICATIONS}"""

STATUS_FLAG = f"""WITH {sql.LATEST_PAIR_CTES}
SELECT program_id, change_type, if(program_id IN (SELECT program_id FROM later), 'Activo', 'Inactivo') AS status
FROM latest_sides WHERE change_type NOT NULL"""

STAMP_RUN = f"""WITH {sql.LATEST_PAIR_CTES}
SELECT program_id, change_type, run_date, previous_date FROM latest_sides WHERE change_type NOT NULL"""
