"""Expected results of the monitoring queries, in DuckDB SQL."""

from snapledger.queries import common_sql as sql

_STORED_LEDGER_CTES = f"""{sql.LATEST_DOWNLOAD_CTES}, {sql.LEDGER_CTES},
stored AS (
    FROM (SELECT 'ledger' AS origin, change_type, row_pos, program_id, run_date, status, division, program_name,
            municipality, change_summary FROM ledgers
        UNION ALL SELECT 'run', change_type, row_pos, program_id, run_date, status, division, program_name,
            municipality, change_summary FROM today_entries)
    QUALIFY program_id IS NULL OR run_date IS NULL
        OR row_number() OVER (PARTITION BY change_type, program_id, run_date ORDER BY origin DESC, row_pos DESC) = 1)"""

RUN_MONITOR = f"WITH {_STORED_LEDGER_CTES} SELECT * FROM stored"

RUN_MONITOR_RESTART = f"""WITH {_STORED_LEDGER_CTES}
SELECT change_type, run_date, count(*) AS n_rows, count(DISTINCT program_id) AS n_programs,
    count(*) FILTER (division = 'Sin clasificar') AS n_unclassified
FROM stored GROUP BY ALL"""

RUN_AND_REPORT = f"""WITH {_STORED_LEDGER_CTES},
predecessor AS (FROM chosen WHERE file_date < '2026-05-18' ORDER BY file_date DESC LIMIT 1),
figures AS (
    SELECT coalesce(division, 'Sin clasificar') AS division,
        count(division) FILTER (change_type = 'added') AS n_added,
        count(division) FILTER (change_type = 'removed') AS n_removed,
        count(DISTINCT program_id) FILTER (change_type = 'modified') AS n_modified_programs,
        count(*) FILTER (origin = 'run') AS n_this_run
    FROM stored GROUP BY 1)
SELECT *, CASE WHEN EXISTS (FROM chosen WHERE file_date = '2026-05-18' AND NOT readable) THEN 'error'
    WHEN NOT EXISTS (FROM predecessor) THEN 'baseline'
    WHEN EXISTS (FROM predecessor WHERE NOT readable) THEN 'unreadable_previous'
    WHEN NOT EXISTS (FROM today) THEN 'oversized' ELSE 'ok' END AS outcome
FROM figures WHERE n_added + n_removed + n_modified_programs + n_this_run > 0"""

RUN_DIGEST = f"""WITH {sql.LATEST_DOWNLOAD_CTES},
listed AS (
    SELECT r.*, coalesce(d.division, 'Sin clasificar') AS division, count(*) OVER (PARTITION BY change_type) AS total,
        row_number() OVER (PARTITION BY change_type ORDER BY row_pos, division_pos) AS position
    FROM today_rows r LEFT JOIN divisions d ON d.field IS NOT DISTINCT FROM r.field_detailed)
SELECT change_type, coalesce(position, 0) AS position, coalesce(total, 0) AS total,
    greatest(total - 10, 0) AS remaining, program_name, institution_name, study_level, municipality, division,
    change_summary, if(total IS NULL, 'Sin novedades este día.', NULL) AS notice
FROM (SELECT unnest(['added', 'removed', 'modified']) AS change_type)
LEFT JOIN (FROM listed WHERE position <= 10) USING (change_type)"""

DIFF_SNAPSHOTS = f"""WITH {sql.LATEST_PAIR_CTES}
SELECT change_type, row_pos, run_date, status, {sql.select_program_columns("r")},
    {", ".join(f"old.{name} AS {name}_prev" for name in sql.ATTRIBUTE_COLUMNS)}, change_summary
FROM latest_rows r"""

DIFF_HISTORY = f"""WITH {sql.HISTORY_CTES}
SELECT run_date, program_id, previous_date, change_type, row_pos, program_name, municipality, credits, tuition,
    division, status, change_summary
FROM run_entries"""

RUN_OUTCOMES = f"""WITH {sql.HISTORY_CTES},
outcomes AS (
    SELECT file_date AS run_date, lag(file_date) OVER w AS previous_date,
        CASE WHEN NOT readable THEN 'error' WHEN previous_date IS NULL THEN 'baseline'
            WHEN NOT lag(readable) OVER w THEN 'unreadable_previous'
            WHEN sound AND lag(sound) OVER w THEN 'ok' ELSE 'oversized' END AS outcome,
        if(readable, n_clean, NULL) AS n_rows
    FROM chosen WINDOW w AS (ORDER BY file_date))
SELECT o.*, {sql.COUNTS_PER_TYPE} FROM outcomes o LEFT JOIN run_rows USING (run_date) GROUP BY ALL"""

REPLAY_LATE_SNAPSHOT = f"""WITH {sql.HISTORY_CTES}, {sql.ON_TIME_HISTORY_CTES}
SELECT run_date, change_type, program_id,
    CASE WHEN b.row_pos IS NULL THEN 'inserted' WHEN a.row_pos IS NULL THEN 'deleted' ELSE 'updated' END AS action,
    b.division AS division_before, a.division AS division_after,
    b.change_summary AS summary_before, a.change_summary AS summary_after
FROM punctual_entries b FULL JOIN run_entries a USING (run_date, change_type, program_id)
WHERE b.division IS DISTINCT FROM a.division OR b.change_summary IS DISTINCT FROM a.change_summary"""

RETRACT_BAD_SNAPSHOTS = f"""WITH {sql.PAIR_CTES},
recovered AS (
    SELECT run_date, count(*)::INT AS n_withdrawn
    FROM pairs JOIN chosen ON file_date > previous_date AND file_date < run_date GROUP BY ALL)
SELECT run_date, program_id, previous_date, n_withdrawn, change_type, row_pos, division, change_summary
FROM pair_entries JOIN recovered USING (run_date)"""

_STALE_COLUMNS = ", ".join(
    f"CASE WHEN {sql.differs(name)} THEN '{name}' END" for name in sql.WATCHED_COLUMNS
)

VERIFY_LEDGER_REPLAY = f"""WITH {sql.HISTORY_CTES},
moves AS (
    SELECT program_id, NULL::DATE AS run_date, 'added' AS change_type, file_id, row_pos FROM firsts WHERE nth = 1
    UNION ALL SELECT program_id, run_date, change_type, file_id, row_pos FROM run_entries),
last_moves AS (
    SELECT file_date, moves.* FROM snapshots JOIN moves ON run_date IS NULL OR run_date <= file_date
    QUALIFY row_number() OVER (PARTITION BY file_date, program_id ORDER BY run_date DESC NULLS LAST) = 1),
rebuilt AS (
    SELECT m.file_date, m.program_id, run_date, if(change_type = 'removed', NULL, c) AS old, absent
    FROM last_moves m JOIN clean c USING (file_id, row_pos) JOIN chosen USING (file_id)),
sides AS (
    SELECT file_date, program_id, run_date, old, if(f.file_id IS NULL, NULL, f) AS new,
        list_concat(r.absent, f.absent) AS absent
    FROM rebuilt r FULL JOIN firsts f USING (file_date, program_id))
SELECT file_date AS snapshot_date, program_id,
    CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'surplus' ELSE 'stale' END AS issue,
    CASE WHEN issue = 'stale' THEN concat_ws(',', {_STALE_COLUMNS}) END AS stale_columns, run_date AS last_entry_date
FROM sides WHERE (old IS NULL) <> (new IS NULL) OR {sql.IS_MODIFIED}"""
