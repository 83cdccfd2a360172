"""DuckDB reference SQL for the ledger queries."""

from snapledger.queries import common_sql as sql

LEDGER_SCAN = f"""WITH {sql.LEDGER_CTES}
SELECT change_type, row_pos, program_id, run_date, coalesce(strftime(run_date, '%d/%m/%Y'), '') AS run_label,
    {sql.date("registered_on")} AS registered_on, {sql.whole("credits")} AS credits,
    {sql.whole("credits_prev")} AS credits_prev, {sql.money("tuition")} AS tuition,
    {sql.money("tuition_prev")} AS tuition_prev, status, division, program_name, change_summary
FROM ledgers"""

LEDGER_SINK = f"""WITH {sql.LEDGER_CTES}
SELECT change_type, row_pos, run_date, nullif(obtained_on, '') AS obtained_on, nullif(program_code, '') AS program_code,
    nullif(program_name, '') AS program_name, institution_id, nullif(institution_name, '') AS institution_name,
    nullif(department, '') AS department, nullif(municipality, '') AS municipality, nullif(credits, '') AS credits,
    nullif(tuition, '') AS tuition, nullif(division, '') AS division, nullif(change_summary, '') AS change_summary
FROM ledgers"""

LEDGER_UPSERT = f"""WITH {sql.LEDGER_CTES}, {sql.BATCHES_CTE}
SELECT origin, change_type, batch_seq, row_pos, program_id, run_date, division, tuition, change_summary
FROM (SELECT 'ledger' AS origin, 0::BIGINT AS batch_seq, * FROM ledgers
    UNION ALL BY NAME SELECT 'batch' AS origin, * FROM batches)
QUALIFY program_id IS NULL OR run_date IS NULL OR 1 = row_number() OVER (
    PARTITION BY change_type, program_id, run_date ORDER BY origin, batch_seq DESC, row_pos DESC)"""

COMPACT_LEDGER = f"""WITH {sql.LEDGER_CTES}, {sql.BATCHES_CTE},
deliveries AS (SELECT batch_seq, row_pos, count(*) AS n_copies FROM ledger_batches GROUP BY ALL)
SELECT origin, change_type, batch_seq, row_pos, n_copies, program_id, run_date, program_name, tuition, division,
    change_summary
FROM (SELECT 'ledger' AS origin, 0::BIGINT AS batch_seq, 1::BIGINT AS n_copies, * FROM ledgers
    UNION ALL BY NAME SELECT 'batch' AS origin, * FROM batches JOIN deliveries USING (batch_seq, row_pos))"""

REFRESH_STATUS = f"""WITH {sql.LEDGER_CTES}, {sql.SNAPSHOT_CTES},
refreshed AS (
    SELECT change_type, row_pos, program_id, run_date, status AS stored_status,
        if(program_id IN (SELECT program_id FROM snapshot_rows WHERE age = 1), 'Activo', 'Inactivo') AS status
    FROM ledgers)
SELECT *, status IS DISTINCT FROM stored_status AS changed FROM refreshed"""

RECLASSIFY_LEDGER = f"""WITH {sql.LEDGER_CTES}, {sql.LOOKUP_CTES}
SELECT change_type, row_pos, program_id, field_detailed, l.division AS division_before,
    coalesce(d.division, 'Sin clasificar') AS division_after
FROM ledgers l LEFT JOIN divisions d ON field IS NOT DISTINCT FROM field_detailed AND is_last
WHERE division_before IS DISTINCT FROM division_after"""

CHANGE_ROLLUP = f"""WITH {sql.LEDGER_CTES},
labelled AS (
    SELECT change_type, program_id, coalesce(year(run_date)::VARCHAR, 'N/A') AS run_year,
        coalesce(division, 'Sin clasificar') AS division, coalesce(study_level, 'N/A') AS study_level
    FROM ledgers)
SELECT run_year, division, study_level, {sql.COUNTS_PER_TYPE}, n_added - n_removed AS net,
    count(DISTINCT program_id) AS n_programs
FROM labelled GROUP BY CUBE (run_year, division, study_level) HAVING count(*) > 0"""

CHANGED_FIELD_COUNTS = f"""WITH {sql.LEDGER_CTES},
pieces AS (
    SELECT row_pos, program_id, first_field,
        unnest(split(if(change_summary <> '', change_summary, 'Otro'), ' | ')) AS piece
    FROM modifications),
named AS (SELECT DISTINCT row_pos, program_id, first_field, {sql.trimmed("split_part(piece, ':', 1)")} AS field
    FROM pieces)
SELECT field, count(*) AS n_any,
    count(*) FILTER (field = {sql.trimmed("split_part(first_field, ' | ', 1)")}) AS n_first,
    count(DISTINCT program_id) AS n_programs, row_number() OVER (ORDER BY n_any DESC, field) AS position
FROM named GROUP BY field"""

LEDGER_SEQUENCE_AUDIT = f"""WITH {sql.LEDGER_CTES},
days AS (
    SELECT program_id, run_date, list(change_type) AS kinds, lag(run_date) OVER w AS previous_date,
        list_contains(lag(kinds) OVER w, 'removed') AS was_inactive
    FROM ledgers WHERE program_id NOT NULL AND run_date NOT NULL GROUP BY 1, 2
    WINDOW w AS (PARTITION BY program_id ORDER BY run_date)),
tested AS (
    SELECT program_id, run_date, unnest([
        if(len(kinds) > list_unique(kinds), 'stored_twice', NULL), if(list_unique(kinds) > 1, 'conflict', NULL),
        if('added' IN kinds AND NOT was_inactive, 'added_while_active', NULL),
        if(list_has_any(kinds, ['removed', 'modified']) AND was_inactive, 'changed_while_inactive', NULL)]) AS issue,
        previous_date
    FROM days)
SELECT * FROM tested WHERE issue NOT NULL"""

RUN_VOLUME_ANOMALIES = f"""WITH {sql.LEDGER_CTES},
volumes AS (
    SELECT t.change_type, run_date, count(*) FILTER (l.change_type = t.change_type) AS n
    FROM types t, ledgers l WHERE run_date NOT NULL GROUP BY ALL)
SELECT *, (sum(n) OVER (PARTITION BY change_type ORDER BY run_date))::BIGINT AS cumulative,
    if(count(*) OVER recent >= 4, median(n) OVER recent, NULL) AS typical, coalesce(n > 3 * typical, false) AS is_spike
FROM volumes WINDOW recent AS (PARTITION BY change_type ORDER BY run_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"""
