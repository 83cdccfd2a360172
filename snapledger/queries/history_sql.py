"""DuckDB reference SQL for the history queries."""

from snapledger.queries import common_sql as sql

_FIELD_CHANGE_CTES = f"""{sql.PAIR_CTES},
survivors AS (FROM pair_sides WHERE old NOT NULL AND new NOT NULL),
edits AS ({" UNION ALL ".join(
    f"SELECT run_date, program_id, '{name}' AS column_name, {sql.as_text('old', name)} AS old_value, "
    f"{sql.as_text('new', name)} AS new_value FROM survivors WHERE {sql.differs(name)}"
    for name in sql.ATTRIBUTE_COLUMNS
)})"""

_OFFER_CHANGED_COLUMNS = ", ".join(
    f"if({sql.differs(name)}, '{name}', NULL)"
    for name in ("program_id", "modality", "duration_periods", "tuition")
)

DIFF_BY_OFFER = f"""WITH {sql.PAIR_CTES},
offers AS (SELECT *, {sql.normalized("program_name")} AS name_key, {sql.normalized("municipality")} AS town_key FROM clean),
sides AS (
    SELECT run_date, absent, institution_id, name_key, town_key, arg_min(o, row_pos) FILTER (file_id = old_id) AS old,
        arg_min(o, row_pos) FILTER (file_id = new_id) AS new
    FROM pairs JOIN offers o ON file_id IN (old_id, new_id) GROUP BY ALL),
classified AS (
    SELECT run_date, institution_id, name_key, town_key,
        CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'modified' END AS change_type,
        if(change_type = 'modified', concat_ws(',', {_OFFER_CHANGED_COLUMNS}), NULL) AS changed_columns,
        new.program_id, old.program_id AS program_id_prev
    FROM sides)
SELECT * FROM classified WHERE changed_columns IS DISTINCT FROM ''"""

FIELD_CHANGE_LOG = f"WITH {_FIELD_CHANGE_CTES} SELECT *, column_name IN {sql.WATCHED_COLUMNS} AS is_watched FROM edits"

REVERTED_CHANGES = f"""WITH {_FIELD_CHANGE_CTES}
SELECT program_id, column_name, run_date AS reverted_on, lag(run_date) OVER w AS changed_on,
    lag(old_value) OVER w AS original_value, lag(new_value) OVER w AS interim_value
FROM edits WHERE column_name IN {sql.WATCHED_COLUMNS}
WINDOW w AS (PARTITION BY program_id, column_name ORDER BY run_date)
QUALIFY changed_on NOT NULL AND new_value IS NOT DISTINCT FROM original_value"""

VALUE_TRANSITIONS = f"""WITH {_FIELD_CHANGE_CTES},
moves AS (
    SELECT column_name, program_id, coalesce({sql.normalized("old_value")}, 'N/A') AS old_value,
        coalesce({sql.normalized("new_value")}, 'N/A') AS new_value
    FROM edits WHERE column_name IN ('modality', 'municipality', 'study_level'))
SELECT column_name, old_value, new_value, count(*) AS n, count(DISTINCT program_id) AS n_programs,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name, old_value) AS share
FROM moves WHERE old_value <> new_value GROUP BY 1, 2, 3"""

PROGRAM_VERSIONS = f"""WITH {sql.PAIR_CTES},
starts AS (
    SELECT program_id, file_date AS valid_from, 'baseline' AS opened_by FROM firsts WHERE nth = 1
    UNION ALL SELECT program_id, run_date, change_type FROM pair_sides WHERE change_type IN ('added', 'modified')),
periods AS (
    SELECT s.*, min(run_date) AS valid_to, arg_min(change_type, run_date) AS closed_by
    FROM starts s LEFT JOIN pair_sides e
        ON e.program_id = s.program_id AND run_date > valid_from AND change_type IN ('modified', 'removed')
    GROUP BY ALL)
SELECT p.program_id, valid_from, valid_to,
    (row_number() OVER (PARTITION BY p.program_id ORDER BY valid_from))::INT AS version_no, opened_by, closed_by,
    modality, credits, tuition, municipality, study_level
FROM periods p JOIN firsts f ON f.program_id = p.program_id AND file_date = valid_from"""

RETURNING_PROGRAMS = f"""WITH {sql.SNAPSHOT_CTES},
sightings AS (
    SELECT f AS new, lag(f) OVER w AS old, list_concat(absent, lag(absent) OVER w) AS absent
    FROM firsts f WINDOW w AS (PARTITION BY program_id ORDER BY nth))
SELECT new.program_id, new.file_date AS returned_on, old.file_date AS last_seen, removed_on,
    (new.nth - old.nth - 1)::INT AS n_missed, (new.file_date - removed_on)::INT AS days_absent,
    CASE WHEN {sql.IS_MODIFIED} THEN {sql.CHANGE_SUMMARY} END AS change_summary
FROM sightings JOIN (SELECT nth, file_date AS removed_on FROM snapshots) s ON s.nth = old.nth + 1
WHERE s.nth < new.nth"""

NET_CHANGES = f"""WITH {sql.PAIR_CTES},
ends AS (
    SELECT program_id, any_value(f) FILTER (nth = 1) AS old, any_value(f) FILTER (age = 1) AS new,
        flatten(list(absent) FILTER (1 IN (nth, age))) AS absent
    FROM firsts f GROUP BY 1),
net AS (
    SELECT program_id, CASE WHEN old IS NULL AND new IS NULL THEN 'transient' WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed' WHEN {sql.IS_MODIFIED} THEN 'modified' ELSE 'unchanged' END AS net_type,
        CASE WHEN net_type = 'modified' THEN {sql.CHANGE_SUMMARY} END AS change_summary
    FROM ends)
SELECT net.*, {sql.COUNTS_PER_TYPE} FROM net LEFT JOIN pair_sides USING (program_id) GROUP BY ALL"""

DIVISION_FLOWS = f"""WITH {sql.PAIR_CTES}
SELECT run_date, coalesce(division, 'Sin clasificar') AS division, {sql.COUNTS_PER_TYPE}
FROM pair_rows LEFT JOIN divisions ON field IS NOT DISTINCT FROM field_detailed GROUP BY 1, 2"""

INSTITUTION_CHURN = f"""WITH {sql.PAIR_CTES},
stock AS (
    SELECT run_date, change_type, old, new, is_later, if(is_later, new, old).institution_id AS institution_id,
        old NOT NULL AND new NOT NULL AND old.institution_id IS DISTINCT FROM new.institution_id AS moved
    FROM pair_sides, unnest([false, true]) AS side(is_later) WHERE if(is_later, new, old) NOT NULL)
SELECT run_date, institution_id, count(*) FILTER (NOT is_later) AS opening, count(*) FILTER (old IS NULL) AS n_added,
    count(*) FILTER (new IS NULL) AS n_removed, count(*) FILTER (is_later AND change_type = 'modified') AS n_modified,
    count(*) FILTER (is_later AND moved) AS moved_in, count(*) FILTER (NOT is_later AND moved) AS moved_out,
    count(*) FILTER (is_later) AS closing, (n_added + n_removed) / nullif(opening, 0) AS churn
FROM stock GROUP BY 1, 2"""

TUITION_CHANGE_STATS = f"""WITH {sql.PAIR_CTES},
moves AS (
    SELECT *, new.tuition::DOUBLE / old.tuition::DOUBLE AS ratio FROM pair_sides
    WHERE old.tuition > 0 AND new.tuition > 0 AND {sql.differs("tuition")})
SELECT run_date, coalesce(new.sector, 'N/A') AS sector, coalesce(new.study_level, 'N/A') AS study_level, count(*) AS n,
    count(*) FILTER (ratio > 1) AS n_up, sum(new.tuition - old.tuition)::DECIMAL(28, 2) AS total_change,
    avg(ratio) AS mean_ratio, median(ratio) AS median_ratio, max(ratio) AS max_ratio
FROM moves GROUP BY 1, 2, 3"""

_RECODING_CTES = f"""{sql.PAIR_CTES},
one_sided AS (
    SELECT run_date, change_type, r.program_id, r.institution_id, r.credits,
        {sql.normalized("r.program_name")} AS name, {sql.normalized("r.municipality")} AS town
    FROM (SELECT *, coalesce(new, old) AS r FROM pair_sides WHERE change_type IN ('added', 'removed'))),
alone AS (FROM one_sided QUALIFY count(*) OVER (PARTITION BY run_date, change_type, institution_id, name, town) = 1),
recodings AS (
    SELECT run_date, o.program_id AS old_program_id, n.program_id AS new_program_id, institution_id,
        o.credits AS credits_before, n.credits AS credits_after
    FROM alone o JOIN alone n USING (run_date, institution_id, name, town)
    WHERE o.change_type = 'removed' AND n.change_type = 'added')"""

RECODED_PROGRAMS = f"WITH {_RECODING_CTES} SELECT * FROM recodings"

RENAMED_PROGRAM_MATCHES = f"""WITH {_RECODING_CTES},
cut AS (SELECT *, list_distinct([name[i : i + 2] FOR i IN range(1, length(name) - 1)]) AS pieces FROM one_sided),
compared AS (
    SELECT run_date, o.program_id AS old_program_id, n.program_id AS new_program_id, institution_id,
        len(list_intersect(o.pieces, n.pieces)) AS shared, len(o.pieces) + len(n.pieces) - shared AS either
    FROM cut o JOIN cut n USING (run_date, institution_id) WHERE o.change_type = 'removed' AND n.change_type = 'added')
SELECT * EXCLUDE (shared, either), shared / either AS similarity FROM compared
WHERE shared > 0 AND 5 * shared >= 4 * either"""

_CONNECTED_COMPONENTS_CTES = """
reach AS (
    SELECT id, id AS reached FROM nodes
    UNION SELECT id, b FROM reach JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = reached),
components AS (SELECT id, min(reached) AS component, count(*) AS size FROM reach GROUP BY id)"""

PROGRAM_LINEAGE = f"""WITH RECURSIVE {_RECODING_CTES},
nodes AS (SELECT DISTINCT program_id AS id FROM firsts),
links AS MATERIALIZED (SELECT old_program_id AS a, new_program_id AS b FROM recodings), {_CONNECTED_COMPONENTS_CTES},
lineages AS (
    SELECT component, last(id ORDER BY nth, id) AS latest_program_id, min(file_date) AS first_seen
    FROM components JOIN firsts ON program_id = id GROUP BY 1)
SELECT id AS program_id, component AS lineage_id, size AS n_codes, latest_program_id, first_seen
FROM components JOIN lineages USING (component)"""

INSTITUTION_GROUPS = f"""WITH RECURSIVE {sql.SNAPSHOT_CTES},
names AS (SELECT DISTINCT institution_id AS id, {sql.normalized("institution_name")} AS name
    FROM snapshot_rows WHERE id NOT NULL),
codes AS (SELECT DISTINCT institution_id AS id, program_id FROM snapshot_rows WHERE id NOT NULL),
nodes AS (SELECT DISTINCT id FROM codes),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM names x JOIN names y USING (name)
    UNION SELECT x.id, y.id FROM codes x JOIN codes y USING (program_id)), {_CONNECTED_COMPONENTS_CTES},
listed AS (SELECT component, count(DISTINCT program_id) AS n_programs FROM components JOIN codes USING (id) GROUP BY 1)
SELECT id AS institution_id, component AS group_id, size AS n_institutions, n_programs
FROM components JOIN listed USING (component)"""

COHORT_SURVIVAL = f"""WITH {sql.SNAPSHOT_CTES},
listed AS MATERIALIZED (SELECT DISTINCT program_id, file_date FROM snapshot_rows),
members AS (SELECT program_id, min(file_date) AS first_listed FROM listed GROUP BY 1),
followed AS (
    SELECT first_listed, s.file_date AS snapshot_date, l.program_id NOT NULL AS is_listed,
        bool_and(l.program_id NOT NULL) OVER (PARTITION BY m.program_id ORDER BY s.file_date) AS never_left
    FROM members m JOIN snapshots s ON s.file_date >= first_listed
    LEFT JOIN listed l ON l.program_id = m.program_id AND l.file_date = s.file_date)
SELECT first_listed, snapshot_date, count(*) AS n_cohort, count(*) FILTER (is_listed) AS n_listed,
    count(*) FILTER (never_left) AS n_unbroken, n_listed / n_cohort AS share_listed
FROM followed GROUP BY 1, 2"""
