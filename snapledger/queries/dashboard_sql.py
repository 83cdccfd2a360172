"""DuckDB reference SQL for the dashboard queries."""

from snapledger.queries import common_sql as sql
from snapledger.queries.listings_sql import FACET_VALUES, listing_value_expr

# Dashboard page CTEs. The enclosing query must define ``ledgers`` and ``types``.
PAGE_CTES = """
timeline AS (
    SELECT change_type, 'timeline' AS section,
        row_number() OVER (PARTITION BY change_type ORDER BY run_date NULLS FIRST) AS position,
        coalesce(run_date::VARCHAR, '') AS label, count(*) AS n
    FROM ledgers GROUP BY change_type, run_date),
headlines AS (
    SELECT change_type, 'total' AS section, 1::BIGINT AS position, NULL::VARCHAR AS label, count(row_pos) AS n
    FROM types LEFT JOIN ledgers USING (change_type) GROUP BY change_type
    UNION ALL SELECT change_type, 'last_run', 1, nullif(max(label), ''), coalesce(arg_max(n, label), 0)
    FROM types LEFT JOIN timeline USING (change_type) GROUP BY change_type),
cells AS (
    SELECT change_type, run_date,
        unnest(['study_level', 'sector', 'institution_name', 'division', 'department', 'modality', 'first_field'])
            AS section,
        coalesce(unnest([study_level, sector, institution_name, division, department, modality, first_field]), 'N/A')
            AS label
    FROM ledgers),
ranked AS (
    SELECT change_type, section,
        row_number() OVER (PARTITION BY change_type, section ORDER BY count(*) DESC, label) AS position, label,
        count(*) AS n
    FROM cells GROUP BY change_type, section, label),
rankings AS (
    FROM ranked WHERE position <= if(change_type = 'modified',
        MAP {'first_field': 15, 'institution_name': 12, 'study_level': 10, 'division': 10, 'department': 12},
        MAP {'study_level': 10, 'sector': 10, 'institution_name': 12, 'division': 10, 'department': 15,
            'modality': 10}
    )[section]),
pages AS (FROM headlines UNION ALL FROM timeline UNION ALL FROM rankings)"""
SERIES_CTES = f"{sql.LEDGER_CTES}, {PAGE_CTES}"

DETAIL_REPORT = (
    f"WITH {SERIES_CTES} SELECT * FROM pages WHERE change_type <> 'modified'"
)

MODIFIED_REPORT = f"WITH {SERIES_CTES} SELECT * EXCLUDE (change_type) FROM pages WHERE change_type = 'modified'"

_OVERVIEW_RANKING_LIMIT = """CASE change_type
    WHEN 'added' THEN MAP {'study_level': 10, 'sector': 10, 'division': 12}[section]
    WHEN 'removed' THEN MAP {'study_level': 10, 'department': 12}[section] END"""

# Final CTE and SELECT for the overview page. Requires the page and snapshot CTEs.
FRONT_PAGE = f"""
sizes AS (
    SELECT 'catalog' AS subject, 'size' AS section, row_number() OVER (ORDER BY file_date, suffix, file_id) AS position,
        file_date::VARCHAR AS label, (SELECT count(*) FROM archive_rows r WHERE r.file_id = d.file_id) AS n
    FROM dated d WHERE readable)
SELECT * FROM sizes
UNION ALL SELECT 'catalog', 'latest', 1, max(label), coalesce(arg_max(n, position), 0) FROM sizes
UNION ALL FROM headlines
UNION ALL FROM ranked WHERE position <= {_OVERVIEW_RANKING_LIMIT}"""

OVERVIEW_REPORT = f"WITH {SERIES_CTES}, {sql.SNAPSHOT_CTES}, {FRONT_PAGE}"

OVERVIEW_HISTORY = f"""WITH {SERIES_CTES}, {sql.SNAPSHOT_CTES},
days AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS day_before
    FROM (SELECT run_date AS as_of FROM ledgers UNION SELECT file_date FROM dated WHERE readable) WHERE as_of NOT NULL),
newest AS (
    SELECT as_of, file_date, file_id FROM days LEFT JOIN dated ON readable AND file_date <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY file_date DESC, suffix DESC, file_id DESC) = 1),
known AS (
    SELECT as_of, t.change_type, row_pos, run_date, max(run_date) OVER (PARTITION BY as_of, t.change_type) AS last_run
    FROM days CROSS JOIN types t
    LEFT JOIN ledgers l ON l.change_type = t.change_type AND coalesce(run_date, '-infinity') <= as_of),
states AS (
    SELECT as_of, 'catalog' AS subject, 'latest' AS section, 1::BIGINT AS position, file_date::VARCHAR AS label,
        (SELECT count(*) FROM archive_rows r WHERE r.file_id = newest.file_id) AS n, '' AS identity
    FROM newest
    UNION ALL SELECT as_of, change_type, 'total', 1, NULL, count(row_pos), '' FROM known GROUP BY 1, 2
    UNION ALL SELECT as_of, change_type, 'last_run', 1, max(last_run)::VARCHAR,
        count(row_pos) FILTER (run_date IS NOT DISTINCT FROM last_run), ''
    FROM known GROUP BY 1, 2
    UNION ALL SELECT as_of, change_type, section,
        row_number() OVER (PARTITION BY as_of, change_type, section ORDER BY count(*) DESC, label) AS place,
        label, count(*), label
    FROM days JOIN cells ON coalesce(run_date, '-infinity') <= as_of
    GROUP BY as_of, change_type, section, label QUALIFY place <= {_OVERVIEW_RANKING_LIMIT})
SELECT s.* EXCLUDE (identity), p.position AS position_prev, p.n AS n_prev
FROM states s JOIN days d ON d.as_of = s.as_of LEFT JOIN states p
    ON p.as_of = d.day_before AND p.subject = s.subject AND p.section = s.section AND p.identity = s.identity"""

TREND_SERIES_EXPORT = f"""WITH {SERIES_CTES},
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT date_trunc('month', run_date) AS month FROM ledgers)),
placed AS (
    SELECT c.change_type, c.section, r.label, date_trunc('month', run_date)::DATE AS month,
        coalesce(r.position, max(r.position) OVER (PARTITION BY c.change_type, c.section) + 1) AS position
    FROM (FROM cells SEMI JOIN rankings USING (change_type, section)) c
    LEFT JOIN rankings r ON r.change_type = c.change_type AND r.section = c.section AND r.label = c.label),
layers AS (
    SELECT change_type, section, position, label, count(*) FILTER (month IS NULL) AS n_undated
    FROM placed GROUP BY ALL),
points AS (
    SELECT change_type, section, position, month, coalesce(n, 0) AS n
    FROM (FROM layers, months)
    LEFT JOIN (SELECT change_type, section, position, month, count(*) AS n FROM placed GROUP BY ALL)
        USING (change_type, section, position, month)),
lists AS (
    SELECT change_type, section, position, list(strftime(month, '%Y-%m') ORDER BY month) AS periods,
        list(n ORDER BY month) AS counts
    FROM points GROUP BY ALL)
SELECT change_type, section AS series, position, label, coalesce(periods, []) AS periods,
    coalesce(counts, []) AS counts, n_undated
FROM layers LEFT JOIN lists USING (change_type, section, position)"""

SERIES_EXPORT = f"""WITH {SERIES_CTES},
wanted AS (
    SELECT change_type, unnest(['timeline', 'study_level', 'institution_name', 'division', 'department']
        || if(change_type = 'modified', ['first_field'], ['sector', 'modality'])) AS section
    FROM types)
SELECT change_type, section AS series, coalesce(list(label ORDER BY position) FILTER (n > 0), []) AS labels,
    coalesce(list(n ORDER BY position) FILTER (n > 0), []) AS counts
FROM wanted LEFT JOIN pages USING (change_type, section) GROUP BY ALL"""

CATEGORY_SHARE = f"""WITH {SERIES_CTES}
SELECT change_type, label AS sector, n, n / sum(n) OVER (PARTITION BY change_type) AS share
FROM rankings WHERE section = 'sector'"""

DIVISION_REPORT = f"""WITH {sql.LEDGER_CTES},
flows AS (
    SELECT division, count(*) FILTER (change_type = 'added') AS n_added,
        count(*) FILTER (change_type = 'removed') AS n_removed
    FROM ledgers WHERE change_type <> 'modified' AND division NOT NULL GROUP BY 1),
top AS (
    SELECT coalesce(division, 'Sin clasificar') AS division, count(DISTINCT program_id) AS n_programs
    FROM modifications WHERE program_id NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10)
SELECT 'added_vs_removed' AS chart, division, row_number() OVER (ORDER BY n_added, division) AS position, n_added,
    n_removed, NULL::BIGINT AS n_programs
FROM flows
UNION ALL SELECT 'top_modified', division, row_number() OVER (ORDER BY n_programs, division), NULL, NULL, n_programs
FROM top"""

BEFORE_AFTER_PAIRS = f"""
SELECT *, max(greatest(credits_before, credits_after)) OVER () AS axis_max
FROM (SELECT row_pos, {sql.number("replace(credits_prev, ',', '')")}::DOUBLE AS credits_before,
        {sql.number("replace(credits, ',', '')")}::DOUBLE AS credits_after,
        left(coalesce(program_name, ''), 40) AS label
    FROM ledger_modified)
WHERE credits_before > 0 AND credits_after > 0"""

_RECORD_COLUMNS = """obtained_on change_summary program_code program_name institution_name study_level sector modality
    modality_prev department municipality credits credits_prev tuition tuition_prev periodicity registered_on
    field_broad division""".split()

RECORDS_EXPORT = f"""WITH {sql.LEDGER_CTES}
SELECT change_type, row_pos,
    row_number() OVER (PARTITION BY change_type ORDER BY run_date DESC NULLS LAST, row_pos) AS position,
    {", ".join(f"{listing_value_expr(name)} AS {name}" for name in _RECORD_COLUMNS)}
FROM ledgers l"""

CHUNKED_RECORDS_EXPORT = f"""
SELECT change_type, ceil(position / 1000)::BIGINT AS chunk, min(position) AS first_position, count(*) AS n_records,
    max(obtained_on) FILTER (obtained_on <> '') AS newest, min(obtained_on) FILTER (obtained_on <> '') AS oldest,
    count(*) FILTER (obtained_on = '') AS n_undated
FROM ({RECORDS_EXPORT}) GROUP BY 1, 2"""

DASHBOARD_PUBLISH = f"""WITH written AS (
    SELECT 'index' AS page, 'series' AS dataset FROM ({OVERVIEW_REPORT})
    UNION ALL SELECT change_type, 'series' FROM (WITH {SERIES_CTES} FROM pages)
    UNION ALL SELECT change_type, 'records' FROM ({RECORDS_EXPORT})
    UNION ALL SELECT change_type, 'options' FROM ({FACET_VALUES})
    UNION ALL SELECT 'modified', 'pairs' FROM ({BEFORE_AFTER_PAIRS})),
expected AS (
    FROM unnest(['added', 'removed', 'modified']) AS p(page), unnest(['series', 'records', 'options']) AS d(dataset)
    UNION ALL VALUES ('index', 'series'), ('modified', 'pairs'))
SELECT e.*, count(w.page) AS n_rows FROM expected e LEFT JOIN written w ON w.page = e.page AND w.dataset = e.dataset
GROUP BY ALL"""
