"""DuckDB reference SQL for the individual aggregation and ranking steps of the reports."""

from snapledger.queries import common_sql as sql
from snapledger.queries.dashboard_sql import (
    BEFORE_AFTER_PAIRS,
    DIVISION_REPORT,
    SERIES_CTES,
)

SELECT_AVAILABLE = """
SELECT row_pos, program_name, institution_name, study_level, municipality, division FROM ledger_added"""

APPEND_BY_NAME = f"""WITH {sql.LEDGER_CTES}
SELECT 'ledger' AS origin, 0::BIGINT AS batch_seq, change_type, row_pos, program_code, credits_prev, change_summary
FROM ledgers
UNION ALL SELECT 'batch', batch_seq, change_type, row_pos, program_code, credits_prev, change_summary
FROM ledger_batches"""

KEEP_LAST = f"""WITH {sql.BATCHES_CTE}
SELECT DISTINCT ON (change_type, program_id, run_date) change_type, program_id, run_date, batch_seq, row_pos, division
FROM batches WHERE program_id NOT NULL AND run_date NOT NULL ORDER BY batch_seq DESC, row_pos DESC"""

CHANGE_COUNTS = (
    f"WITH {SERIES_CTES} SELECT change_type, n FROM headlines WHERE section = 'total'"
)

RUN_TIMELINE = f"WITH {sql.LEDGER_CTES} SELECT change_type, run_date, count(*) AS n FROM ledgers GROUP BY ALL"

LATEST_RUN_COUNT = f"""WITH {SERIES_CTES}
SELECT change_type, t.n AS total, r.label::DATE AS run_date, r.n FROM headlines t JOIN headlines r USING (change_type)
WHERE t.section = 'total' AND r.section = 'last_run'"""

COUNT_BY_CATEGORY = f"""WITH {sql.LEDGER_CTES}
SELECT change_type, division, count(*) AS n FROM ledgers WHERE division NOT NULL GROUP BY ALL"""

SORT_SERIES = f"""
SELECT *, row_number() OVER (PARTITION BY change_type ORDER BY n, division) AS position FROM ({COUNT_BY_CATEGORY})"""

DISTINCT_KEYS_BY_CATEGORY = f"""WITH {sql.LEDGER_CTES}
SELECT coalesce(division, 'Sin clasificar') AS division, count(DISTINCT program_id) AS n FROM ledgers GROUP BY 1
HAVING n > 0"""

TOP_MODIFIED_CATEGORIES = (
    f"SELECT division, n_programs FROM ({DIVISION_REPORT}) WHERE chart = 'top_modified'"
)

ADDED_VS_REMOVED = f"SELECT division, n_added, n_removed FROM ({DIVISION_REPORT}) WHERE chart = 'added_vs_removed'"

GRAND_TOTAL = f"WITH {sql.LEDGER_CTES} SELECT count(division) AS n FROM ledgers WHERE change_type <> 'modified'"

TOP_VALUES = f"""WITH {SERIES_CTES}
SELECT change_type, label AS institution_name, n, position::INT AS position FROM ranked
WHERE section = 'institution_name' AND position <= 10"""

FACET_PROFILE = f"WITH {SERIES_CTES} SELECT * FROM rankings"

PAIR_EXTENT = f"SELECT max(axis_max) AS axis_max FROM ({BEFORE_AFTER_PAIRS})"

_NEWEST_FIRST = "row_number() OVER (PARTITION BY change_type ORDER BY run_date DESC NULLS LAST, row_pos)"

NEWEST_FIRST = f"WITH {sql.LEDGER_CTES} SELECT change_type, row_pos, run_date, {_NEWEST_FIRST} AS position FROM ledgers"

PREVIEW_ROWS = f"""WITH {sql.LEDGER_CTES}
SELECT change_type, if(row_pos IS NULL, 0, {_NEWEST_FIRST}) AS position,
    count(row_pos) OVER (PARTITION BY change_type) AS total, greatest(total - 10, 0) AS remaining, program_name,
    institution_name, study_level, municipality, division, change_summary,
    if(row_pos IS NULL, 'Sin novedades este día.', NULL) AS notice
FROM types LEFT JOIN ledgers USING (change_type) QUALIFY position <= 10"""
