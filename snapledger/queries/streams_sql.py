"""Expected final results of the streaming queries, expressed as batch queries in DuckDB SQL."""

from snapledger.queries import common_sql as sql
from snapledger.queries.dashboard_sql import FRONT_PAGE, PAGE_CTES
from snapledger.queries.ledger_sql import LEDGER_UPSERT
from snapledger.queries.listings_sql import VIEW_PREDICATE

_VALID_BATCH_CTES = f"{sql.BATCHES_CTE}, usable AS (FROM batches WHERE program_id NOT NULL AND run_date NOT NULL)"

MONITOR_STREAM = f"""WITH {sql.HISTORY_CTES}
SELECT run_date, program_id, previous_date, change_type, row_pos, division, status, change_summary FROM run_entries"""

OVERVIEW_STREAM = f"""WITH {sql.HISTORY_CTES},
types AS (SELECT unnest(['added', 'removed', 'modified']) AS change_type),
ledgers AS (SELECT *, split_part(change_summary, ':', 1) AS first_field FROM run_entries), {PAGE_CTES}, {FRONT_PAGE}"""


def _build_ledger_state_ctes(delivery: int) -> str:
    """Build CTEs ending in ``state<delivery>``, the ledger backfilled from all files received through that batch."""
    attribute_fields = ", ".join(
        f"{name} := e.{name}, {name}_prev := e.old.{name}"
        for name in sql.ATTRIBUTE_COLUMNS
    )
    return f"""
known{delivery} AS (
    FROM judged WHERE delivery <= {delivery}
    QUALIFY row_number() OVER (PARTITION BY file_date ORDER BY suffix DESC, file_id DESC) = 1),
runs{delivery} AS ({sql.select_consecutive_runs(f"known{delivery}")}),
{sql.build_comparison_ctes(f"run{delivery}", f"runs{delivery}", "clean")},
state{delivery} AS MATERIALIZED (
    SELECT {delivery}::BIGINT AS revision, run_date, program_id, change_type,
        struct_pack(previous_date, row_pos, division, status, change_summary, copies, {attribute_fields}) AS entry
    FROM run{delivery}_entries e JOIN repeats USING (file_id, program_id))"""


LEDGER_REVISIONS_STREAM = f"""WITH {sql.LOOKUP_CTES}, {sql.SNAPSHOT_CTES},
repeats AS (SELECT file_id, program_id, count(*) AS copies FROM clean GROUP BY ALL),
deliveries AS (
    SELECT file_id, 1 + 3 * (rank() OVER (ORDER BY arrived_at) - 1) // count(*) OVER () AS delivery FROM archive_files),
judged AS MATERIALIZED (
    SELECT file_id, file_date, suffix, delivery, coalesce(absent_columns, []) AS absent,
        readable AND (SELECT count(*) FROM clean WHERE clean.file_id = f.file_id) <= (FROM row_limit) AS sound
    FROM dated f JOIN deliveries USING (file_id)),
{", ".join(map(_build_ledger_state_ctes, (1, 2, 3)))},
states AS (FROM state1 UNION ALL FROM state2 UNION ALL FROM state3),
actions AS (
    SELECT revision, run_date, program_id, change_type, coalesce(n.entry, o.entry) AS shown,
        CASE WHEN o.entry IS NULL THEN 'inserted' WHEN n.entry IS NULL THEN 'deleted' ELSE 'updated' END AS action
    FROM (SELECT * REPLACE (revision + 1 AS revision) FROM states WHERE revision < 3) o
    FULL JOIN states n USING (revision, run_date, program_id, change_type)
    WHERE o.entry IS DISTINCT FROM n.entry)
SELECT revision, action, run_date, program_id, shown.previous_date, change_type, shown.row_pos, shown.division,
    shown.status, shown.change_summary
FROM actions"""

LEDGER_UPSERT_STREAM = LEDGER_UPSERT

CHANGE_COUNTS_STREAM = f"""WITH {_VALID_BATCH_CTES},
counted AS (
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY change_type, program_id, run_date
        ORDER BY batch_seq DESC, row_pos DESC) = 1)
SELECT date_trunc('month', run_date)::DATE AS run_month, change_type, coalesce(division, 'Sin clasificar') AS division,
    count(*) AS n
FROM counted GROUP BY 1, 2, 3"""

PROGRAM_STATUS_STREAM = f"""WITH {_VALID_BATCH_CTES}
SELECT program_id, if(change_type = 'removed', 'Inactivo', 'Activo') AS status, change_type AS last_change_type,
    division, min(run_date) OVER w AS first_run_date, run_date AS last_run_date,
    count(DISTINCT (change_type, run_date)) OVER w AS n_changes
FROM usable WINDOW w AS (PARTITION BY program_id)
QUALIFY row_number() OVER (w ORDER BY run_date DESC, batch_seq DESC, row_pos DESC) = 1"""

VIEW_ALERTS_STREAM = f"""WITH {_VALID_BATCH_CTES}
SELECT DISTINCT view_id, program_id, l.run_date, change_type FROM listing_views v JOIN usable l USING (change_type)
WHERE change_type IN ('added', 'removed', 'modified') AND {VIEW_PREDICATE}"""
