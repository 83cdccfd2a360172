"""Refresh the derived status and division columns of ledger entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.changes import status_label
from snapledger.operators.joins import null_safe_join
from snapledger.sources.archive import Archive
from snapledger.sources.ledger import Ledger
from snapledger.sources.lookup import DivisionLookup


def with_current_status(entries: DataFrame, archive: Archive) -> DataFrame:
    """Set ``status`` by whether the programme is in the latest snapshot; keep the old value in ``stored_status``."""
    active_ids = (
        archive.clean_rows(archive.latest_snapshots())
        .select("program_id", F.lit(True).alias("listed"))
        .distinct()
    )
    joined = null_safe_join(entries, active_ids, ["program_id"], "left")
    status_columns = {
        "stored_status": F.col("status"),
        "status": status_label(F.col("listed")),
    }
    return joined.withColumns(status_columns).drop("listed")


def refresh_status(entries: DataFrame, archive: Archive, ledger: Ledger) -> DataFrame:
    """Overwrite the ledger with refreshed statuses, so that programmes that reappear are marked active again.

    Returns every entry with its previous status in ``stored_status`` and a ``changed`` flag.
    """
    refreshed = with_current_status(entries, archive)
    ledger.replace(refreshed.drop("stored_status"))
    return refreshed.withColumn("changed", ~F.equal_null("stored_status", "status"))


def reclassify(entries: DataFrame, lookup: DivisionLookup, ledger: Ledger) -> DataFrame:
    """Reassign each entry's division from the current lookup and overwrite the ledger.

    Returns the entries whose division changed, with ``division_before`` and ``division_after``.
    """
    classified = lookup.with_last_division(
        entries.withColumnRenamed("division", "division_before")
    )
    ledger.replace(classified.drop("division_before"))
    return classified.filter("NOT division_before <=> division").withColumnRenamed(
        "division", "division_after"
    )
