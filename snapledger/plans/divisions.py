"""Build the data for the two charts in the historical analysis by university division."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.model import ADDED, MODIFIED, REMOVED, UNCLASSIFIED
from snapledger.operators.columns import union_by_name
from snapledger.operators.counting import count_distinct_keys_by_category, sort_series
from snapledger.sources.schemas import LONG, TEXT, build_schema
from snapledger.sources.store import Dataset, Store

TOP_DIVISIONS = 10

DIVISION_REPORT = Dataset(
    "division_report",
    build_schema(
        chart=TEXT,
        division=TEXT,
        position=LONG,
        n_added=LONG,
        n_removed=LONG,
        n_programs=LONG,
    ),
    partition_by=("chart",),
)


def added_vs_removed(entries: DataFrame) -> DataFrame:
    """Return ``n_added`` and ``n_removed`` for each division that has either, excluding null divisions."""
    change_type = F.col("change_type")
    filtered_df = entries.filter(
        change_type.isin(ADDED, REMOVED) & F.isnotnull("division")
    )
    return filtered_df.groupBy("division").agg(
        *[
            F.count_if(change_type == name).alias(f"n_{name}")
            for name in (ADDED, REMOVED)
        ]
    )


def grand_total(flows_df: DataFrame) -> DataFrame:
    """Sum the :func:`added_vs_removed` counts into one row with ``n``. A total of 0 means there is nothing to plot."""
    return flows_df.agg(
        F.zeroifnull(F.sum(F.col("n_added") + F.col("n_removed"))).alias("n")
    )


def count_modified_programs(entries: DataFrame) -> DataFrame:
    """Count the distinct programs ever modified in each division, as ``n_programs``."""
    modified_df = entries.filter(F.col("change_type") == MODIFIED)
    counts_df = count_distinct_keys_by_category(
        modified_df, "division", "program_id", UNCLASSIFIED
    )
    return counts_df.withColumnRenamed("n", "n_programs")


def top_modified_categories(
    entries: DataFrame, top_n: int = TOP_DIVISIONS
) -> DataFrame:
    """Return the ``top_n`` divisions with the most modified programs, breaking ties by ascending name."""
    return (
        count_modified_programs(entries)
        .orderBy(F.desc("n_programs"), "division")
        .limit(top_n)
    )


def division_report(entries: DataFrame) -> DataFrame:
    """Return the bars of both charts. ``position`` ascends with the count, as horizontal bars are drawn bottom-up."""
    bars_df = union_by_name(
        added_vs_removed(entries).withColumn("chart", F.lit("added_vs_removed")),
        top_modified_categories(entries).withColumn("chart", F.lit("top_modified")),
    )
    return sort_series(
        bars_df, ["chart"], [F.coalesce("n_added", "n_programs"), "division"]
    ).to(DIVISION_REPORT.schema)


def write_division_report(entries: DataFrame, store: Store) -> None:
    """Write the report partitioned by chart. A chart without data gets no partition."""
    store.replace(DIVISION_REPORT, division_report(entries))
