"""Approximate aggregations using fixed-size, mergeable sketches, which are shuffled instead of the raw values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.text import fill_null
from snapledger.model import MODIFIED, MONEY, NOT_AVAILABLE, UNCLASSIFIED
from snapledger.operators.columns import melt
from snapledger.operators.footers import drop_footer
from snapledger.plans.ledger_analysis import run_year
from snapledger.session import pin
from snapledger.sources.archive import Archive
from snapledger.sources.cleaning import clean_key
from snapledger.sources.store import Dataset, Store

# 2^14 buckets or retained hashes give a standard error of 0.8%.
_DISTINCT_PRECISION_BITS = 14
# A KLL quantile sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
# Partial sketches are first merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 64

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
FREQUENT_FACETS = ("institution_name", "municipality", "program_name")

MODIFIED_SKETCHES = Dataset("modified_sketches")


def extend_modified_sketches(entries: DataFrame, store: Store, batch: str) -> None:
    """Append HLL sketches of the modified programmes in these entries, per division and year.

    ``batch`` identifies the entries. It is committed with their sketches, which makes the call idempotent.
    """
    progress_key = f"{MODIFIED_SKETCHES.name}/{batch}"
    if store.progress(progress_key) >= 0:
        return
    modified = entries.filter(
        (F.col("change_type") == MODIFIED) & F.isnotnull("program_id")
    )
    group_keys = [
        fill_null("division", UNCLASSIFIED).alias("division"),
        run_year().alias("run_year"),
    ]
    id_sketch = F.hll_sketch_agg("program_id", _DISTINCT_PRECISION_BITS).alias(
        "programs"
    )
    with store.transaction():
        store.append(
            MODIFIED_SKETCHES,
            modified.groupBy(*group_keys).agg(F.count("*").alias("n_rows"), id_sketch),
        )
        store.record_progress(progress_key, 0)


def distinct_modified(store: Store) -> DataFrame:
    """Estimate distinct modified programmes per division and year, with subtotals, from the stored sketches."""
    return (
        store.read(MODIFIED_SKETCHES)
        .cube("division", "run_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("programs")).alias("n_programs"),
        )
    )


def tuition_quantiles(archive: Archive) -> DataFrame:
    """Estimate quantiles of positive tuitions per snapshot and study level. Integer cents avoid rounding errors."""
    with_tuition = archive.first_rows(
        archive.snapshots(), ["study_level", "tuition"]
    ).filter("tuition > 0")
    stats = with_tuition.groupBy(
        "snapshot_date", fill_null("study_level", NOT_AVAILABLE).alias("study_level")
    ).agg(
        F.count("*").alias("n"),
        F.min("tuition").alias("min_tuition"),
        F.max("tuition").alias("max_tuition"),
        F.kll_sketch_agg_bigint(
            (F.col("tuition") * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE
        ).alias("cents"),
    )
    return stats.withColumns(
        {
            name: (
                F.kll_sketch_get_quantile_bigint("cents", F.lit(rank)).cast(
                    "decimal(20,0)"
                )
                / 100
            ).cast(MONEY)
            for name, rank in QUANTILES.items()
        }
    ).drop("cents")


def frequent_values(entries: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find frequent labels per change type: all above ``min_share`` of its rows, and none below half that share."""
    # With m counters, the count error is at most 3.5 / m of the rows, here less than a quarter of min_share.
    n_counters = round(16 / min_share)
    cutoff = 0.75 * min_share
    labels = melt(
        {name: fill_null(name, NOT_AVAILABLE) for name in FREQUENT_FACETS},
        "facet",
        "label",
    )
    salted = entries.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    partial = (
        salted.select("change_type", "merge_group", labels)
        .groupBy("change_type", "facet", "merge_group")
        .agg(
            F.count("*").alias("n_total"),
            F.expr(f"approx_top_k_accumulate(label, {n_counters}) AS sketch"),
        )
    )
    merged = partial.groupBy("change_type", "facet").agg(
        F.sum("n_total").alias("n_total"),
        F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
    )
    estimates = f"inline(approx_top_k_estimate(sketch, {n_counters})) AS (label, n)"
    counts = merged.selectExpr("change_type", "facet", estimates, "n_total")
    return counts.filter(F.col("n") >= cutoff * F.col("n_total"))


def snapshot_overlap(archive: Archive) -> DataFrame:
    """Estimate the Jaccard similarity of programme IDs for every pair of readable files.

    A single scan builds one theta sketch per file. Only the sketches are joined, one pair per output row.
    """
    id_sketch = F.theta_sketch_agg("program_id", _DISTINCT_PRECISION_BITS).alias(
        "codes"
    )
    files = (
        clean_key(drop_footer(archive.rows))
        .groupBy("file_id")
        .agg(id_sketch)
        .join(archive.files, "file_id")
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("readable").orderBy("file_id"))
        .alias("rank")
    )
    sketches = pin(files.filter("readable").select("file_id", "codes", rank))
    pair_keys = sketches.filter("rank > 1").selectExpr(
        "file_id AS file_b", "explode(sequence(1, rank - 1)) AS rank"
    )
    pairs = pair_keys.join(
        sketches.selectExpr("file_id AS file_a", "codes AS a", "rank"), "rank"
    ).join(sketches.selectExpr("file_id AS file_b", "codes AS b"), "file_b")
    cardinalities = pairs.select(
        "file_a",
        "file_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("n_both"),
        F.theta_sketch_estimate(
            F.theta_union("a", "b", _DISTINCT_PRECISION_BITS + 1)
        ).alias("n_either"),
    )
    return cardinalities.selectExpr(
        "file_a", "file_b", "least(n_both / n_either, 1d) AS overlap", "n_either"
    )
