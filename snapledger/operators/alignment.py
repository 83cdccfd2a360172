"""Align each key's row with its row in the previous snapshot.

These operators return an *aligned* DataFrame: the key columns plus two structs, ``current`` and ``previous``, each
null when the key is missing from that snapshot. Rows are deduplicated per key and snapshot with an aggregate.
Spark aggregates partially before the shuffle, so a key costs one row per task no matter how many duplicates it has.
Key comparison is null-safe.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.text import Cell
from snapledger.operators.joins import fetch_rows_by_key

# Keys above this row count are hot. The top-k sketch detects those that also make up at least about 1/2,000 of all rows.
MAX_ROWS_PER_KEY = 100_000
_SKETCHED_KEYS = 10_000


def first_row(columns: Sequence[str], position: Cell = "row_pos") -> Column:
    """Aggregate a group to its lowest-position row, as a struct. Rows with a null position are ignored."""
    return F.min_by(F.struct(*columns), position)


def first_and_last_row(columns: Sequence[str], position: Cell = "row_pos") -> Column:
    """Aggregate a group to its first row, with ``row_pos``, a ``copies`` count and, if duplicated, the ``last`` row."""
    row = F.struct("row_pos", *columns)
    row_count = F.count(position)
    last_row = F.when(row_count > 1, F.max_by(row, position))
    return (
        F.min_by(row, position)
        .withField("copies", row_count)
        .withField("last", last_row)
    )


def align_sides(
    rows: DataFrame, is_current: Column, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Align the two snapshots in ``rows`` in a single shuffle, aggregating each with :func:`first_and_last_row`."""

    def aggregate_side(side_filter: Column) -> Column:
        return first_and_last_row(columns, F.when(side_filter, F.col("row_pos")))

    return rows.groupBy(*key).agg(
        aggregate_side(is_current).alias("current"),
        aggregate_side(~is_current).alias("previous"),
    )


def both_sides(
    current: DataFrame, previous: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Union two snapshots, adding an ``is_current`` flag to distinguish them."""

    def tag_snapshot(rows: DataFrame, is_current: bool) -> DataFrame:
        return rows.select(
            *key, "row_pos", *columns, F.lit(is_current).alias("is_current")
        )

    return tag_snapshot(current, True).union(tag_snapshot(previous, False))


def align_snapshots(
    current: DataFrame, previous: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply :func:`align_sides` to snapshots held in two separate DataFrames."""
    return align_sides(
        both_sides(current, previous, key, columns), F.col("is_current"), key, columns
    )


def _digest(columns: Sequence[Cell]) -> Column:
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    return F.xxhash64(*columns, *map(F.isnull, columns))


def first_row_hash(columns: Sequence[Cell]) -> Column:
    """Aggregate a group to the hash of its first row. The fixed-width value avoids a sort-based aggregate."""
    return F.min_by(_digest(columns), "row_pos")


def find_candidate_keys(
    rows: DataFrame, is_current: Column, key: Sequence[str], watched: Sequence[str]
) -> DataFrame:
    """Return the ``key_digest`` of all keys except those with exactly one row per side and equal ``watched`` values.

    Uses a hash aggregate that shuffles only hashes and counts, regardless of row width.
    """
    hashes = rows.select(_digest(key), _digest([*key, *watched]), is_current).toDF(
        "key_digest", "digest", "is_current"
    )
    is_unchanged = F.expr(
        "count(*) = 2 AND count_if(is_current) = 1 AND min(digest) = max(digest) AS is_settled"
    )
    return (
        hashes.groupBy("key_digest")
        .agg(is_unchanged)
        .filter("NOT is_settled")
        .select("key_digest")
    )


def filter_candidate_rows(
    rows: DataFrame, is_current: Column, key: Sequence[str], watched: Sequence[str]
) -> DataFrame:
    """Filter to the keys from :func:`find_candidate_keys`, the only ones that can be changed or duplicated."""
    candidates = find_candidate_keys(rows, is_current, key, watched)
    return fetch_rows_by_key(
        rows.withColumn("key_digest", _digest(key)), candidates, ["key_digest"]
    ).drop("key_digest")


def _find_hot_keys(rows: DataFrame, value: Column) -> list[int]:
    top_k_expr = f"approx_top_k(value, {_SKETCHED_KEYS}, {_SKETCHED_KEYS}) AS counts"
    sketch = (
        rows.select(value.alias("value"))
        .selectExpr(top_k_expr)
        .select(F.inline("counts"))
    )
    return [
        item for item, _ in sketch.filter(F.col("count") > MAX_ROWS_PER_KEY).collect()
    ]


def apply_with_single_shuffle(
    rows: DataFrame, key: str | Sequence[str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func``, which aggregates per key and snapshot and then windows across snapshots, in a single shuffle.

    Most keys have one row per snapshot, so the aggregate would not reduce the data and the window would shuffle every
    row again. Repartitioning by ``key`` satisfies both. Hot keys, detected up front with a sketch of key hashes, still
    use two shuffles so that they benefit from partial aggregation. ``func`` must process each key independently.

    For a composite key, list a cheap column first. The sketch evaluates the others only where that column is hot.
    """
    key_columns = [key] if isinstance(key, str) else key
    if any(" collate " in dtype for name, dtype in rows.dtypes if name in key_columns):
        # Strings that are equal under a collation hash differently, which could split a hot key across both branches.
        return func(rows)
    is_hot = F.lit(True)
    for prefix_length in sorted({1, len(key_columns)}):
        key_hash = F.hash(*key_columns[:prefix_length])
        hot_hashes = _find_hot_keys(rows.filter(is_hot), key_hash)
        if not hot_hashes:
            return func(rows.repartition(*key_columns))
        is_hot &= key_hash.isin(hot_hashes)
    return func(rows.filter(~is_hot).repartition(*key_columns)).union(
        func(rows.filter(is_hot))
    )


def align_series(rows: DataFrame, key: Sequence[str], state: Column) -> DataFrame:
    """Align a series of snapshots, numbered consecutively by the ``step`` column, scanning each once.

    ``state`` aggregates a key's rows within one snapshot and must never be null. The result has a row for each
    ``step`` where the key is present in that snapshot or the previous one. Each window partition holds at most one
    row per snapshot. If a key disappears and later reappears, it is aligned with null at both ends of the gap.
    """
    states = rows.groupBy(*key, "step").agg(state.alias("state"))
    window = Window.partitionBy(*key).orderBy("step")
    step = F.col("step")
    with_neighbors = states.select(
        "*",
        F.when(
            F.lag("step").over(window) == step - 1, F.lag("state").over(window)
        ).alias("earlier"),
        F.lead("step").over(window).eqNullSafe(step + 1).alias("stays"),
    )
    # A state followed by a gap is emitted twice: at its own step, and as a removal at the next step.
    events = with_neighbors.withColumn(
        "departs", F.expr("explode(if(stays, array(false), array(false, true)))")
    )
    return events.select(
        *key,
        F.expr("if(departs, step + 1, step) AS step"),
        F.expr("if(departs, NULL, state) AS current"),
        F.expr("if(departs, state, earlier) AS previous"),
    )
