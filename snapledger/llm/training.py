"""Sample labelled documents within a byte budget for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from snapledger.llm.budgets import compute_hash_thresholds, ticket
from snapledger.llm.documents import valid_utf8_text
from snapledger.operators.joins import null_safe_join, broadcast_if_small, local_frame
from snapledger.session import pin

# Per-row overhead added to the text size, so that a byte budget also bounds the row count.
_ROW_BYTES = 256
_MIN_DOCS_PER_STRATUM = 32
_SEED = 1
_MAX_TASKS = 16


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_bytes: int
) -> DataFrame:
    """Return ``doc_id``, the full ``text`` and ``label`` for a sample of the labelled documents.

    All of them are returned if they fit in ``sample_bytes``. Otherwise the budget is split equally across labels, to
    the nearest document, and any unused budget is redistributed. Very long texts are skipped as long as shorter ones
    can fill a label's budget, and every label keeps at least one document regardless of size. Sampling depends only on
    ids and sizes. A row's ``weight`` is the number of documents with its label that it represents.

    ``labels`` has columns ``doc_id`` and ``label``. Rows with a null in either column and documents with conflicting
    labels are excluded. Duplicate rows in either table are deduplicated.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other")
    )
    sizes = docs.select(
        "doc_id",
        (F.octet_length(valid_utf8_text()).cast("bigint") + _ROW_BYTES).alias("size"),
    )
    candidates = pin(
        sizes.join(doc_labels.filter("label = other"), "doc_id").select(
            "doc_id", "label", "size"
        )
    )
    total_bytes, n_labels = candidates.agg(
        F.sum("size"), F.count_distinct("label")
    ).first()
    if n_labels and total_bytes > sample_bytes:
        selected = _stratified_sample(candidates, sample_bytes, n_labels)
    else:
        selected = candidates.withColumn("weight", F.lit(1.0))

    lookup = broadcast_if_small(
        selected.select("doc_id", "label", "weight").distinct(),
        2 * sample_bytes // _ROW_BYTES,
    )
    sample = (
        docs.select("doc_id", "text")
        .join(lookup, "doc_id")
        .withColumn("text", valid_utf8_text())
    )
    n_partitions = min(docs.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS)
    return pin(sample.repartition(n_partitions, "doc_id").distinct())


def _stratified_sample(
    candidates: DataFrame, sample_bytes: int, n_labels: int
) -> DataFrame:
    # The top four bits of the sampling key hold a log2 size bucket, so that very long texts sort last.
    base_doc_bytes = max(sample_bytes // n_labels // _MIN_DOCS_PER_STRATUM, _ROW_BYTES)
    size_bucket = F.least(
        F.greatest(F.ceil(F.log2(F.col("size") / base_doc_bytes)), F.lit(0)), F.lit(15)
    )
    keyed_df = candidates.withColumn(
        "ticket", F.shiftleft(size_bucket, 59) + F.shiftright(ticket(_SEED), 4)
    )
    needed_bytes = F.sum(
        F.when(F.col("size") <= sample_bytes, F.col("size")).otherwise(0)
    ).alias("needed")
    label_stats = keyed_df.groupBy("label").agg(
        needed_bytes, F.count("*").alias("n_docs"), F.min("ticket").alias("first")
    )

    budget_rows, remaining_bytes = [], sample_bytes
    for i, row in enumerate(
        sorted(label_stats.collect(), key=lambda row: (row.needed, row.label))
    ):
        budget_rows.append((*row, min(row.needed, remaining_bytes // (n_labels - i))))
        remaining_bytes -= budget_rows[-1][-1]
    schema = StructType([*label_stats.schema, StructField("budget", LongType())])
    budgets = local_frame(candidates.sparkSession, budget_rows, schema)

    thresholds = broadcast_if_small(
        budgets.join(
            compute_hash_thresholds(keyed_df, budgets, "label"), "label", "left"
        )
    )
    selected = pin(
        null_safe_join(keyed_df, thresholds, ["label"]).filter(
            "threshold IS NULL OR ticket <= greatest(threshold, first)"
        )
    )
    weights = selected.groupBy("label").agg(
        (F.max("n_docs") / F.count("*")).alias("weight")
    )
    return null_safe_join(selected, weights, ["label"])
