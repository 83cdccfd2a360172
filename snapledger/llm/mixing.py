"""Mix sources to target weights using only built-in DataFrame operations.

Each source gets a target word count. It is repeated for as many full epochs as fit, and the remainder is sampled by
hash threshold (see ``budgets``). Sampling is planned on ids and sizes, so no text is shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.llm.budgets import compute_hash_thresholds, ticket
from snapledger.llm.documents import (
    WORD_CHARACTER,
    unique_column_name,
    valid_utf8_text,
    extract_words,
)
from snapledger.operators.joins import null_safe_join, broadcast_if_small
from snapledger.operators.ranking import with_row_number
from snapledger.session import pin


@dataclass(frozen=True)
class MixingConfig:
    """Source mixing settings. A null source is treated as a regular source."""

    weights: Mapping[str | None, float] | Sequence[float]
    """Weights by source (0 if unlisted), or a sequence assigned round-robin in code point order, nulls last."""
    volume: float = 1.0
    """Target word count of the mix, as a multiple of the corpus word count."""
    max_epochs: int = 1
    """Maximum copies per document. A source's shortfall is redistributed to the other sources by weight."""
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "A recipe needs weights and a volume that are not negative, and at least one epoch."
            )


class Mix:
    """A weighted sample of ``docs``, which must also have a ``source`` column.

    A document's size is its word count; documents without words are never sampled. Documents are not split, so a source
    misses its target by at most half a document. Sampling depends only on ids, sizes and the config. Rows of a source
    that share a ``doc_id`` (including null) are counted individually but sampled together. If including and excluding
    a document miss the target by the same amount, it is included.
    """

    def __init__(self, docs: DataFrame, config: MixingConfig, bucket_bits: int = 12):
        self._docs = docs
        self._ticket = ticket(config.seed)
        size = F.array_size(extract_words(valid_utf8_text())).cast("bigint")
        self._sizes = pin(docs.select("doc_id", "source", size.alias("size")))
        sources = self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = _allocate_targets(
            broadcast_if_small(_assign_weights(sources, config.weights)), config
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        quotas = targets.withColumn("epochs", epochs).withColumn(
            "budget", F.expr("target - epochs * source_size")
        )
        thresholds = compute_hash_thresholds(
            self._sizes.withColumn("ticket", self._ticket),
            quotas,
            "source",
            bucket_bits,
        )
        self._plans = broadcast_if_small(
            null_safe_join(quotas, thresholds, ["source"], "left").drop("budget")
        )

    def shares(self) -> DataFrame:
        """Return the sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words), ``copies`` and ``source``.
        """
        joined, plan = self._with_plan(self._sizes)
        copies = F.when(F.col("size") > 0, self._copies(plan)).otherwise(0)
        return joined.select(
            "doc_id",
            "size",
            plan["source_size"].alias("source_size"),
            plan["target"].alias("target"),
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: one row per sampled copy, with its one-based ``epoch``."""
        joined, plan = self._with_plan(
            self._docs.filter(F.col("text").rlike(WORD_CHARACTER))
        )
        copies = self._copies(plan)
        return (
            joined.filter(copies > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), copies)))
            .drop(plan)
        )

    def _with_plan(self, df: DataFrame) -> tuple[DataFrame, Column]:
        plan_col = unique_column_name(df, "plan")
        plans = self._plans.select(F.struct("*").alias(plan_col))
        return df.join(
            plans, F.equal_null(F.col("source"), F.col(plan_col)["source"])
        ), F.col(plan_col)

    def _copies(self, plan: Column) -> Column:
        return (
            plan["epochs"] + F.when(self._ticket <= plan["threshold"], 1).otherwise(0)
        ).cast("int")


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    numbered = with_row_number(sources, [], [F.asc_nulls_last("source")])
    index = ((F.col("position") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), index)
    ).drop("position")


def _allocate_targets(sources: DataFrame, config: MixingConfig) -> DataFrame:
    """Allocate the volume by water-filling: raise the words per unit of weight until no more sources are exhausted."""
    capacity = F.col("source_size") * float(config.max_epochs)
    rate = 0.0
    while True:
        is_exhausted = capacity <= F.col("weight") * rate
        remaining = F.sum("source_size") * config.volume - F.sum(
            F.when(is_exhausted, capacity).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_exhausted, F.col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * rate)
            )
        rate = next_rate
