"""Text similarity join based on the Jaccard index of trigrams.

Candidate pairs come from locality-sensitive hashing (LSH): two texts must match on a full band of MinHash values
(Broder, "On the Resemblance and Containment of Documents", 1997). Similar texts almost always collide in some band,
identical trigram sets in every band, and unrelated texts almost never, even if they share rare trigrams. Each
candidate pair is then verified with its exact similarity.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.text import trigrams
from snapledger.session import pin

# Minimum per-band collision probability for a pair at the threshold. The longest band that satisfies it is used.
_BAND_AGREEMENT = Fraction(1, 6)
_MAX_BAND_LENGTH = 16


def find_similar_texts(
    left: DataFrame,
    right: DataFrame,
    block_by: Sequence[str],
    text_col: str,
    threshold: Fraction,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return ``(*block_by, left_text, right_text, similarity)`` for same-block text pairs that meet ``threshold``.

    ``miss_rate`` is the false negative rate at the threshold. It is far lower for more similar pairs and zero at
    similarity 1. Texts are deduplicated before matching, and large blocks are spread across tasks by band.
    """

    def tag_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(
            F.struct(*block_by).alias("block"),
            F.col(text_col).alias("text"),
            F.lit(is_left).alias("is_left"),
        )

    distinct_texts = (
        tag_side(left, True)
        .union(tag_side(right, False))
        .filter(F.length("text") >= 3)
        .distinct()
    )
    texts = pin(distinct_texts.withColumn("id", F.monotonically_increasing_id()))

    def tokenize_side(side: str) -> DataFrame:
        return texts.filter(F.col("is_left") == (side == "left")).select(
            F.col("id").alias(f"{side}_id"),
            F.col("block").alias(f"{side}_block"),
            F.col("text").alias(f"{side}_text"),
            trigrams("text").alias(f"{side}_pieces"),
        )

    candidate_pairs = band_collisions(texts, threshold, miss_rate).distinct()
    overlaps = (
        candidate_pairs.join(tokenize_side("left"), "left_id")
        .join(tokenize_side("right"), "right_id")
        .filter("left_block = right_block")
        .withColumn(
            "shared",
            F.size(F.array_intersect("left_pieces", "right_pieces")).cast("bigint"),
        )
        .withColumn(
            "either", F.size("left_pieces") + F.size("right_pieces") - F.col("shared")
        )
    )
    matches = overlaps.filter(
        f"shared * {threshold.denominator} >= either * {threshold.numerator}"
    )
    return matches.selectExpr(
        "left_block.*", "left_text", "right_text", "shared / either AS similarity"
    )


def band_collisions(
    texts: DataFrame, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Return all candidate pairs within each ``block``, with one ``(left_id, right_id)`` row per matching LSH band."""
    band_sizes = range(1, _MAX_BAND_LENGTH + 1)
    band_size = max(
        (
            band_size
            for band_size in band_sizes
            if threshold**band_size >= _BAND_AGREEMENT
        ),
        default=1,
    )
    n_bands = (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log(1 - threshold**band_size))
    )
    min_hashes = [
        F.min(F.xxhash64("piece", "band", F.lit(i))) for i in range(band_size)
    ]
    signatures = pin(
        texts.select(
            "id",
            "is_left",
            F.xxhash64("block").alias("block"),
            F.explode(trigrams("text")).alias("piece"),
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(n_bands))))
        .groupBy("id", "is_left", "block", "band")
        .agg(F.xxhash64("block", *min_hashes).alias("signature"))
        .drop("block", "band")
    )
    left = signatures.filter("is_left").select(
        "signature", F.col("id").alias("left_id")
    )
    right = signatures.filter("NOT is_left").select(
        "signature", F.col("id").alias("right_id")
    )
    return left.join(right, "signature").drop("signature")
