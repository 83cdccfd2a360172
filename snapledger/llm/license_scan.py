"""Detect license text in documents by diagonal voting.

Each word k-gram in a document is hashed and joined against the template k-grams. A hit votes for its *diagonal*: its
document position minus its template offset. A verbatim copy puts all its votes on one diagonal, while insertions and
deletions shift later votes to a neighbouring one, so nearby diagonals are merged into a span, which is then verified.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.llm.documents import text_checksum, valid_utf8_text, extract_words
from snapledger.llm.license_templates import KNOWN_LICENSES, LicenseTemplate
from snapledger.operators.joins import broadcast_if_small, local_frame

# Digits, lowercase letters and all non-ASCII characters.
_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_DOCUMENT_KEY = ("doc_id", "checksum", "n_words")


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = KNOWN_LICENSES, k: int = 3
) -> DataFrame:
    """Return only ``doc_id``, ``n_words`` and the ``spans`` that match a template, sorted by position, per document.

    Case and ASCII punctuation are ignored. Each span has a zero-based word range ``[start, end)``, the ``template``
    index in ``templates``, its ``label``, and a ``score``: the number of matching words divided by the greater of the
    span and template lengths. Spans of different templates may overlap. A null text has no words. Rows with the same id
    and text are deduplicated. Every template must have at least ``k`` words.
    """
    kgrams = _explode_kgrams(
        docs.select(
            "doc_id", text_checksum().alias("checksum"), _words().alias("words")
        ),
        k,
    )
    # Keep each document's first k-gram even without a hit, to avoid rescanning the texts for their word counts.
    hits = kgrams.join(
        _build_template_index(docs.sparkSession, templates, k), "hash", "left"
    ).filter("offset >= 0 OR position = 0")
    is_match = F.col("gram") == F.col("expected")
    diagonals = (
        hits.select(
            *_DOCUMENT_KEY,
            "position",
            "offset",
            F.when(is_match, F.col("about")).alias("about"),
        )
        .repartition("doc_id", "checksum")
        .groupBy(
            *_DOCUMENT_KEY,
            "about",
            (F.col("position") - F.col("offset")).alias("diagonal"),
        )
        .agg(F.collect_set("offset").alias("offsets"))
    )
    spans = _verify_chains(_chain_diagonals(diagonals), k)
    return (
        spans.groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        .drop("checksum")
    )


def _words() -> Column:
    return extract_words(F.lower(valid_utf8_text()), _WORD_CHARACTER)


def _explode_kgrams(texts: DataFrame, k: int) -> DataFrame:
    """Emit a row per k-``gram`` with ``position``, ``hash`` and ``n_words``. Shorter texts yield one truncated gram."""
    position = F.col("position")
    return (
        texts.withColumn(
            "position",
            F.explode(
                F.sequence(F.lit(0), F.greatest(F.array_size("words") - k, F.lit(0)))
            ),
        )
        .withColumn(
            "hash",
            F.xxhash64(*(F.get("words", position + offset) for offset in range(k))),
        )
        .withColumn("gram", F.slice("words", position + 1, k))
        .withColumn("n_words", F.array_size("words").cast("bigint"))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    rows = [
        (i, template.label, template.text, float(template.min_score))
        for i, template in enumerate(templates)
    ]
    templates_df = local_frame(
        spark, rows, "template int, label string, text string, min_score double"
    )
    tokenized = templates_df.withColumn("words", _words())
    if short_template := tokenized.filter(F.array_size("words") < k).first():
        raise ValueError(
            f"The template {short_template.text!r} has fewer than {k} words."
        )
    return broadcast_if_small(
        _explode_kgrams(tokenized, k).select(
            "hash",
            F.col("position").alias("offset"),
            F.col("gram").alias("expected"),
            F.struct(
                "template", "label", "min_score", F.col("n_words").alias("length")
            ).alias("about"),
        )
    )


def _chain_diagonals(diagonals: DataFrame) -> DataFrame:
    """Chain a template's diagonals when the gap between them is at most the number of words a match may be missing.

    A single-vote diagonal of a long template is ignored as noise so that it cannot merge two separate matches.
    """
    window = Window.partitionBy(*_DOCUMENT_KEY, "about").orderBy("diagonal")
    max_gap = F.col("about.length") * (1 - F.col("about.min_score"))
    is_noise = (F.array_size("offsets") == 1) & (max_gap >= 1)
    return (
        diagonals.withColumn("about", F.when(~is_noise, F.col("about")))
        .withColumn(
            "after_gap", F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
        )
        .withColumn("chain", F.count_if("after_gap").over(window))
        .withColumn(
            "positions",
            F.transform("offsets", lambda offset: offset + F.col("diagonal")),
        )
        .groupBy(*_DOCUMENT_KEY, "about", "chain")
        .agg(
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("offsets", "positions")
            )
        )
    )


def _verify_chains(chains: DataFrame, k: int) -> DataFrame:
    """Add a ``span`` to each chain whose word coverage of both the template and spanned text reaches ``min_score``."""

    def count_covered(starts_col: str) -> Column:
        return F.array_size(
            F.array_distinct(
                F.flatten(F.transform(starts_col, lambda i: F.sequence(i, i + k - 1)))
            )
        )

    start = F.array_min("positions").cast("bigint")
    end = (F.array_max("positions") + k).cast("bigint")
    score = F.least(count_covered("offsets"), count_covered("positions")) / F.greatest(
        "about.length", end - start
    )
    span = F.struct(
        start.alias("start"),
        end.alias("end"),
        "about.template",
        "about.label",
        score.alias("score"),
    )
    return chains.withColumn("span", F.when(score >= F.col("about.min_score"), span))
