"""Detect benchmark contamination in training documents with spaced seeds, using only built-in DataFrame operations.

A seed is the hash of the words that a fixed mask selects from a short span of text. Because masks skip positions, a
seed tolerates word substitutions that would break every contiguous n-gram of the same weight. Documents are joined to
the benchmark on their seeds, and each hit is then verified word by word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.llm.documents import (
    unique_column_name,
    text_checksum,
    valid_utf8_text,
    window_starts,
    join_document_results,
)
from snapledger.operators.joins import MAX_BROADCAST_POSITIONS, broadcast_if_small
from snapledger.session import pin

# Long items are indexed as passages with this stride in words, which bounds the cost of verifying one hit.
_PASSAGE_STRIDE = 64

_LETTER = r"\p{L}\p{M}\p{N}"
# Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\\x{20000}-\\x{3FFFF}"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SeedScheme:
    """Overlap criteria and spaced seed masks. In a mask, ``#`` selects a word and ``-`` skips one."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "###-#--##")
    min_words: int = 1
    """Items with fewer words are ignored. Increase this to avoid false positives from trivial items such as "Yes"."""
    max_broadcast_seeds: int = 2_000_000
    """Benchmarks with more seeds (about 50 bytes each) use a shuffle join. This does not affect the result."""

    def __post_init__(self):
        if self.tolerance(self.window) != self.substitutions:
            raise ValueError(
                "These masks would miss some windows with that many substitutions."
            )

    def tolerance(self, length: int) -> int:
        """Return the maximum number of substitutions in ``length`` words that always leaves at least one seed intact.

        The result is capped at ``substitutions``, and is -1 if no mask fits.
        """
        seeds = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            if any(
                all(seed.intersection(changed) for seed in seeds)
                for changed in combinations(range(length), count)
            ):
                return count - 1
        return self.substitutions


DEFAULT_SCHEME = SeedScheme()


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Find all exact and near matches between windows of documents and ``benchmark`` items (``item_id``, ``text``).

    Words are lowercased runs of letters and digits; in scripts without spaces, each character is a word. By default a
    window has 13 words and allows two substitutions; the masks are validated to find every such match. A shorter item
    is a single window, allowing one substitution if it has at least 9 words and none otherwise. Texts that are null or
    have no words never match.

    Returns ``doc_id``, ``item_id``, and the ``starts`` (zero-based word offsets) and ``width`` of the matching windows.
    Each document-item pair has one row per alignment and, for long items, per passage.
    """
    passages = pin(_split_passages(benchmark, scheme))
    unique_passages = passages.select(
        "passage_id", "words", F.array_size("words").alias("length")
    ).distinct()
    # An item that is too short for every mask gets a contiguous mask of its own length.
    short_passages = unique_passages.filter(
        F.col("length") < min(map(len, scheme.masks))
    )
    contiguous_masks = sorted(
        "#" * row.length for row in short_passages.select("length").distinct().collect()
    )
    short_seeds = [
        _explode_seeds(short_passages.filter(F.col("length") == len(mask)), [mask])
        for mask in contiguous_masks
    ]
    index = reduce(
        DataFrame.union, short_seeds, _explode_seeds(unique_passages, scheme.masks)
    ).select("seed", "passage_id", F.col("position").alias("offset"), "length")
    texts = docs.select("doc_id", _words().alias("words"))
    hits = _join_seed_index(
        texts,
        pin(index),
        [*scheme.masks, *contiguous_masks],
        scheme.max_broadcast_seeds,
    )
    # Keep only the words aligned with each hit's passage, to avoid shuffling full texts.
    excerpt = F.slice(
        "words",
        F.greatest("diagonal", F.lit(0)) + 1,
        F.col("length") + F.least("diagonal", F.lit(0)),
    )
    alignments = hits.select(
        "doc_id", "passage_id", "diagonal", excerpt.alias("excerpt")
    ).distinct()
    return _verify_alignments(alignments.join(passages, "passage_id"), scheme)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, ``first_item_id`` (the smallest matching id) and ``n_overlap_words``.

    See ``find_benchmark_overlaps``. Rows with the same ``doc_id``, including null, share a result only if their texts
    are equal. Items with the same id count once, and an empty benchmark flags no rows.
    """
    overlap_position = F.explode(
        F.array_distinct(
            F.flatten(
                F.transform(
                    "starts",
                    lambda start: F.sequence(start, start + F.col("width") - 1),
                )
            )
        )
    )
    summary = (
        find_benchmark_overlaps(
            docs.select(_row_key().alias("doc_id"), "text"), benchmark, scheme
        )
        .select(
            F.col("doc_id").alias("row"),
            F.struct("item_id").alias("item"),
            overlap_position.alias("word"),
        )
        .groupBy("row")
        .agg(
            F.count_distinct("item").alias("n_items"),
            F.min("item.item_id").alias("first_item_id"),
            F.count_distinct("word").alias("n_words"),
        )
    )
    joined, result_col = join_document_results(docs, summary, {"row": _row_key()})
    result = F.col(result_col)
    return joined.withColumns(
        {
            "contaminated": result.isNotNull(),
            "n_items": F.coalesce(result["n_items"], F.lit(0)),
            "first_item_id": result["first_item_id"],
            "n_overlap_words": F.coalesce(result["n_words"], F.lit(0)),
        }
    ).drop(result_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving the input schema."""
    key_col = unique_column_name(docs, "leaked")
    overlaps = find_benchmark_overlaps(
        docs.select(_row_key().alias("doc_id"), "text"), benchmark, scheme
    )
    contaminated = broadcast_if_small(
        overlaps.select(F.col("doc_id").alias(key_col)).distinct(),
        MAX_BROADCAST_POSITIONS,
    )
    return docs.join(contaminated, _row_key() == F.col(key_col), "left_anti")


def _row_key() -> Column:
    return F.struct("doc_id", text_checksum().alias("checksum"))


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(valid_utf8_text()),
        F.lit(f"[{_LETTER}&&[^{_UNSPACED_SCRIPTS}]]+|[{_LETTER}]"),
        0,
    )


def _split_passages(benchmark: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Split benchmark items into overlapping passages, so that each window lies in exactly one passage."""
    last_start = F.greatest(F.array_size("words") - scheme.window, F.lit(0))
    return (
        benchmark.select("item_id", _words().alias("words"))
        .filter(F.array_size("words") >= max(scheme.min_words, 1))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(_PASSAGE_STRIDE)))
        )
        .select(
            "item_id",
            F.slice(
                "words", F.col("start") + 1, _PASSAGE_STRIDE + scheme.window - 1
            ).alias("words"),
        )
        .distinct()
        .withColumn("passage_id", F.xxhash64("words"))
    )


def _explode_seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Explode ``words`` into one row per ``position`` and mask. ``seed`` is null where the mask does not fit."""
    position = F.col("position")
    length = F.array_size("words")
    seeds = [
        F.when(
            position + len(mask) <= length,
            F.xxhash64(
                F.lit(mask),
                *(F.get("words", position + offset) for offset in _mask_offsets(mask)),
            ),
        )
        for mask in masks
    ]
    with_positions = texts.withColumn(
        "position", F.explode(window_starts(length, min(map(len, masks))))
    )
    return with_positions.withColumn("seed", F.explode(F.array(*seeds)))


def _join_seed_index(
    texts: DataFrame, index: DataFrame, masks: Sequence[str], max_broadcast_seeds: int
) -> DataFrame:
    """Join the seeds of ``texts`` to the index: broadcast it if small, otherwise shuffle the seeds without ``words``.

    A hit's ``diagonal`` is the offset in the text at which its passage would begin.
    """
    diagonal = F.col("position") - F.col("offset")
    if index.count() <= max_broadcast_seeds:
        return (
            _explode_seeds(texts, masks)
            .join(F.broadcast(index), "seed")
            .withColumn("diagonal", diagonal)
        )
    hits = _explode_seeds(texts, masks).join(index, "seed")
    return (
        hits.select("doc_id", "passage_id", "length", diagonal.alias("diagonal"))
        .distinct()
        .join(texts, "doc_id")
    )


def _verify_alignments(alignments: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Compare each ``excerpt`` with the aligned passage ``words``, and keep windows within the substitution limit."""
    aligned_words = F.slice(
        "words", F.greatest(-F.col("diagonal"), F.lit(0)) + 1, F.array_size("excerpt")
    )
    width = F.least(F.array_size("words"), F.lit(scheme.window))
    max_substitutions = F.get(
        F.lit(
            [max(scheme.tolerance(length), 0) for length in range(scheme.window + 1)]
        ),
        width,
    )

    def match_windows(word_matches: Column) -> Column:
        def is_within_tolerance(start: Column) -> Column:
            return (
                F.array_size(
                    F.array_remove(F.slice(word_matches, start + 1, width), True)
                )
                <= max_substitutions
            )

        return F.filter(
            window_starts(F.array_size(word_matches), width), is_within_tolerance
        )

    # Wrap the comparison in a one-element array so it is evaluated once rather than once per window.
    match_offsets = F.transform(
        F.array(F.zip_with("excerpt", aligned_words, lambda x, y: x == y)),
        match_windows,
    )[0]
    starts = F.transform(
        match_offsets, lambda start: start + F.greatest("diagonal", F.lit(0))
    )
    overlaps = alignments.select(
        "doc_id", "item_id", starts.alias("starts"), width.alias("width")
    )
    return overlaps.filter(F.array_size("starts") > 0)
