"""Exact Jaccard self-join on word shingles, and near-duplicate removal based on it.

Documents are compared in size-banded tiles (see ``jaccard_tiles``). Size bands alone would leave a constant fraction of
all pairs, so candidates are first pruned in lossless steps:

* Shingles are counted across the corpus. Those that occur in exactly the same documents are interchangeable and are
  merged into one weighted *bundle*. Documents with too few shared shingles to reach the threshold are pruned.
* Documents with the same size and bundles share a *profile*, which is compared once for all of them. This covers exact
  duplicates, as well as copies that differ only in a unique serial number or date.
* Linked profiles must share one of their rarest bundles (the prefix filter of Chaudhuri et al., 2006). The smallest id
  with a bundle in its prefix is that bundle's *hub*, and only profiles with a common hub share tiles.

Text is never shuffled and pairs are never materialised as rows: a tile returns link counts and spanning star edges.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.llm.documents import unique_column_name, text_checksum
from snapledger.llm.jaccard_tiles import (
    TILE_KEY,
    TILE_LINKS_SCHEMA,
    link_tile,
    size_bands,
)
from snapledger.llm.tokens import lengths_to_offsets, parent_indices, segment_sums
from snapledger.llm.window_counts import CountedChunk, WindowCounter
from snapledger.operators.components import connected_components
from snapledger.operators.joins import (
    MAX_BROADCAST_POSITIONS,
    null_safe_join,
    broadcast_if_small,
)
from snapledger.operators.ranking import keep_first
from snapledger.session import materialize

MAX_BLOCK_SHINGLES = 500_000

_CELL = ("hub", "band")
_PROFILES = """doc_id bigint, n_shingles bigint, profile binary, band int, bundles array<bigint>,
               weights array<int>, prefix array<bigint>"""


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_size: int = 512,
    **size_options: int,
) -> DataFrame:
    """Link all documents whose shingle sets have Jaccard similarity >= ``threshold`` and find connected components.

    A shingle is ``width`` consecutive words, split on ASCII whitespace, with A-Z lowercased. A shorter text is a single
    shingle. A text that is null or has no words has no shingles and is never linked.

    Returns only ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``n_links`` per
    row. Duplicate rows link like any other copies; rows with a null ``doc_id`` are dropped. A tile pairs two blocks of
    about ``block_size`` profiles. Neither that nor ``size_options`` (see ``WindowCounter``) affects the result.

    Counting links within a cluster of similar but distinct texts takes one comparison per link. If ``count_links`` is
    false, ``n_links`` is omitted and most of such a cluster is connected in linear time.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1."
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    counter = WindowCounter(
        width, holders="digest", lower_case=True, short_texts_count=True, **size_options
    )
    doc_profiles = materialize(
        counter.apply(docs, partial(_build_profiles, min_similarity), _PROFILES)
    )
    profile_aggs = [
        F.any_value(name).alias(name)
        for name in ("n_shingles", "band", "bundles", "weights", "prefix")
    ]
    profiles = materialize(
        doc_profiles.filter(F.isnotnull("profile"))
        .groupBy("profile")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), *profile_aggs)
    )
    partitioner = _TilePartitioner(profiles, min_similarity, block_size)
    links = partitioner.all_links() if count_links else partitioner.spanning_links()

    linked = null_safe_join(
        doc_profiles.filter(F.isnotnull("profile")),
        _assign_components(profiles, links, min_similarity),
        ["profile"],
        "left",
    )
    result = linked.unionByName(
        doc_profiles.filter(F.isnull("profile")), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component, choosing the smallest ``doc_id``. All rows with a null ``doc_id`` are kept."""
    components = jaccard_components(docs, width, threshold, count_links=False)
    ids = components.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id = component_id) AS stays"), F.expr("count(*) AS n")
    )
    # Select only dropped or non-unique ids. As long as they fit in a broadcast, no text is shuffled.
    affected_ids = materialize(ids.filter("NOT stays OR n > 1"))
    join_key = unique_column_name(docs, "listed")

    def join_on_ids(selected_ids: DataFrame, how: str) -> DataFrame:
        lookup = broadcast_if_small(
            selected_ids.select(F.col("doc_id").alias(join_key)),
            MAX_BROADCAST_POSITIONS,
        )
        return docs.join(lookup, F.col("doc_id") == F.col(join_key), how)

    unaffected_docs = join_on_ids(affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("stays")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicates = join_on_ids(duplicate_ids, "left_semi").select(
        "doc_id", text_checksum().alias("sum"), F.struct("*").alias("row")
    )
    return unaffected_docs.union(
        keep_first(duplicates, ["doc_id"], ["sum"]).select("row.*")
    )


def _build_profiles(threshold: Fraction, piece: CountedChunk) -> pa.Table:
    """Compute each document's shingle count and, if it shares enough shingles to link, its bundles, rarest first."""
    is_shared = ~piece.again & (piece.n_docs > 1)
    sizes = segment_sums(~piece.again, piece.bounds)
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    slack = segment_sums(is_shared, piece.bounds) - min_overlaps
    rows = parent_indices(piece.bounds)
    is_candidate = is_shared & (slack >= 0)[rows]
    bundles = (
        pa.table(
            {
                "row": rows[is_candidate],
                "n_docs": piece.n_docs[is_candidate],
                "bundle": piece.holders[is_candidate],
            }
        )
        .group_by(["row", "n_docs", "bundle"], use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by(
            [("row", "ascending"), ("n_docs", "ascending"), ("bundle", "ascending")]
        )
    )
    rows, bundle_ids, weights = (
        bundles[name].to_numpy() for name in ("row", "bundle", "count_all")
    )
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(sizes)))
    # A match can miss at most ``slack`` of the shared shingles, so it must contain one of the first ``slack + 1``.
    cumulative_weights = lengths_to_offsets(weights)
    in_prefix = (
        cumulative_weights[:-1] - cumulative_weights[offsets[rows]] <= slack[rows]
    )
    profiles = [
        (
            xxhash.xxh3_128_digest(bundle_ids[start:end].tobytes(), seed=size)
            if start < end
            else None
        )
        for size, start, end in zip(
            sizes.tolist(), offsets[:-1], offsets[1:], strict=True
        )
    ]
    return pa.table(
        {
            "doc_id": piece.doc_ids,
            "n_shingles": sizes,
            "profile": pa.array(profiles, pa.binary()),
            "band": size_bands(sizes, threshold).astype(np.int32),
            "bundles": pa.ListArray.from_arrays(offsets, bundle_ids),
            "weights": pa.ListArray.from_arrays(offsets, weights.astype(np.int32)),
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(in_prefix)[offsets], bundle_ids[in_prefix]
            ),
        }
    )


class _TilePartitioner:
    """Partition profiles into tiles and compare them within each tile.

    For each of its hubs, a profile is assigned to the (hub, band) cells of its own size band and the band below. Large
    cells are split into blocks, and a pair of blocks forms a tile, so a hot key spreads over many bounded-size tasks.
    """

    def __init__(self, profiles: DataFrame, threshold: Fraction, block_size: int):
        self._profiles = profiles
        self._threshold = threshold
        self._block_size = block_size
        postings = profiles.select(
            "profile", "node", "n_shingles", "band", F.explode("prefix").alias("bundle")
        )
        hubs = (
            postings.groupBy("bundle")
            .agg(F.min("node").alias("hub"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        members = materialize(
            null_safe_join(postings, hubs, ["bundle"])
            .groupBy("profile", "node", "n_shingles", F.col("band").alias("own_band"))
            .agg(F.collect_set("hub").alias("hubs"))
        )
        self._seats = (
            members.withColumn("hub", F.explode("hubs"))
            .withColumn("band", F.explode(F.array("own_band", F.col("own_band") - 1)))
            .withColumn(
                "smaller_hubs",
                F.filter("hubs", lambda other_hub: other_hub < F.col("hub")),
            )
        )

    def all_links(self) -> DataFrame:
        """Compute all links, counting each exactly once."""
        return self._links(self._seats, F.lit(True))

    def spanning_links(self) -> DataFrame:
        """Compute a subset of the links that yields the same connected components.

        One block per cell is first compared with the whole cell, which connects most of a large near-duplicate cluster.
        A second pass compares the remaining pairs, skipping those within the cell's largest component.
        """
        cells = materialize(
            self._seats.groupBy(*_CELL).agg(
                self._n_blocks(F.lit(True)).alias("n_blocks")
            )
        )
        assignments = null_safe_join(self._seats, cells, _CELL)
        is_probe = F.pmod(F.hash("profile"), "n_blocks") == 0
        links = self._links(assignments, is_probe)
        if cells.filter("n_blocks > 1").isEmpty():
            return links
        remaining = materialize(
            assignments.filter(~is_probe)
            .join(connected_components(links, "node", "root"), "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        sizes = remaining.groupBy(*_CELL, "component").count()
        largest = sizes.groupBy(*_CELL).agg(
            F.max(F.struct("count", "component"))["component"].alias("largest")
        )
        return links.union(
            self._links(
                null_safe_join(remaining, largest, _CELL),
                F.col("component") != F.col("largest"),
            )
        )

    def _n_blocks(self, condition: Column) -> Column:
        n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / self._block_size,
                n_shingles / MAX_BLOCK_SHINGLES,
            )
        )

    def _links(self, assignments: DataFrame, is_probe: Column) -> DataFrame:
        """Compute the links within each cell that involve at least one probe. Probe blocks are numbered first."""
        has_candidates = (
            (F.count("*") > 1)
            & (F.min("own_band") == F.col("band"))
            & F.bool_or(is_probe)
        )
        cells = assignments.groupBy(*_CELL).agg(
            F.when(has_candidates, self._n_blocks(is_probe)).alias("n_probing"),
            self._n_blocks(~is_probe).alias("n_other"),
        )
        profile_hash = F.xxhash64("profile")
        n_probing = F.col("n_probing")
        block = F.when(is_probe, F.pmod(profile_hash, n_probing)).otherwise(
            n_probing + F.pmod(profile_hash, "n_other")
        )
        n_paired_blocks = n_probing + F.when(is_probe, F.col("n_other")).otherwise(0)
        tiled = (
            null_safe_join(assignments, cells.dropna(), _CELL)
            .withColumn("block", block)
            .withColumn("met", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
            .withColumns(
                {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
            )
            .select(*TILE_KEY, "profile", "block", "own_band", "smaller_hubs")
            .join(self._profiles.drop("band", "prefix"), "profile")
        )
        threshold = self._threshold
        return materialize(
            tiled.groupBy(*TILE_KEY).applyInArrow(
                lambda members: link_tile(members, threshold), TILE_LINKS_SCHEMA
            )
        )


def _assign_components(
    profiles: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each profile whose documents have at least one link."""
    components = connected_components(links, "node", "root")
    external_links = links.groupBy("profile").agg(F.sum("n_links").alias("n_outside"))
    overlap = F.aggregate(
        "weights", F.lit(0).cast("bigint"), lambda acc, weight: acc + weight
    )
    copies_match = (
        overlap * threshold.denominator
        >= (2 * F.col("n_shingles") - overlap) * threshold.numerator
    )
    internal_links = profiles.select(
        "profile",
        "node",
        F.when(copies_match, F.col("copies") - 1).otherwise(0).alias("n_inside"),
    )
    return (
        internal_links.join(external_links, "profile", "left")
        .withColumn("n_links", F.col("n_inside") + F.coalesce("n_outside", F.lit(0)))
        .filter("n_links > 0")
        .join(components, "node", "left")
        .select(
            "profile", "n_links", F.coalesce("component", "node").alias("component_id")
        )
    )
