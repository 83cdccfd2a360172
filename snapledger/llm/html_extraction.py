"""Main text extraction from web pages using gradient-boosted trees over DOM nodes.

For each block element, the model estimates the log odds that it contains main text from its subtree's text density,
attribute keywords, depth and siblings (``html_features``). Classifying nodes independently could keep a paragraph
inside a dropped sidebar, so decoding selects the most likely labelling of the whole page in which every kept node
has a kept parent. Parsing, scoring and decoding all run within the input partition, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.boosting import BoostedTrees, BoostingConfig
from snapledger.llm.html_features import node_features
from snapledger.llm.html_layouts import generate_pages
from snapledger.llm.html_tree import Forest
from snapledger.llm.tokens import lengths_to_offsets, parent_indices, iter_chunks
from snapledger.session import pin

BLOCK_SEPARATOR = "\n\n"
DEFAULT_BOOSTING = BoostingConfig()

# Per-task batch sizes: bytes of HTML for parsing, and number of nodes for scoring.
_CHUNK_BYTES = 1 << 20
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MainTextModel:
    """Separates a page's article from its menus, headers, footers, sidebars, notices, adverts, forms and comments."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_nodes: int = 120_000,
        boosting: BoostingConfig = DEFAULT_BOOSTING,
    ) -> "MainTextModel":
        """Train on pages with ``html`` and ``main_text`` columns, where main text blocks are separated by newlines.

        Executors convert all pages to labelled nodes. Training uses at most ``max_nodes`` of them (about 500 bytes
        each), sampled by a hash of page and node position. Rows with a null in either column are skipped, and
        duplicate pages are not removed. Raises ``ValueError`` if no page contains text.
        """
        valid_pages = pages.filter(F.isnotnull("html") & F.isnotnull("main_text"))
        labelled = valid_pages.select(
            F.xxhash64("html", "main_text").alias("page"),
            _valid_utf8_column("html"),
            _valid_utf8_column("main_text"),
        )
        nodes = pin(
            labelled.mapInArrow(
                _label_nodes, "page bigint, place bigint, label boolean, x array<float>"
            )
        )
        n_nodes = nodes.count()
        if not n_nodes:
            raise ValueError("There is no labelled page with any text to learn from.")
        sampled_nodes = nodes.filter(
            F.pmod(F.xxhash64("page", "place"), F.lit(n_nodes)) < max_nodes
        )
        sample = sampled_nodes.toArrow().sort_by(
            [("page", "ascending"), ("place", "ascending")]
        )[:max_nodes]
        feature_matrix = (
            pc.list_flatten(sample["x"]).to_numpy().reshape(len(sample), -1)
        )
        return cls(
            BoostedTrees.fit(feature_matrix, sample["label"].to_numpy(), boosting)
        )

    @classmethod
    def of_common_layouts(
        cls, spark: SparkSession, n_pages: int = 4000
    ) -> "MainTextModel":
        """Train on synthetic pages with common site layouts, so no labelled data is required."""
        return cls.fit(generate_pages(spark, n_pages))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MainTextModel":
        """Load a model written by :meth:`save`. Raises ``ValueError`` if it uses a feature that no longer exists."""
        table = spark.read.parquet(path).toArrow().sort_by("tree")
        names = _feature_names()
        if unknown := set(pc.list_flatten(table["features"]).to_pylist()) - set(names):
            raise ValueError(
                f"The model uses unknown features: {', '.join(sorted(unknown))}"
            )
        features = np.array(
            [list(map(names.index, tree)) for tree in table["features"].to_pylist()]
        )
        thresholds = np.array(table["thresholds"].to_pylist(), np.float32)
        return cls(
            BoostedTrees(features, thresholds, np.array(table["leaves"].to_pylist()))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet, one row per tree, so later crawls can skip training."""
        trees = self.trees
        names = np.array(_feature_names())
        columns = {
            "features": names[trees.features],
            "thresholds": trees.thresholds,
            "leaves": trees.leaves,
        }
        data = {"tree": np.arange(len(trees.leaves))} | {
            name: values.tolist() for name, values in columns.items()
        }
        spark.createDataFrame(pa.table(data)).coalesce(1).write.parquet(path)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add ``text``, the main text extracted from the full ``html``, and ``n_chars``, its length in code points.

        Character references are decoded and whitespace within a block is collapsed. Blocks are joined in document
        order with a blank line. Scripts, styles, form controls and hidden elements are always excluded. Inline text
        marked as an advert is classified separately, and is either kept in place or removed without splitting its block.

        Null, empty and boilerplate-only pages produce an empty string. Malformed or truncated markup is parsed on a
        best-effort basis, with no length or depth limit. Nodes with even odds are dropped. Duplicate rows get the same result.
        """

        def extract_batch(html: pa.Array) -> pa.Array:
            text_chunks = (
                self.main_texts(html[rows].to_pylist())
                for rows in iter_chunks(html, _CHUNK_BYTES)
            )
            return pa.concat_arrays(
                [pa.array(texts, pa.string()) for texts in text_chunks]
            )

        extracted = pages.withColumn(
            "text", F.arrow_udf(extract_batch, "string")(_valid_utf8_column("html"))
        )
        return extracted.withColumn("n_chars", F.length("text").cast("bigint"))

    def main_texts(self, pages: list[str]) -> list[str]:
        """Return the main text of each page in a small batch."""
        forest = Forest.parse(pages)
        margins = np.full(len(forest.texts), -np.inf)
        for nodes, feature_matrix in _iter_feature_batches(forest):
            margins[nodes] = self.trees.margins(feature_matrix)
        keep_mask = decode(forest.parents.tolist(), margins.tolist())
        texts = list(forest.texts)
        for inline_node, full_text in forest.inserts.items():
            texts[inline_node - 1 : inline_node + 1] = (
                full_text if keep_mask[inline_node] else texts[inline_node - 1]
            ), ""
        return [
            BLOCK_SEPARATOR.join(
                filter(None, compress(texts[root:end], keep_mask[root:end]))
            )
            for root, end in zip(forest.roots, forest.ends[forest.roots], strict=True)
        ]


def decode(parents: list[int], margins: list[float]) -> list[bool]:
    """Return the node mask that maximises the total margin, subject to every kept node having a kept parent.

    Parents must precede their children, and a root is its own parent. A bottom-up pass computes each node's gain as its
    margin plus its children's positive gains. A top-down pass keeps nodes with a positive gain and a kept parent.
    """
    gains = list(margins)
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask: list[bool] = []
    for node, (parent, gain) in enumerate(zip(parents, gains, strict=True)):
        keep_mask.append(gain > 0 and (parent == node or keep_mask[parent]))
    return keep_mask


def _valid_utf8_column(name: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))).alias(name)


def _feature_names() -> list[str]:
    return list(node_features(Forest.parse([""])))


def _iter_feature_batches(forest: Forest) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (node indices, feature matrix) for nodes whose subtree contains text."""
    features = node_features(forest)
    nodes_with_text = np.flatnonzero(features["chars"])
    for start in range(0, len(nodes_with_text), _SCORING_BATCH_SIZE):
        nodes = nodes_with_text[start : start + _SCORING_BATCH_SIZE]
        yield nodes, np.stack(
            [values[nodes] for values in features.values()], axis=1, dtype=np.float32
        )


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield node features and labels. A node is positive if its subtree contains a block of its page's main text."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_chunks(batch["html"], _CHUNK_BYTES)
    ):
        forest = Forest.parse(chunk["html"].to_pylist())
        page_indices = parent_indices(np.append(forest.roots, len(forest.texts)))
        main_texts = chunk["main_text"].to_pylist()
        main_blocks = [
            {" ".join(line.split()) for line in text.split("\n")} - {""}
            for text in main_texts
        ]
        is_main = [
            text in main_blocks[page]
            for text, page in zip(forest.texts, page_indices, strict=True)
        ]
        for inline_node, full_text in forest.inserts.items():
            is_main[inline_node] = full_text in main_blocks[page_indices[inline_node]]
            is_main[inline_node - 1] |= is_main[inline_node]
        main_prefix_sums = lengths_to_offsets(is_main)
        labels = main_prefix_sums[forest.ends] > main_prefix_sums[:-1]
        for nodes, feature_matrix in _iter_feature_batches(forest):
            yield pa.record_batch(
                {
                    "page": chunk["page"].take(page_indices[nodes]),
                    "place": nodes - forest.roots[page_indices[nodes]],
                    "label": labels[nodes],
                    "x": pa.ListArray.from_arrays(
                        np.arange(len(nodes) + 1) * feature_matrix.shape[1],
                        feature_matrix.ravel(),
                    ),
                }
            )
