"""Predefined queries that run each operator on the full documents, labels, benchmark, embeddings and pages tables.

The classifiers exclude one fold of the documents from training and flag it as ``held_out``, so that their accuracy can
be measured on the result.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.clustering import cluster_vectors
from snapledger.llm.decontamination import flag_contaminated
from snapledger.llm.documents import WHITE_SPACE, read_table, valid_utf8_text
from snapledger.llm.fill_in_middle import LINE_PATTERN, FimConfig, apply_fim, invert_fim
from snapledger.llm.html_extraction import MainTextModel
from snapledger.llm.jaccard_join import jaccard_components
from snapledger.llm.language_id import LanguageModel
from snapledger.llm.license_scan import scan_licenses
from snapledger.llm.license_templates import BASE_PHRASES, KNOWN_LICENSES
from snapledger.llm.line_dedup import remove_repeated_lines
from snapledger.llm.mixing import Mix, MixingConfig
from snapledger.llm.nearest_neighbours import nearest_neighbours
from snapledger.llm.quality import QualityModel
from snapledger.llm.substring_dedup import remove_repeated_passages
from snapledger.llm.toxicity import ToxicityModel
from snapledger.operators.joins import local_frame

TRAINING_MIX = MixingConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
LINE_INFILLING = FimConfig(seed=7, unit=LINE_PATTERN, percent=100, spm_percent=50)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with counts of matched items and overlapping words."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "first_item_id", "n_overlap_words"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 13-word passages and return each document's word counts and a digest of the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), width=13
    )
    whitespace_pattern = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"
    normalised_text = F.trim(
        F.regexp_replace(valid_utf8_text(), whitespace_pattern, " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and return each document's line counts and remaining text."""
    deduped = remove_repeated_lines(read_table(spark, data_dir, "documents"), width=3)
    return deduped.select("doc_id", "n_lines", "n_removed", "text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions and labels, all matched template labels, and the highest score."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    spans, base_spans = F.col("spans"), F.col("base")
    base_templates = [KNOWN_LICENSES.index(phrase) for phrase in BASE_PHRASES]
    return (
        scan_licenses(read_table(spark, data_dir, "documents"), KNOWN_LICENSES)
        .withColumn(
            "base", F.filter(spans, lambda span: span["template"].isin(base_templates))
        )
        .select(
            "doc_id",
            "n_words",
            F.array_size(base_spans).cast("bigint").alias("n_base"),
            F.array_min(base_spans["start"]).alias("first_word"),
            F.array_max(base_spans["start"]).alias("last_word"),
            format_labels(base_spans).alias("base_labels"),
            format_labels(spans).alias("labels"),
            F.coalesce(F.array_max(spans["score"]), F.lit(0.0)).alias("score"),
        )
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at a Jaccard threshold of 0.8."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"),
        width=5,
        threshold=0.8,
        count_links=False,
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    return (
        QualityModel.fit(docs, labels)
        .score(docs)
        .select("doc_id", held_out, "score", "predicted")
    )


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return Mix(read_table(spark, data_dir, "documents"), TRAINING_MIX).shares()


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("toxic").alias("label"))
    )
    return (
        ToxicityModel.fit(docs, labels)
        .score(docs)
        .select("doc_id", held_out, "score", "predicted")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length with a model trained on common site layouts."""
    extracted = MainTextModel.of_common_layouts(spark).extract(
        read_table(spark, data_dir, "pages")
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with digests of the output and the restored text."""
    examples = apply_fim(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        LINE_INFILLING,
    )
    return invert_fim(examples, LINE_INFILLING).selectExpr(
        "doc_id",
        "n_units AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    )


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=40, five iterations) and return each vector's cluster, distance, inertias and centroid digest."""
    result = cluster_vectors(
        read_table(spark, data_dir, "embeddings"),
        k=40,
        dimension=64,
        rounds=5,
        scale=256,
        seed=2,
    )
    centroid_strings = (",".join(map(str, centroid)) for centroid in result.centroids)
    digests = enumerate(
        hashlib.sha256(text.encode()).hexdigest() for text in centroid_strings
    )
    clusters = result.clusters.join(
        local_frame(spark, digests, "cluster int, centroid_sha256 string"), "cluster"
    )
    return result.members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")
