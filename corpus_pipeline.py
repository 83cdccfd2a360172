"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source weighting.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input schema. Every stage processes texts without truncation, returns an empty DataFrame for empty input,
and passes extra columns through regardless of their names, except that the last stage sets ``epoch``.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.decontamination import drop_contaminated
from snapledger.llm.documents import read_table
from snapledger.llm.jaccard_join import drop_near_duplicates
from snapledger.llm.line_dedup import drop_repeated_lines
from snapledger.llm.mixing import Mix
from snapledger.llm.quality import QualityModel
from snapledger.llm.queries import TRAINING_MIX
from snapledger.session import build_session, new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. With no labels, keep all rows.

    Ties are kept. Scores depend only on the text, so duplicate rows and null IDs get no special handling.
    Null text is treated as empty.
    """
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return QualityModel.fit(read_table(spark, sf_dir, "documents"), labels).accepted(
        docs
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, update ``n_chars``, and drop documents that become blank.

    Each window is kept in the document with the smallest ID. Duplicate rows get the same edits.
    Rows with a null ID, or with null or blank text, pass through unchanged.
    """
    return drop_repeated_lines(docs, width=3)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8. Rows that share an ID are
    deduplicated to one. Rows with a null ID or no words never match.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, even with a few words substituted.

    Each row is checked independently, even if its ID is null or duplicated. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; ``epoch`` numbers the copies.

    A null source is its own group, rows that share an ID are sampled together, and texts without words are dropped.
    """
    return Mix(docs, TRAINING_MIX).documents()


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared work directory."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}.parquet")
        docs = read_table(spark, work_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mixed corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
