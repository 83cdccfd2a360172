"""Test the built-in queries on sample tables, edge-case rows with conflicting column names, and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from snapledger.llm import queries, queries_sql
from snapledger.llm.documents import read_table
from tests.cross_check import assert_same_rows, connect
from tests.llm.corpora import collect_by_doc_id

PER_DOCUMENT_QUERIES = (
    "decontamination",
    "language_id",
    "substring_dedup",
    "line_dedup",
    "license_scan",
    "jaccard_join",
    "quality_classifier",
    "source_mix",
    "toxicity",
    "fill_in_middle",
)
QUERIES_WITH_SQL = (
    "substring_dedup",
    "line_dedup",
    "jaccard_join",
    "embedding_search",
    "fill_in_middle",
    "centroid_clustering",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, samples, name):
    with connect(samples) as connection:
        result = getattr(queries, name)(spark, samples).toArrow()
        assert_same_rows(connection, result, getattr(queries_sql, name.upper()))


@pytest.mark.parametrize(
    ("name", "table", "is_right", "least"),
    [
        ("language_id", "documents", "lang_pred = lang", 0.99),
        ("quality_classifier", "labels", "predicted = quality", 0.98),
        ("toxicity", "labels", "predicted = toxic", 0.96),
    ],
)
def test_held_out_accuracy(spark, samples, name, table, is_right, least):
    labels_df = read_table(spark, samples, table)
    held_out_df = (
        getattr(queries, name)(spark, samples)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] >= least


@pytest.mark.parametrize(
    ("name", "table", "column", "wrong"),
    [
        ("language_id", "documents", "lang", "'xx'"),
        ("quality_classifier", "labels", "quality", "1 - quality"),
        ("toxicity", "labels", "toxic", "1 - toxic"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, table_folder, tmp_path, name, table, column, wrong
):
    samples = table_folder("sf0.001")
    query = getattr(queries, name)
    baseline = collect_by_doc_id(query(spark, samples))
    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, row in baseline.items() if row.held_out]
    )
    tables = {
        table_name: read_table(spark, samples, table_name)
        for table_name in ("documents", "labels")
    }
    tables[table] = tables[table].withColumn(
        column, F.when(is_held_out, F.expr(wrong)).otherwise(F.col(column))
    )
    for table_name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    assert collect_by_doc_id(query(spark, str(tmp_path))) == baseline


def test_returns_one_row_per_document_for_edge_case_and_empty_tables(
    spark, odd_tables, empty_tables
):
    def check_query(name: str) -> None:
        edge_case_df, empty_df = (
            getattr(queries, name)(spark, folder)
            for folder in (odd_tables, empty_tables)
        )
        assert sorted(collect_by_doc_id(edge_case_df)) == expected_ids, name
        assert (empty_df.collect(), empty_df.dtypes) == ([], edge_case_df.dtypes), name

    expected_ids = sorted(collect_by_doc_id(read_table(spark, odd_tables, "documents")))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_query, PER_DOCUMENT_QUERIES))
