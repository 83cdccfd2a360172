"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators.joins import (
    null_safe_join,
    broadcast_if_small,
    fetch_rows_by_key,
)
from snapledger.queries import archive, audits, dashboard, history, ledger, listings
from snapledger.session import batched_listing, estimate_parallelism
from snapledger.sources.archive import compute_file_sizes
from snapledger.sources.ledger import deduplicate_entries
from snapledger.sources.tables import Tables

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def data_dir(table_folder) -> str:
    return table_folder("sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        archive.previous_snapshot,
        audits.snapshot_timeline,
        dashboard.before_after_pairs,
        dashboard.detail_report,
        history.field_change_log,
        ledger.run_volume_anomalies,
        listings.match_count,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, data_dir, plan_of, query):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", plan_of(query(spark, data_dir))
    )


def test_key_reconciliation_prunes_columns_and_pushes_down_file_filter(
    spark, data_dir, plan_of
):
    plan = plan_of(audits.key_reconciliation(spark, data_dir), "formatted")
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<file_id:bigint,row_pos:bigint,program_code:string>"
    ]
    assert re.search(r"PushedFilters: .*In\(file_id", plan)


@pytest.mark.parametrize(
    "query", [history.net_changes, history.reverted_changes, history.returning_programs]
)
def test_program_history_uses_two_shuffles_after_partial_aggregation(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_min_by" in plan.rpartition("Exchange hashpartitioning")[2]


def test_window_group_limit_reduces_rows_before_shuffle(spark, data_dir, plan_of):
    tables = Tables(spark, data_dir)
    for df in (
        deduplicate_entries(tables.ledgers()),
        compute_file_sizes(tables.archive_rows()),
    ):
        assert re.search("WindowGroupLimit.*Partial", plan_of(df))


def test_skewed_partition_is_split_in_join_with_own_aggregate(
    spark, configure, plan_of
):
    configure(
        NO_AUTOMATIC_BROADCAST
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key"
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_join_is_used_only_within_row_limit(
    spark, configure, plan_of, limit, join
):
    configure(NO_AUTOMATIC_BROADCAST)
    df = spark.range(100)
    small_df = spark.range(10).withColumn("fact", F.col("id") * 2)
    for joined_df in (
        df.join(broadcast_if_small(small_df, limit), "id"),
        fetch_rows_by_key(df, small_df, ["id"], limit),
    ):
        assert join in plan_of(joined_df)
        assert joined_df.count() == 10


def test_batched_listing_restores_config_and_respects_explicit_setting(spark):
    session = spark.newSession()
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with batched_listing(session):
        assert session.conf.get(config_key) == str(estimate_parallelism(session))
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "77")
    with batched_listing(session):
        assert session.conf.get(config_key) == "77"
