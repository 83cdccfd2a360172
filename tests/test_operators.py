"""Test the generic operators against brute-force reference results."""

import statistics
from fractions import Fraction
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from snapledger.operators.columns import (
    resolve_column,
    select_available,
    select_required,
)
from snapledger.operators.components import connected_components
from snapledger.operators.footers import drop_footer
from snapledger.operators.joins import null_safe_join, local_frame
from snapledger.operators.ranking import exact_median, with_row_number, with_running_max
from snapledger.operators.similarity import find_similar_texts
from tests.builders import collect_sorted_rows


@pytest.fixture(autouse=True)
def several_partitions(configure):
    """Disable AQE partition coalescing so small inputs span multiple tasks, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_row_numbers_are_consecutive_for_groups_spanning_partitions(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), rng.randrange(5), serial)
        for serial in range(900)
    ]
    df = local_frame(spark, rows, "group string, value int, serial int")
    numbered_df = with_row_number(df, ["group"], [F.desc("value"), "serial"])
    expected = {
        row[2]: position
        for group in ("hot", "cold", None)
        for position, row in enumerate(
            sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2])), 1
        )
    }
    assert dict(collect_sorted_rows(numbered_df, "serial", "position")) == expected


def test_running_max_carries_across_partitions(spark):
    rng = Random(5)
    values = [None] * 500 + list(range(500))
    rows = [
        (rng.choice([1, 1, 1, None]), serial, rng.choice(values))
        for serial in range(400)
    ]
    df = local_frame(spark, rows, "group int, serial int, value int")
    result_df = with_running_max(df, ["group"], ["serial"], "value", "peak")
    expected = [
        (
            serial,
            max(
                [v for g, _, v in rows[: serial + 1] if g == group and v is not None],
                default=None,
            ),
        )
        for group, serial, _ in rows
    ]
    assert collect_sorted_rows(result_df, "serial", "peak") == expected


def test_exact_median_of_odd_even_and_constant_groups(spark):
    rng = Random(2)
    groups = {
        "one": [3.0],
        "two": [1.0, 2.0],
        "same": [5.0] * 300,
        "many": [rng.random() for _ in range(500)],
    }
    rows = [
        (name, *id_and_value)
        for name, values in groups.items()
        for id_and_value in enumerate([*values, None])
    ]
    medians_df = exact_median(
        local_frame(spark, rows, "name string, id int, value double"),
        ["name"],
        "value",
        "id",
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_drop_footer_removes_trailing_rows_by_position(spark):
    positions = [(1, 5), (1, 90), (1, -3), (1, 40), (2, 1), (2, 2), (3, 7)]
    df = local_frame(spark, positions, "file_id int, row_pos bigint")
    assert collect_sorted_rows(drop_footer(df)) == [(1, -3), (1, 5)]
    assert collect_sorted_rows(drop_footer(df, length=1)) == [
        (1, -3),
        (1, 5),
        (1, 40),
        (2, 1),
    ]
    assert collect_sorted_rows(drop_footer(df, file=(), length=5)) == [(1, -3), (2, 1)]
    assert drop_footer(df, length=0).count() == 7


def test_null_safe_join_matches_null_keys(spark):
    left_df = local_frame(spark, [(None,), ("",), ("a",)], "key string")
    right_df = local_frame(spark, [(None, 1), ("", 2)], "key string, fact int")
    assert collect_sorted_rows(null_safe_join(left_df, right_df, ["key"], "left")) == [
        (None, 1),
        ("", 2),
        ("a", None),
    ]


def test_missing_columns_are_skipped_unless_required(spark):
    df = local_frame(spark, [], "a int, b int")
    assert select_available(df, ["b", "x", "a"]).columns == ["b", "a"]
    with pytest.raises(ValueError, match="x, y"):
        select_required(df, ["x", "a", "y"])


def test_resolve_column_requires_all_tokens_to_match(spark):
    headers = F.lit([None, "Código", "código del programa", "CÓDIGO PROGRAMA"])
    result = (
        spark.range(1)
        .select(resolve_column(headers, "código", "PROG"), resolve_column(headers, "x"))
        .first()
    )
    assert tuple(result) == (3, 0)


@pytest.mark.parametrize(
    "links_at_once", [1, 1_000_000], ids=["stars_only", "with_local_merging"]
)
def test_connected_components_of_chain_star_and_cycle(spark, configure, links_at_once):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(links_at_once),
            "spark.sql.shuffle.partitions": "3",
        }
    )
    chain = Random(3).sample(range(-40, 40), 80)
    star = [(999, leaf) for leaf in range(100, 160)]
    edges = [
        *pairwise(chain),
        *star,
        (200, 201),
        (201, 202),
        (202, 200),
        (201, 200),
        (300, 300),
        (301, None),
    ]
    result_df = connected_components(
        local_frame(spark, edges, "a bigint, b bigint"), "a", "b", links_at_once
    )
    expected = (
        dict.fromkeys(range(-39, 40), -40)
        | dict.fromkeys([*range(101, 160), 999], 100)
        | {201: 200, 202: 200}
    )
    assert collect_sorted_rows(result_df) == sorted(expected.items())


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = Random(4)
    words = ["gestión", "de", "la", "salud", "arte", "🎓", "derecho", "y", "aaaa"]

    def generate_rows() -> list[tuple]:
        phrases = [
            " ".join(rng.choices(words, k=rng.randint(1, 7))) for _ in range(250)
        ]
        return [
            (rng.choice([1, 1, 1, 2]), phrase)
            for phrase in [*phrases, "", None, "abc", "abcd"] * 2
        ]

    def trigrams(name: str | None) -> set[str]:
        return {name[start : start + 3] for start in range(len(name or "") - 2)}

    left, right = generate_rows(), generate_rows()
    expected = {
        (block, a, b, len(trigrams(a) & trigrams(b)) / len(trigrams(a) | trigrams(b)))
        for (block, a), (other_block, b) in product(set(left), set(right))
        if block == other_block
        and trigrams(a)
        and len(trigrams(a) & trigrams(b)) >= threshold * len(trigrams(a) | trigrams(b))
    }
    dfs = [local_frame(spark, rows, "owner int, name string") for rows in (left, right)]
    assert expected
    assert collect_sorted_rows(
        find_similar_texts(*dfs, ["owner"], "name", threshold)
    ) == sorted(expected)
