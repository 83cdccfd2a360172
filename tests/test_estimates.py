"""Test sketch accuracy against exact results and evaluate models on held-out programs."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations
from random import Random

import numpy as np
import pytest

from snapledger.plans import models, sketches
from snapledger.queries import common_sql as sql
from snapledger.queries import estimates
from tests.builders import (
    archive,
    entry,
    with_row_positions,
    program,
    collect_sorted_rows,
)
from tests.cross_check import connect


@pytest.fixture(scope="module", params=["sf0.1", "sf0.01", "awkward", "empty"])
def data_dir(request, table_folder) -> str:
    return table_folder(request.param)


@pytest.fixture
def exact(data_dir):
    with connect(data_dir) as connection:
        yield lambda query: connection.sql(
            f"WITH {sql.LEDGER_CTES}, {sql.LOOKUP_CTES}, {sql.SNAPSHOT_CTES} {query}"
        ).fetchall()


def test_approx_distinct_modified_is_within_tolerance(spark, data_dir, exact):
    expected = exact(
        """
        SELECT d, y, count(*), count(DISTINCT program_id)
        FROM (SELECT coalesce(division, 'Sin clasificar') AS d, coalesce(year(run_date)::VARCHAR, 'N/A') AS y,
                program_id
            FROM modifications WHERE program_id NOT NULL)
        GROUP BY CUBE (d, y) HAVING count(*) > 0 ORDER BY d NULLS FIRST, y NULLS FIRST"""
    )
    actual = collect_sorted_rows(estimates.approx_distinct_modified(spark, data_dir))
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in expected
    ]


def test_sketch_updates_are_incremental_and_idempotent(make_tables, store):
    for codes in (range(30), range(20, 50), range(20, 50)):
        entries = make_tables(
            ledger_modified=with_row_positions(
                [entry(code, "1/1/25") for code in codes]
            )
        ).ledgers()
        sketches.extend_modified_sketches(entries, store, batch=str(codes))
    assert collect_sorted_rows(sketches.distinct_modified(store))[0] == (
        None,
        None,
        60,
        50,
    )


def test_approx_tuition_quantiles_are_within_rank_tolerance(spark, data_dir, exact):
    groups = exact("""
        SELECT file_date, coalesce(study_level, 'N/A'), list(tuition ORDER BY tuition) FROM firsts WHERE tuition > 0
        GROUP BY 1, 2 ORDER BY 1, 2""")
    actual = collect_sorted_rows(estimates.approx_tuition_quantiles(spark, data_dir))
    for (date, level, values), row in zip(groups, actual, strict=True):
        count, quantiles = len(values), row[5:]
        assert row[:5] == (date, level, count, values[0], values[-1])
        assert list(quantiles) == sorted(quantiles)
        assert set(quantiles) <= set(values)
        for probability, value in zip((0.25, 0.5, 0.75, 0.95), quantiles, strict=True):
            tolerance = 0.01 * count + 1
            assert (
                bisect_left(values, value) - tolerance
                <= probability * count
                <= bisect_right(values, value) + tolerance
            )


def test_approx_frequent_values_are_within_tolerance(spark, data_dir, exact):
    expected = exact("""
        SELECT change_type, facet, label, count(*), sum(count(*)) OVER (PARTITION BY change_type, facet)
        FROM (SELECT change_type, unnest(['institution_name', 'municipality', 'program_name']) AS facet,
            coalesce(unnest([institution_name, municipality, program_name]), 'N/A') AS label FROM ledgers)
        GROUP BY 1, 2, 3""")
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            estimates.approx_frequent_values(spark, data_dir)
        )
    }
    assert actual.keys() <= {row[:3] for row in expected if row[3] >= 0.0025 * row[4]}
    for *key, count, total in expected:
        if count > 0.005 * total or tuple(key) in actual:
            assert actual[tuple(key)] == (
                pytest.approx(count, abs=0.0025 * total),
                total,
            )


def test_approx_snapshot_overlap_is_within_tolerance_for_all_pairs(
    spark, data_dir, exact
):
    files = exact("""
        SELECT file_id, list(DISTINCT program_id) FROM clean JOIN archive_files USING (file_id) WHERE readable
        GROUP BY 1 ORDER BY 1""")
    expected = [
        (
            a,
            b,
            pytest.approx(len(x & y) / len(x | y), abs=0.05),
            pytest.approx(len(x | y), rel=0.05, abs=2),
        )
        for (a, x), (b, y) in combinations(
            [(file_id, set(codes)) for file_id, codes in files], 2
        )
    ]
    actual = collect_sorted_rows(estimates.approx_snapshot_overlap(spark, data_dir))
    assert actual == expected
    assert all(0 <= row[2] <= 1 for row in actual)


def test_suggest_division_meets_accuracy_threshold(spark, data_dir, exact):
    expected = exact("""
        SELECT program_id,
            CASE WHEN known IS NULL THEN 'unlabelled' WHEN program_id % 5 = 0 THEN 'test' ELSE 'train' END,
            known
        FROM firsts LEFT JOIN (SELECT field, nullif(max(division), 'Sin clasificar') AS known FROM divisions GROUP BY 1
            HAVING count(*) = 1) ON field = field_detailed
        WHERE age = 1 ORDER BY 1""")
    actual = collect_sorted_rows(estimates.suggest_division(spark, data_dir))
    assert [row[:3] for row in actual] == expected
    assert {row[3] for row in actual} <= (
        {row[2] for row in actual if row[1] == "train"} or {None}
    )
    is_correct = [
        label == prediction for _, split, label, prediction in actual if split == "test"
    ]
    if len(is_correct) >= 150:
        assert np.mean(is_correct) >= (0.7 if len(is_correct) >= 1500 else 0.4)


def test_impute_tuition_outperforms_median_baseline(spark, data_dir, exact):
    expected = exact("""
        SELECT program_id, if(tuition > 0, if(program_id % 5 = 0, 'test', 'train'), 'missing'), tuition FROM firsts
        WHERE age = 1 ORDER BY 1""")
    actual = collect_sorted_rows(estimates.impute_tuition(spark, data_dir))
    assert [row[:3] for row in actual] == expected
    train_labels = [float(row[2]) for row in actual if row[1] == "train"]
    assert all(
        0 < row[3] < math.inf if train_labels else row[3] is None for row in actual
    )
    held_out = np.log(
        [(float(row[2]), row[3]) for row in actual if row[1] == "test" and train_labels]
    )
    if len(held_out) >= 150:
        y_true, y_pred = held_out.T
        assert (
            np.abs(y_true - y_pred).mean()
            <= 0.7 * np.abs(y_true - np.log(np.median(train_labels))).mean()
        )


def test_removal_risk_meets_auc_threshold(spark, data_dir, exact):
    expected = exact("""
        SELECT program_id, file_date, program_id NOT IN (SELECT program_id FROM firsts WHERE age = 1) FROM firsts
        WHERE age = 7 AND nth > 1 ORDER BY 1""")
    actual = collect_sorted_rows(estimates.removal_risk(spark, data_dir))
    assert [row[:3] for row in actual] == expected
    assert all(0 <= row[3] <= 1 for row in actual)
    removed_scores, retained_scores = (
        np.array([row[3] for row in actual if row[2] is label])
        for label in (True, False)
    )
    if len(removed_scores) >= 100:
        auc = (
            np.sign(np.subtract.outer(removed_scores, retained_scores)).mean() + 1
        ) / 2
        assert auc >= (0.63 if len(removed_scores) >= 1000 else 0.55)


def test_held_out_tuitions_do_not_leak_into_training(make_tables):
    def predict_tuitions(held_out_tuition: str) -> list[float]:
        rows = [
            program(
                code,
                sector="AB"[code % 2],
                tuition=str(1000 + code % 2 * 9000) if code % 5 else held_out_tuition,
            )
            for code in range(60)
        ]
        return [
            row[-1]
            for row in collect_sorted_rows(
                models.impute_tuition(make_tables(**archive({1: rows})).archive())
            )
        ]

    assert predict_tuitions("1") == pytest.approx(predict_tuitions("99999999"))


def test_snapshots_after_the_cutoff_do_not_affect_risk(make_tables):
    rows = [program(code, sector="AB"[code < 12]) for code in range(40)]

    def predict_risks(seed: int) -> list[float]:
        source = make_tables(
            **archive({1: rows, 2: rows[8:], 3: Random(seed).sample(rows, 20)})
        ).archive()
        return [
            row[-1]
            for row in collect_sorted_rows(models.removal_risk(source, horizon=1))
        ]

    baseline_risks = predict_risks(1)
    assert baseline_risks == pytest.approx(predict_risks(2))
    assert baseline_risks[0] > baseline_risks[-1]


def test_models_handle_single_training_example(make_tables):
    rows = [program(1, field_detailed="f"), {"program_code": "2"}]
    lookup = with_row_positions([{"field_detailed": "f", "division": "A"}])
    tables = make_tables(**archive({1: rows, 2: rows}), field_divisions=lookup)
    source = tables.archive()
    assert collect_sorted_rows(
        models.suggest_division(source, tables.lookup()), "suggested_division"
    ) == [("A",), ("A",)]
    assert (
        collect_sorted_rows(models.impute_tuition(source), "estimate")
        == [(pytest.approx(1000),)] * 2
    )
    assert collect_sorted_rows(models.removal_risk(source, horizon=0), "risk") == [
        (0,),
        (0,),
    ]
