"""Tests for cohort survival across snapshots, using hand-computed results and a set-based reference."""

import random

from snapledger.operators.joins import local_frame
from snapledger.plans.cohorts import cohort_survival, surviving_keys
from tests.builders import archive, day, program, collect_sorted_rows


def test_reappearing_program_counts_as_listed_but_not_continuously_listed(make_tables):
    codes_by_file = {1: [1, "1.0", 2], 2: [1, 3, "s/c"], 3: None, 4: [" 1 ", 2]}
    tables = make_tables(
        **archive(
            {
                file_id: codes and list(map(program, codes))
                for file_id, codes in codes_by_file.items()
            }
        )
    )
    assert collect_sorted_rows(cohort_survival(tables.archive())) == [
        (day(1), day(1), 2, 2, 2, 1.0),
        (day(1), day(2), 2, 1, 1, 0.5),
        (day(1), day(4), 2, 2, 1, 1.0),
        (day(2), day(2), 1, 1, 1, 1.0),
        (day(2), day(4), 1, 0, 0, 0.0),
    ]


def test_surviving_keys_matches_set_reference_with_null_and_skewed_keys(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, *range(60)]), rng.choice([0, 1, 2, 4])) for _ in range(200)
    ] + [(99, 1)] * 100
    keys = [{key for key, row_step in rows if row_step == step} for step in range(6)]
    expected = [
        (
            first_step,
            step,
            len(cohort),
            len(cohort & keys[step]),
            len(cohort.intersection(*keys[first_step : step + 1])),
        )
        for first_step in range(6)
        if (cohort := keys[first_step].difference(*keys[:first_step]))
        for step in range(first_step, 6)
    ]
    df = local_frame(spark, rows, "code int, step int").repartition(3)
    assert collect_sorted_rows(surviving_keys(df, ["code"], 6)) == expected
