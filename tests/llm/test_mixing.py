"""Test per-source target allocation, and that histogram-based sampling matches a full sort by sampling key."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest

from snapledger.llm.budgets import ticket
from snapledger.llm.mixing import Mix, MixingConfig
from snapledger.operators.joins import local_frame
from tests.llm.corpora import executed_plan


def make_docs_by_source(spark, doc_specs: list[tuple[str | None, int | None]]):
    rows = [
        (doc_id, None if size is None else "w\t" * size, source)
        for doc_id, (source, size) in enumerate(doc_specs)
    ]
    return local_frame(spark, rows, "doc_id bigint, text string, source string")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(6)
    return make_docs_by_source(
        spark,
        [
            (rng.choice(["hot"] * 4 + ["b", "c", None]), rng.randrange(40))
            for _ in range(900)
        ],
    )


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    docs = make_docs_by_source(
        spark, [("Z", 10), ("a", 600), ("é", 190), (None, 200), (None, None), ("é", 0)]
    )
    shares = (
        Mix(docs, MixingConfig((3, 1, 2), volume=1.5, max_epochs=2))
        .shares()
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.source_size, row.target, row.taken, row.copies) for row in shares] == [
        (10, 20, 20, 2),
        (600, 700, 600, 1),
        (190, 380, 380, 2),
        (200, 400, 400, 2),
        (200, 400, 0, 0),
        (190, 380, 0, 0),
    ]


@pytest.mark.parametrize("bucket_bits", [3, 12])
def test_selects_prefix_closest_to_target_in_sampling_key_order(skewed, bucket_bits):
    mix = Mix(
        skewed,
        MixingConfig({"hot": 3, "b": 2, None: 1}, volume=0.7, max_epochs=3),
        bucket_bits,
    )
    rows = mix.shares().withColumn("ticket", ticket(0)).orderBy("ticket").collect()
    for source in ("hot", "b", "c", None):
        source_rows = [row for row in rows if row.source == source and row.size]
        epochs, remainder = divmod(source_rows[0].target, source_rows[0].source_size)
        prefix_sums = [0, *accumulate(row.size for row in source_rows)]
        n_extra = min(
            range(len(prefix_sums)),
            key=lambda count: (abs(prefix_sums[count] - remainder), -count),
        )
        assert [row.copies for row in source_rows] == [
            epochs + (i < n_extra) for i in range(len(source_rows))
        ]
    assert Counter(row.doc_id for row in mix.documents().collect()) == +Counter(
        {r.doc_id: r.copies for r in rows}
    )


def test_smaller_mix_is_subset_of_larger_mix_regardless_of_partitioning(skewed):
    def collect_mix(docs, volume):
        return set(
            Mix(docs, MixingConfig((1, 2), volume, max_epochs=2))
            .documents()
            .select("doc_id", "epoch")
            .collect()
        )

    assert (
        collect_mix(skewed, 0.4)
        == collect_mix(skewed.repartition(7), 0.4)
        < collect_mix(skewed, 1.2)
    )


def test_oversized_volume_repeats_all_documents_for_max_epochs(spark):
    docs = make_docs_by_source(spark, [("a", 3), ("b", 5)])
    mixed_df = Mix(
        docs.union(docs), MixingConfig((1,), volume=9, max_epochs=2)
    ).documents()
    assert mixed_df.count() == 8
    assert not re.search(
        "Python|Pandas|Arrow|Sort|hashpartitioning", executed_plan(mixed_df)
    )
