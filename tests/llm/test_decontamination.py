"""Tests that spaced-seed matching finds the same benchmark overlaps as a brute-force window comparison."""

import re
from itertools import combinations

import pytest

from snapledger.llm.decontamination import (
    SeedScheme,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_near_duplicates,
    executed_plan,
    make_distinct_words,
)


def benchmark(spark, items):
    return corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def replace_words(text: str, positions: tuple[int, ...]) -> str:
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(text.split())
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"\w+", re.sub("[一-鿿]", r" \g<0> ", (text or "").lower()))


def unspaced(text: str) -> str:
    """Map each word to a Han character and join them without spaces."""
    return "".join(chr(ord("一") + int(word[1:])) for word in text.split())


def brute_force_matches(texts: dict, items: dict) -> set[tuple[int, int, int]]:
    matches = set()
    for item_id, item in items.items():
        item_tokens = tokenize(item)
        window_size = min(len(item_tokens), 13)
        max_mismatches = (
            2
            if window_size == 13
            else 1 if window_size >= 9 else 0 if window_size else -1
        )
        for doc_id, text in texts.items():
            doc_tokens = tokenize(text)
            for start in range(len(doc_tokens) - window_size + 1):
                for offset in range(len(item_tokens) - window_size + 1):
                    if (
                        sum(
                            doc_tokens[start + i] != item_tokens[offset + i]
                            for i in range(window_size)
                        )
                        <= max_mismatches
                    ):
                        matches.add((doc_id, item_id, start))
    return matches


@pytest.mark.parametrize("scheme", [SeedScheme(), SeedScheme(max_broadcast_seeds=0)])
def test_overlaps_match_brute_force(spark, configure, scheme):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    generated_texts = generate_near_duplicates(3, 45, n_edits=8)
    short_texts = [
        " ".join(max(generated_texts, key=len).split()[:length])
        for length in (1, 2, 6, 7, 9, 12)
    ]
    generated_texts += map(unspaced, generated_texts[:20])
    items = dict(
        enumerate([*generated_texts[::9], *short_texts, "漢字", None, "", "?!"])
    )
    texts = dict(enumerate(generated_texts + EDGE_CASE_TEXTS))
    overlaps = find_benchmark_overlaps(
        corpus(spark, texts), benchmark(spark, items), scheme
    ).collect()
    assert {
        (row.doc_id, row.item_id, start) for row in overlaps for start in row.starts
    } == brute_force_matches(texts, items)


def test_flags_up_to_two_substitutions_but_not_three(spark):
    item = make_distinct_words(0, 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = dict(
        enumerate(replace_words(item, positions) for positions in substitutions)
    )
    flagged = collect_by_doc_id(
        flag_contaminated(corpus(spark, texts), benchmark(spark, {1: item}))
    )
    assert [flagged[doc_id].contaminated for doc_id in texts] == [
        len(positions) <= 2 for positions in substitutions
    ]


def test_matches_short_and_cjk_items_unless_below_min_words(spark):
    question = "如果一列火车以每小时八十公里的速度行驶三个半小时，它一共走了多少公里，请写出计算过程"
    benchmark_df = benchmark(
        spark,
        {
            1: "What is the capital of Mongolia?",
            2: question,
            3: "富士山の高さは何メートルですか",
        },
    )
    docs_df = corpus(
        spark,
        {
            1: "Quiz: what is the capital of Mongolia? Ulaanbaatar.",
            2: f"今天的作业：{question}。",
            3: f"例题{question.replace('八十', '九十').replace('走了', '跑了')}",
            4: "問題です富士山の高さは何メートルですかね",
            5: "What is the capital of Peru? 一列火车停在站里。",
        },
    )
    flagged = collect_by_doc_id(flag_contaminated(docs_df, benchmark_df))
    assert {doc_id: row.first_item_id for doc_id, row in flagged.items()} == {
        1: 1,
        2: 2,
        3: 2,
        4: 3,
        5: None,
    }
    assert sorted(
        collect_by_doc_id(
            drop_contaminated(docs_df, benchmark_df, SeedScheme(min_words=7))
        )
    ) == [1, 5]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SeedScheme(masks=("######",))


def test_flagging_reports_matched_items_and_ignores_case_and_punctuation(spark):
    benchmark_df = benchmark(
        spark,
        [
            (7, make_distinct_words(0, 20)),
            (7, make_distinct_words(0, 20)),
            (5, make_distinct_words(50, 65)),
            (None, None),
        ],
    )
    texts = {
        1: f"{make_distinct_words(0, 100_000, 'x')} {make_distinct_words(0, 20).upper().replace(' ', ', ')}! {make_distinct_words(50, 63)}",
        2: make_distinct_words(0, 10),
        None: make_distinct_words(7, 20),
    }
    flagged_df = flag_contaminated(corpus(spark, texts), benchmark_df).drop("text")
    assert {
        doc_id: row[1:] for doc_id, row in collect_by_doc_id(flagged_df).items()
    } == {
        1: (True, 2, 5, 33),
        2: (False, 0, None, 0),
        None: (True, 1, 7, 13),
    }
    assert list(
        collect_by_doc_id(drop_contaminated(corpus(spark, texts), benchmark_df))
    ) == [2]


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        corpus(spark, dict(enumerate(EDGE_CASE_TEXTS))), benchmark(spark, {})
    ).count() == len(EDGE_CASE_TEXTS)


def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(spark):
    texts = {1: make_distinct_words(0, 20)}
    plan = executed_plan(
        find_benchmark_overlaps(corpus(spark, texts), benchmark(spark, texts))
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
