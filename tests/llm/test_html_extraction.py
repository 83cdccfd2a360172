"""Test parsing, features, boosting and decoding against reference implementations, and extraction on unseen pages."""

import html
import re
from itertools import product, takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapledger.llm.boosting import BoostedTrees, BoostingConfig
from snapledger.llm.documents import read_table
from snapledger.llm.html_extraction import MainTextModel, decode
from snapledger.llm.html_features import node_features
from snapledger.llm.html_layouts import generate_page, generate_pages
from snapledger.llm.html_tree import ROLES, Forest
from snapledger.operators.joins import local_frame
from tests.llm.corpora import executed_plan, with_conflicting_columns
from tests.llm.sample_pages import SAMPLE_PAGES, SMALL_PAGES

TAGS = (
    "div",
    "p",
    "a href=x",
    "b",
    "ul",
    "li",
    "table",
    "tr",
    "td",
    "h1",
    "h2",
    "nav",
    "br",
    "hr",
    "x-menu",
    "body",
)
TAG_SOUP = st.lists(
    st.sampled_from([*map("<{}>".format, TAGS), *map("</{}>".format, TAGS), *"xyz "])
).map("".join)


@pytest.fixture(scope="module")
def model(spark) -> MainTextModel:
    return MainTextModel.of_common_layouts(spark)


def pages(spark, rows):
    return local_frame(spark, rows, "page_id bigint, html string")


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>un<b>broken</b>\n\t word<br>line<p>next", ["unbroken word line", "next"]),
        (
            "before<div>inside</div>after<hr>below<br> <br>last",
            ["before", "inside", "after", "below", "last"],
        ),
        (
            "&amp;lt; &#233;&#x1F600; &eacute &nosuch; 1 < 2 &#" + "9" * 5000,
            ["&lt; é😀 é &nosuch; 1 < 2 �"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><!-- <p>y --><p title="a>b">z',
            ["z"],
        ),
        (
            "<p>a<svg><text>b</text></svg><select><option>c</p><p>d<noscript><p>e</p></noscript>f",
            ["a", "df"],
        ),
        ("<ul><li hidden>a<li>b</ul></div></span><b><p>c</b>d", ["b", "cd"]),
        (
            '<p>a<i class="x sr-only">b</i><p class=d-none>c<p class="hidden md:block">d<p id=hidden>e',
            ["a", "d", "e"],
        ),
        (
            "<div>a <ins>new</ins> word<ins class=ad>b</ins>c</div>",
            ["a new word", "b", "c"],
        ),
        (
            '<h2>a<a aria-hidden="true" href="#a">¶</a></h2><div aria-hidden=true>b <i aria-hidden=false>c',
            ["a", "b c"],
        ),
        (
            "<p>a <b class=ad>b <i>c</i></b> d<p><b class=ad>e</b><p>f<b class=ad> </b>g",
            ["a d", "b c", "e", "f g"],
        ),
        ("<x-page aria-hidden=true><p>a <x-icon aria-hidden=true></x-icon> b", ["a b"]),
        ("<p>cut off <a hre", ["cut off"]),
        ("\N{BYTE ORDER MARK}a<![odd[ b]]>c<![if IE]>d<?php e ?>&amp", ["acd&"]),
    ],
)
def test_parses_text_blocks(page, blocks):
    assert list(filter(None, Forest.parse([page]).texts)) == blocks


def test_infers_missing_end_tags_and_tokenizes_class_and_id():
    forest = Forest.parse(
        [
            '<ul class="mainMenu"><li>a<ul><li>b<li>c</ul><li>d</ul><p id="ad_1">e<p class="shadow">f'
        ]
    )
    assert forest.parents.tolist() == [0, 0, 1, 2, 2, 4, 4, 1, 0, 0]
    assert forest.roles[[1, 8, 9]].tolist() == [
        1 << ROLES.index("content") | 1 << ROLES.index("menu"),
        64,
        0,
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(TAG_SOUP, min_size=1, max_size=3))
def test_parsing_preserves_text_and_features_match_naive_traversal(html_pages):
    forest = Forest.parse(html_pages)
    assert "".join(forest.texts).replace(" ", "") == re.sub(
        "<.*?>| ", "", "".join(html_pages)
    )

    def path_to_root(node: int) -> list[int]:
        return (
            [node]
            if forest.parents[node] == node
            else [node, *path_to_root(forest.parents[node])]
        )

    features = node_features(forest)
    nodes = range(len(forest.texts))
    chars = [
        sum(len(forest.texts[other]) for other in nodes if node in path_to_root(other))
        for node in nodes
    ]
    siblings = [
        sum(chars[other] > 0 for other in nodes if path_to_root(other)[1:2] == [parent])
        for parent in forest.parents
    ]
    assert features["chars"].tolist() == chars
    assert features["siblings"].tolist() == siblings
    assert features["depth"].tolist() == [len(path_to_root(node)) - 1 for node in nodes]
    is_heading = features["is_heading"] | features["is_headline"]
    for heading in np.flatnonzero(
        is_heading & (forest.ends == np.arange(len(nodes)) + 1)
    ):
        next_siblings = (
            other
            for other in nodes[heading + 1 :]
            if forest.parents[other] == forest.parents[heading]
        )
        section_nodes = takewhile(lambda other: not is_heading[other], next_siblings)
        assert features["introduced_chars"][heading] == sum(
            chars[other] for other in section_nodes
        )


def test_page_features_are_independent_of_batching():
    html_pages = [generate_page(str(seed))[0] for seed in range(30)] + ["", "<p>"]
    batched = node_features(Forest.parse(html_pages))
    per_page = [node_features(Forest.parse([page])) for page in html_pages]
    for name, values in batched.items():
        assert np.array_equal(
            values, np.concatenate([features[name] for features in per_page])
        ), name


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 8), st.integers(-4, 4)), min_size=1, max_size=9)
)
def test_decode_finds_optimal_consistent_labels(nodes):
    parents = [min(parent, node) for node, (parent, _) in enumerate(nodes)]
    margins = [margin for _, margin in nodes]
    masks = product([False, True], repeat=len(nodes))
    valid_masks = [
        mask
        for mask in masks
        if all(mask[parent] >= mask[node] for node, parent in enumerate(parents))
    ]
    assert tuple(decode(parents, margins)) == max(
        valid_masks, key=lambda mask: (np.dot(mask, margins), -sum(mask))
    )


def test_boosting_learns_feature_interaction_and_margins_match_naive_traversal():
    examples = np.random.default_rng(2).normal(size=(5000, 4)).astype(np.float32)
    labels = (examples[:, 0] > 0.3) != (examples[:, 1] ** 2 > 0.5)
    trees = BoostedTrees.fit(
        examples[1000:],
        labels[1000:],
        BoostingConfig(n_trees=60, depth=4, feature_share=0.75),
    )
    margins = trees.margins(examples[:1000])
    assert np.mean((margins > 0) == labels[:1000]) > 0.94

    def traverse(example: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 15:
            return trees.leaves[tree, node - 15]
        goes_right = example[trees.features[tree, node]] > trees.thresholds[tree, node]
        return traverse(example, tree, 2 * node + (2 if goes_right else 1))

    assert margins[:20] == pytest.approx(
        [
            sum(traverse(example, tree) for tree in range(60))
            for example in examples[:20]
        ]
    )


@pytest.mark.parametrize("style", SAMPLE_PAGES)
def test_extracts_main_text_from_handwritten_pages(model, style):
    page, blocks = SAMPLE_PAGES[style]
    assert model.main_texts([page]) == ["\n\n".join(blocks)]


@pytest.mark.parametrize("page", SMALL_PAGES)
def test_extracts_main_text_from_small_pages(model, page):
    (text,) = model.main_texts([page.replace("~", "some words that go on and on " * 4)])
    assert (text.count("KEEP"), text.count("drop")) == (page.count("KEEP"), 0)


@pytest.mark.parametrize(
    ("insert", "left"),
    [
        ('<span class="ad">Two for the price of one, only this week</span> ', ""),
        (
            '<a class="sponsored-link" href="/x">Compare the cheapest flights now</a> ',
            "",
        ),
        ('<span class="sponsor">Acme</span> ', "Acme "),
    ],
)
def test_removes_inline_ads_but_preserves_paragraph_and_sponsor_name(
    model, insert, left
):
    before = "The harbour reopened on Monday after the repairs. "
    after = "Boats will run as usual from next week on."
    page = f"<nav><a href=/>Home</a></nav><article><h1>News</h1><p>{before}{insert}{after}<p>{after}</article>"
    assert model.main_texts([page]) == [f"News\n\n{before}{left}{after}\n\n{after}"]


def test_model_round_trips_and_load_rejects_unknown_features(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = MainTextModel.load(spark, f"{tmp_path}/model")
    assert all(
        np.array_equal(values, getattr(loaded.trees, name))
        for name, values in vars(model.trees).items()
    )
    spark.read.parquet(f"{tmp_path}/model").withColumn(
        "features", F.lit(["gone"])
    ).write.parquet(f"{tmp_path}/old")
    with pytest.raises(ValueError, match="unknown features: gone"):
        MainTextModel.load(spark, f"{tmp_path}/old")


def test_precision_and_recall_on_held_out_layouts(spark, model):
    rows = model.extract(generate_pages(spark, 400, seed=1)).collect()
    pairs = [
        (set(row.text.split("\n\n")), set(row.main_text.split("\n\n"))) for row in rows
    ]
    n_correct = sum(len(actual & expected) for actual, expected in pairs)
    assert n_correct > 0.98 * max(
        sum(len(actual) for actual, _ in pairs),
        sum(len(expected) for _, expected in pairs),
    )


def test_extracts_sample_articles_without_shuffle(spark, samples, model):
    extracted_df = model.extract(read_table(spark, samples, "pages"))
    for row in extracted_df.collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        ]
        assert (row.text, row.n_chars) == (
            "\n\n".join(filter(None, blocks)),
            len(row.text),
        )
    assert "Exchange" not in executed_plan(extracted_df)


def test_handles_edge_case_pages(spark, model):
    paragraphs = [
        f"Paragraph {number} of a very long article 😀." for number in range(40_000)
    ]
    expected = {
        None: "",
        "": "",
        " \n": "",
        "<html><script>never closed <p>text": "",
        "<<<" * 3: "<<<" * 3,
        "Just some plain text.": "Just some plain text.",
        f"<nav><a href=/>Home</a></nav><article><p>{'<p>'.join(paragraphs)}": "\n\n".join(
            paragraphs
        ),
        f"{'<div><b>' * 20_000}<p>{paragraphs[0]}": paragraphs[0],
    }
    pages_df = with_conflicting_columns(
        pages(spark, [*enumerate(expected), *((None, page) for page in expected)])
    )
    rows = model.extract(
        pages_df.withColumns({"text": F.lit(1), "n_chars": F.lit("mine")})
    ).collect()
    assert len(rows) == 2 * len(expected)
    for row in rows:
        assert (row.text == expected[row.html], row.n_chars, row.label) == (
            True,
            len(row.text),
            "mine",
        ), row.text[:80]
    assert model.extract(pages(spark, [])).collect() == []


def test_fit_learns_main_text_from_custom_labels(spark):
    def make_labelled_page(number: int) -> tuple[str, str]:
        return (
            f"<article><p>story {number}</p></article><aside><p>note {number}</p></aside>",
            f"note {number}",
        )

    rows = [
        *map(make_labelled_page, range(80)),
        make_labelled_page(0),
        (None, "x"),
        ("<p>x", None),
        ("", ""),
    ]
    labelled_df = local_frame(spark, rows, "html string, main_text string")
    models = [
        MainTextModel.fit(labelled_df.repartition(n), 300, BoostingConfig(n_trees=20))
        for n in (1, 4)
    ]
    assert models[0].main_texts([make_labelled_page(500)[0]]) == ["note 500"]
    assert np.array_equal(models[0].trees.leaves, models[1].trees.leaves)
    with pytest.raises(ValueError, match="no labelled page"):
        MainTextModel.fit(labelled_df.limit(0))
