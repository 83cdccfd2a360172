"""Tests for training data sampling, language identification and the quality classifier."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from snapledger.llm.budgets import ticket
from snapledger.llm.language_id import LanguageModel
from snapledger.llm.quality import QualityModel, dual_coordinate_descent
from snapledger.llm.toxicity import ToxicityModel
from snapledger.llm.training import sample_labelled_docs
from snapledger.operators.joins import local_frame
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, corpus


def labels(spark, rows):
    return local_frame(spark, rows, "doc_id bigint, label int")


def test_sampling_respects_byte_budget_and_keeps_rare_labels(spark):
    docs_df = corpus(spark, dict.fromkeys(range(600), "x" * 744))
    labels_df = labels(spark, [(doc_id, int(doc_id < 5)) for doc_id in range(600)])
    sample_df = sample_labelled_docs(docs_df, labels_df, 100_000)
    assert sorted(sample_df.groupBy("label", "weight").count().collect()) == [
        (0, 595 / 95, 95),
        (1, 1.0, 5),
    ]
    assert collect_by_doc_id(sample_df) == collect_by_doc_id(
        sample_labelled_docs(docs_df.repartition(5), labels_df, 100_000)
    )


def test_long_texts_do_not_truncate_or_dominate_per_label_sample(spark):
    doc_ids = [
        row.doc_id
        for row in spark.range(200).toDF("doc_id").orderBy(ticket(1)).collect()
    ]
    sizes = dict.fromkeys(doc_ids, 744) | {
        doc_ids[0]: 500_000,
        doc_ids[1]: 35_000,
        doc_ids[2]: 30_000,
        900: 400_000,
        901: 150_000,
    }
    labels_df = labels(
        spark,
        [
            *((doc_id, rank % 2) for rank, doc_id in enumerate(doc_ids)),
            (900, 2),
            (901, 2),
        ],
    )
    sample_df = sample_labelled_docs(
        corpus(spark, {doc_id: "x" * size for doc_id, size in sizes.items()}),
        labels_df,
        100_000,
    )
    sample_counts = Counter((row.label, len(row.text)) for row in sample_df.collect())
    assert sample_counts == {(0, 744): 50, (1, 744): 50, (2, 150_000): 1}


def test_models_keep_all_classes_when_first_sample_candidate_is_oversized(spark):
    first_id = spark.range(200).toDF("doc_id").orderBy(ticket(1)).first().doc_id
    label_by_id = {doc_id: int(doc_id % 2 == first_id % 2) for doc_id in range(200)}
    # Label 0 is synthetic text that is deliberately corrupted and abusive.
    texts = {
        doc_id: "A calm sentence." if label else "YOU | IDIOT | BUY"
        for doc_id, label in label_by_id.items()
    }
    docs_df = corpus(spark, texts | {first_id: "A calm sentence. " * 5000})
    labels_df = labels(spark, label_by_id.items())
    scorers = {
        "predicted = 1": QualityModel.fit(
            docs_df, labels_df, sample_bytes=40_000
        ).score,
        "predicted = 0": ToxicityModel.fit(
            docs_df,
            labels_df.withColumn("label", 1 - labels_df.label),
            sample_bytes=40_000,
        ).score,
        "lang_pred = 'l1'": LanguageModel.fit(
            docs_df.join(
                labels_df.selectExpr("doc_id", "'l' || label AS lang"), "doc_id"
            ),
            sample_bytes=40_000,
        ).predict,
    }
    for clean_predicate, scorer in scorers.items():
        assert set(collect_by_doc_id(scorer(docs_df).filter(clean_predicate))) == {
            doc_id for doc_id, label in label_by_id.items() if label
        }


def test_sampling_excludes_null_conflicting_and_unmatched_labels(spark):
    docs_df = corpus(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (None, "d")]
    )
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (None, 1), (9, 1)]
    )
    assert sorted(
        map(tuple, sample_labelled_docs(docs_df, labels_df, 10_000).collect())
    ) == [(1, "a", 1, 1), (4, "", 0, 1)]


def fit_language_model(spark, rows) -> LanguageModel:
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return LanguageModel.fit(
        local_frame(spark, rows_with_ids, "doc_id bigint, text string, lang string")
    )


def test_language_id_prefers_known_words_and_backs_off_to_char_ngrams(spark):
    model = fit_language_model(
        spark,
        [
            ("the thing that they think zeitungen", "en"),
            ("zeitung leitung meinungen rechnungen die straße", "de"),
            ("привет мир", "ru"),
            ("ignored", None),
            (None, "xx"),
        ],
    )
    expected = {
        "THE": "en",
        "Zeitungen": "en",
        "Wohnungen": "de",
        "thither": "en",
        "ß": "de",
        "пирит": "ru",
        "die " * 100_000 + "the " * 100_001: "en",
        None: "und",
        "": "und",
        "12 + 3 ́": "und",
    }
    predictions = model.predict(corpus(spark, dict(enumerate(expected)))).collect()
    assert {row.text: row.lang_pred for row in predictions} == expected
    assert all(
        1 / 3 < row.score <= 1 if row.lang_pred != "und" else row.score == 0
        for row in predictions
    )


def test_scores_are_normalized_likelihoods_and_ties_pick_first_language(spark):
    model = fit_language_model(spark, [("ab ab ab cd", "x"), ("ab cd cd cd", "y")])
    predictions = collect_by_doc_id(
        model.predict(corpus(spark, {1: "cd", 2: "ab ab", 3: "ab cd", 4: "漢字"}))
    )
    assert [predictions[doc_id].lang_pred for doc_id in (1, 2, 3, 4)] == [
        "y",
        "x",
        "x",
        "x",
    ]
    assert [predictions[doc_id].score for doc_id in (1, 2, 3, 4)] == pytest.approx(
        [0.75, 0.9, 0.5, 0.5]
    )


def test_language_id_matches_reference_backoff_model(spark):
    rng = random.Random(11)
    alphabets = {"x": "abcde", "y": "cdeñg", "z": "aegßi"}

    def generate_text(alphabet: str, n_words: int) -> str:
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
        )

    def extract_features(word: str, order: int) -> list[str]:
        return (
            [
                f" {word} "[start : start + order]
                for start in range(len(word) + 3 - order)
            ]
            if order
            else [word]
        )

    train_rows = [
        (generate_text(alphabet, rng.randint(5, 40)), lang)
        for lang, alphabet in alphabets.items()
        for _ in range(4)
    ]
    counts_by_order = {order: defaultdict(Counter) for order in (0, 5, 4, 3, 2, 1)}
    for order, counts_by_lang in counts_by_order.items():
        for text, lang in train_rows:
            counts_by_lang[lang].update(
                feature
                for word in text.split()
                for feature in extract_features(word, order)
            )

    def log_frequency(word: str, lang: str) -> float:
        for order, counts_by_lang in counts_by_order.items():
            if known_features := [
                feature
                for feature in extract_features(word, order)
                if any(feature in counts for counts in counts_by_lang.values())
            ]:
                counts, floor = counts_by_lang[lang], 0.5 / max(
                    map(Counter.total, counts_by_lang.values())
                )
                return sum(
                    math.log(counts[feature] / counts.total() or floor)
                    for feature in known_features
                ) / len(known_features)
        return 0.0

    rows = [
        (
            n,
            generate_text(
                rng.choice([*alphabets.values(), "aiqw"]), rng.randint(1, 4)
            ).title(),
        )
        for n in range(150)
    ]
    predictions = (
        fit_language_model(spark, train_rows)
        .predict(corpus(spark, rows + rows[:9]))
        .collect()
    )
    assert Counter(row[:2] for row in predictions) == Counter(rows + rows[:9])
    for row in predictions:
        likelihoods = {
            lang: math.exp(
                sum(log_frequency(word, lang) for word in row.text.lower().split())
            )
            for lang in alphabets
        }
        probs = {
            lang: likelihood / sum(likelihoods.values())
            for lang, likelihood in likelihoods.items()
        }
        assert [row.score, probs[row.lang_pred]] == pytest.approx(
            [max(probs.values())] * 2, rel=1e-4
        )


def test_quality_scores_match_dense_reference_model_on_explicit_ngrams(spark):
    rng = random.Random(12)
    words = ["ab", "cd", "Ef", "GH", "ij", "|", "."]
    quality_labels = np.arange(70) % 3 > 0
    texts = [
        " ".join(rng.choices(words, [3, 3, 2, 1, 3, 0.3, 1] if label else None, k=14))
        for label in quality_labels
    ]

    def extract_ngrams(text: str) -> set[tuple]:
        shapes, previous_word = [], None
        for token in re.findall(r"\w+|\S", text):
            shape = (
                "again"
                if token.lower() == previous_word
                else (token.islower(), token.istitle())
            )
            shapes.append(shape if token.isalpha() else token)
            previous_word = token.lower() if token.isalpha() else previous_word
        views = [(0, text.lower().split(), (1, 2)), (1, shapes, (1, 2, 3, 4))]
        return {
            (view, *tokens[i : i + n])
            for view, tokens, orders in views
            for n in orders
            for i in range(len(tokens) - n + 1)
        }

    vocabulary = list(set().union(*map(extract_ngrams, texts[:45])))
    train_labels = quality_labels[:45]
    indicators = np.array(
        [
            [ngram in doc_ngrams for ngram in vocabulary]
            for doc_ngrams in map(extract_ngrams, texts)
        ],
        float,
    )
    smoothed_counts = [
        indicators[:45][class_mask].sum(axis=0) / class_mask.mean()
        + 1 / (~train_labels).mean()
        for class_mask in (train_labels, ~train_labels)
    ]
    features = indicators * np.log(smoothed_counts[0] / smoothed_counts[1])
    for view in (0, 1):
        view_mask = [ngram[0] == view for ngram in vocabulary]
        features[:, view_mask] /= np.maximum(
            np.linalg.norm(features[:, view_mask], axis=1, keepdims=True), 1
        )
    features = np.column_stack([features, np.ones(len(features))])
    signed_features = features[:45] * np.where(train_labels, 1, -1)[:, None]
    kernel = signed_features @ signed_features.T
    duals = np.zeros(45)
    for _ in range(20_000):
        duals = np.clip(duals + (1 - kernel @ duals) / np.trace(kernel), 0, 4)

    docs_df = corpus(spark, dict(enumerate(texts)))
    predictions = collect_by_doc_id(
        QualityModel.fit(
            docs_df, labels(spark, enumerate(map(int, train_labels)))
        ).score(docs_df)
    )
    expected = 1 / (1 + np.exp(-3 * features @ (duals @ signed_features)))
    assert [predictions[doc_id].score for doc_id in range(70)] == pytest.approx(
        expected, abs=0.02
    )


def test_coordinate_descent_logs_non_convergence(caplog):
    examples = [(np.arange(1), np.array([value])) for value in (1.0, 1.1)]
    dual_coordinate_descent(examples, np.array([1, -1]), 1, cost=100.0, max_epochs=2)
    assert "not converged after 2 epochs" in caplog.text


def test_language_is_undetermined_without_training_data(spark):
    assert fit_language_model(spark, []).predict(corpus(spark, {1: "text"})).first()[
        2:
    ] == ("und", 0.0)


def test_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(7)
    points = rng.normal(size=(60, 3))
    targets = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=60))
    weights, bias = dual_coordinate_descent(
        [(np.arange(3), point) for point in points], targets, 3, 1.0, 1e-6, 20_000
    )

    def loss(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + np.maximum(0, 1 - targets * (points @ params[:3] + params[3])).sum()
        )

    fitted_params = np.append(weights, bias)
    assert all(
        loss(fitted_params) <= loss(fitted_params + step) + 1e-4
        for step in rng.normal(size=(500, 4)) * 0.02
    )


def test_quality_model_generalizes_to_unseen_vocabulary(spark):
    rng = random.Random(8)

    # Generate synthetic prose, or a deliberately corrupted variant: a menu, all caps or one repeated word.
    def generate_text(variant: int, alphabet: str) -> str:
        words = [
            "".join(rng.choices(alphabet, k=4)) for _ in range(rng.randrange(10, 80))
        ]
        corrupted_texts = [
            " | ".join(words),
            "!! ".join(words).upper(),
            f"{words[0]} " * len(words),
        ]
        return (
            corrupted_texts[variant]
            if variant < len(corrupted_texts)
            else " ".join(words).capitalize() + "."
        )

    train_df = corpus(
        spark, {doc_id: generate_text(doc_id % 9, "abcde") for doc_id in range(90)}
    )
    model = QualityModel.fit(
        train_df, labels(spark, [(doc_id, int(doc_id % 9 > 2)) for doc_id in range(90)])
    )
    unseen_texts = {doc_id: generate_text(doc_id % 9, "vwxyzé") for doc_id in range(45)}
    assert set(collect_by_doc_id(model.accepted(corpus(spark, unseen_texts)))) == {
        doc_id for doc_id in unseen_texts if doc_id % 9 > 2
    }
    edge_case_rows = collect_by_doc_id(
        model.score(
            corpus(spark, dict(enumerate([*EDGE_CASE_TEXTS, "a | " * 700_000])))
        )
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in edge_case_rows.values()
    )
    assert edge_case_rows[0].score == edge_case_rows[1].score == edge_case_rows[2].score
    assert edge_case_rows[len(EDGE_CASE_TEXTS)].predicted == 0


@pytest.mark.parametrize(("rows", "predicted"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_prediction_is_constant_with_fewer_than_two_classes(spark, rows, predicted):
    docs_df = corpus(spark, {1: "some text", 2: "other text"})
    assert {
        row.predicted
        for row in QualityModel.fit(docs_df, labels(spark, rows))
        .score(docs_df)
        .collect()
    } == {predicted}
