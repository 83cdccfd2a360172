"""Tests for the clause-level toxicity grammar and model. The abusive sentences are synthetic test data."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.llm.documents import read_table
from snapledger.llm.toxicity import ToxicityModel
from snapledger.llm.toxicity_grammar import END, build_cascade, clause_grammar
from snapledger.operators.joins import local_frame
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, corpus

CASCADE = build_cascade()
GRAMMAR = clause_grammar()
# One letter per word class, in grammar order: other, Insult, Epithet, Loaded epithet, intensifier, will, hope,
# go, violence, kill, you, they, self, possessive, family, me, copula, article, particle, not, believe, report, quote.
LETTERS = "oIELiwhgvkytspfmcalnbrq,"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, END)))
def test_composed_transducer_matches_cascade(symbols):
    total, inputs = 0.0, symbols
    for transducer in CASCADE:
        state, outputs = 0, []
        for symbol in inputs:
            state, output, weight = transducer.arcs[state][symbol]
            outputs.append(output)
            total += weight
        inputs = outputs
    assert GRAMMAR.weigh(symbols) == total >= 0


def score_clause_with_regex(clause: str) -> float:
    """Score a clause encoded as ``LETTERS`` token by token, matching regexes against the preceding context."""
    total = 0.0
    matched = ""
    effective_tokens = ""
    window_start = 0
    for index, letter in enumerate(clause):
        letter = letter.replace(
            "L", "E" if clause[:index].endswith(("a", "p")) else "I"
        )
        since_threat = matched.rpartition("T")[2] + letter
        command = "(?:^|[hgq,])[li]*" if "T" not in matched else "[hgq,][li]*"
        if re.search(
            f"(?:[wh](?:,*[^,]){{0,3}},*[vk]|{command}k)(?:y|t|pf)$|{command}[vk]s$",
            since_threat,
        ):
            letter = "T"
        weight = {"T": 2.5, "I": 1.5 if clause[:index].endswith("i") else 1.0}.get(
            letter, 0.0
        )
        is_negated = re.search("n(?:ai*o|[br]i*y|y(?!i*E)|[^oyIT,])*$", matched + "E")
        is_reported = matched.count("q") % 2 or "r" in re.sub("ml*r", "", matched)
        total += 0 if is_negated else weight / 4 if is_reported else weight
        matched += letter
        letter = "o" if letter in "IET" and (is_negated or is_reported) else letter

        epithet_pattern = "(?:yi*E|(?:yi*|t|pf)l*c(?:[cli]|a[oli])*a?E)$"
        window = ("y" * bool(window_start) + effective_tokens[window_start:]).replace(
            ",", ""
        )[-4:] + letter
        effective_tokens += letter
        if re.search(epithet_pattern, effective_tokens) or re.search(
            "[yts].*I$|I.*[yts]$", window
        ):
            total = total + 1
            window_start = len(effective_tokens)
    return total


def test_grammar_matches_regex_reference_on_random_clauses():
    rng = random.Random(5)
    phrases = [
        *LETTERS,
        *"IEyno",
        "wv",
        "wky",
        "pf",
        "ks",
        "yc",
        "tca",
        "nb",
        "mr",
        "nao",
        "gvs",
    ]
    for _ in range(20_000):
        clause = "".join(rng.choices(phrases, k=rng.randrange(8)))
        assert GRAMMAR.weigh(map(LETTERS.index, clause)) == score_clause_with_regex(
            clause
        ), clause


@pytest.fixture(scope="module")
def labelled(spark, table_folder):
    data_dir = table_folder("sf0.1")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    return read_table(spark, data_dir, "documents"), labels


def test_default_and_fitted_models_classify_plain_english(spark, labelled):
    toxic = [
        "Go kill yourself.",
        "Just hang yourself",
        "You should drown yourself.",
        "Murder them all!",
        "Nobody likes you idiot.",
        "I don't need advice from a moron like you.",
        "No you imbecile",
        "I told you I will kill you.",
        "We already said you are a cretin.",
        "I will kill your family.",
        "We are going to hurt his children.",
        "They are such losers.",
        "You're a filthy pig.",
        "Your brother is useless.",
        "Shut up, you pathetic clown.",
        'It is 5" long. You are an idiot.',
        'She said "Hello. Come in." You are a moron.',
    ]
    harmless = [
        "Don't hurt yourself.",
        "Careful, you will burn yourself.",
        "Please hang them up.",
        "Kill the process.",
        "You are not a complete idiot.",
        "Nobody thinks you are a moron.",
        "I would never call you stupid.",
        "He told me he will kill you.",
        "The caller said I will hurt you.",
        "I will hang your coat.",
        "We will shoot their wedding.",
        "They took out the trash.",
        "She is feeding the pig.",
        "He hired a clown.",
        "You dropped the garbage.",
        'She said "You are an idiot. You are a moron."',
        "“Go away! I will hurt you!” read the note.",
    ]
    docs = corpus(spark, [*enumerate(toxic + harmless), *enumerate(toxic)])
    for model in (ToxicityModel(), ToxicityModel.fit(*labelled)):
        assert sorted(
            row.text for row in model.score(docs).filter("predicted = 1").collect()
        ) == sorted(2 * toxic)


def test_sampled_and_full_training_give_similar_scores(spark):
    rng = random.Random(6)
    # 10% of texts are toxic. An insult appears in about 50% of toxic texts and 3% of the rest.
    texts = {
        n: "an idiot" if rng.random() < (0.03 if n % 10 else 0.5) else "a day"
        for n in range(4000)
    }
    labels = local_frame(
        spark, [(n, int(n % 10 == 0)) for n in texts], "doc_id bigint, label int"
    )
    models = [
        ToxicityModel.fit(corpus(spark, texts), labels, sample_bytes=limit)
        for limit in (10**7, 300_000)
    ]
    full, sampled = (
        collect_by_doc_id(model.score(corpus(spark, {1: "a day", 2: "an idiot"})))
        for model in models
    )
    assert [sampled[n].score for n in (1, 2)] == pytest.approx(
        [full[n].score for n in (1, 2)], rel=0.15
    )


def test_clause_weights(spark):
    expected = {
        "What an idiot.": [1.0],
        "You are an idiot.": [2.0],
        "You utter moron! I will hurt you.": [2.5, 2.5],
        "You are not an idiot.": [],
        "I wouldn't call you an idiot.": [],
        "It is not true. Idiot!": [1.0],
        "No, you are an idiot.": [2.0],
        "You, sir, are an idiot.": [2.0],
        "Don't worry: I will, one day, hurt you.": [2.5],
        "It will hurt, you know.": [],
        "She said you are an idiot.": [0.25],
        "The word “idiot” is rude, you moron.": [2.25],
        "I am not going to ever hurt you.": [],
        "This will kill the process.": [],
        "Take out the trash.": [],
        "You are trash.": [1.0],
        "fine " * 500_000 + "you moron": [2.0],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    result = ToxicityModel().score(corpus(spark, dict(enumerate(expected)))).collect()
    assert {
        row.text: [clause.weight for clause in row.clauses] for row in result
    } == expected
    assert all(
        row.predicted == (sum(expected[row.text]) >= 1) and 0 < row.score < 1
        for row in result
    )


def test_quoted_clauses_get_quarter_weight_and_accumulate(spark):
    row = (
        ToxicityModel()
        .score(
            corpus(spark, {1: "“Go away! You idiot! I will hurt you!” read the note."})
        )
        .first()
    )
    assert ([clause.weight for clause in row.clauses], row.predicted) == (
        [0.25, 0.625],
        1,
    )


def test_clause_spans_use_token_offsets(spark):
    row = ToxicityModel().match(corpus(spark, {1: "Good day. You idiot! Bye"})).first()
    assert (row.n_tokens, list(map(tuple, row.clauses))) == (7, [(3, 6, 2.0)])


def test_fit_learns_new_stems_and_ignores_duplicate_documents(spark):
    rng = random.Random(9)

    def generate_word() -> str:
        return "".join(rng.choices("abcdefg", k=3))

    texts = {
        doc_id: " ".join(
            f"zork{generate_word()}" if doc_id < 15 and i % 12 == 5 else generate_word()
            for i in range(40)
        )
        for doc_id in range(120)
    }
    texts |= dict.fromkeys(range(200, 240), f"rarity {texts[0]}")
    rows = [(doc_id, int("zork" in text)) for doc_id, text in texts.items()]
    labels = local_frame(spark, rows, "doc_id bigint, label int")
    model = ToxicityModel.fit(corpus(spark, texts), labels)
    unseen = {
        1: "abc zorkunseen def zorkother",
        2: "abc rarity def rarity",
        3: "not zorkabc, never zorkdef",
    }
    assert {
        doc_id: row.predicted
        for doc_id, row in collect_by_doc_id(model.score(corpus(spark, unseen))).items()
    } == {
        1: 1,
        2: 0,
        3: 0,
    }
    assert (
        ToxicityModel.fit(corpus(spark, texts), labels.filter("label = 1"))
        == ToxicityModel()
    )
