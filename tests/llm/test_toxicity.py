"""Accuracy tests for the compression-based classifier on held-out texts. Insults are synthetic."""

import random
from collections import Counter

import pytest

from breachlens.llm import queries
from breachlens.llm.toxicity import drop_toxic, predict_toxicity, train_toxicity_model
from breachlens.llm.toxicity_model import Example, ToxicityModel
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    text,
)
from tests.support import create_df, read_rows

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ["grox", "snarfling", "blugwort", "zibbet"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_words(seed, 60)
    for insult in rng.sample(INSULTS, rng.randint(1, 2)):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def generate_labelled_rows(count: int) -> list[tuple[int, str, int]]:
    return [
        (n, text(n, 60) if n % 4 else generate_toxic_text(n), int(n % 4 == 0))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    return ToxicityModel.fit(
        [
            Example(doc, bool(toxic), 1.0)
            for _, doc, toxic in generate_labelled_rows(400)
        ]
    )


def test_classifies_unseen_texts(model):
    assert (
        model.score([generate_toxic_text(seed) for seed in range(1000, 1100)]).min()
        > 0.7
    )
    assert model.score([text(seed, 60) for seed in range(1000, 1100)]).max() < 0.1


def test_detects_mixed_case_insults_at_end_of_long_text(model):
    long_text = text(1000, 20_000)
    clean_score, toxic_score = model.score(
        [long_text, f"{long_text} {'GROX! Zibbet, ' * 4}"]
    )
    assert clean_score < 0.1 < 0.7 < toxic_score


def test_toxic_dictionary_has_no_partial_words(model):
    assert sorted(model.dictionaries.toxic.decode().split()) == sorted(INSULTS)


def test_near_duplicate_toxic_texts_do_not_bias_benign_words():
    duplicated_text = f"{text(2000, 60)} lighthouse grox"
    examples = [
        Example(doc, bool(toxic), 1.0) for _, doc, toxic in generate_labelled_rows(400)
    ]
    examples += [Example(f"{duplicated_text} {n}", True, 1.0) for n in range(50)]
    assert ToxicityModel.fit(examples).score([f"{text(2001, 60)} lighthouse"])[0] < 0.1


@pytest.mark.parametrize(
    "kinds", [[], [True], [False] * 3], ids=["none", "toxic", "ordinary"]
)
def test_predicts_non_toxic_when_a_training_class_is_missing(kinds):
    model = ToxicityModel.fit(
        [Example(text(n, 20), label, 1.0) for n, label in enumerate(kinds)]
    )
    assert len(set(scores := model.score(["", text(0, 20)]))) == 1 and scores[0] <= 0.5


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_drop_toxic_leaves_clean_rows_unchanged(spark, model, rows):
    toxic_rows = (
        [(7, generate_toxic_text(1)), (None, generate_toxic_text(2))] if rows else []
    )
    filtered_df = drop_toxic(create_documents_df(spark, rows + toxic_rows), model, 0.7)
    assert Counter(filtered_df.collect()) == Counter(
        create_documents_df(spark, rows).collect()
    )
    scores = (
        create_documents_df(spark, rows)
        .select(predict_toxicity(spark, model))
        .collect()
    )
    assert all(0 < score < 0.1 for (score,) in scores)


def test_training_uses_bounded_sample_of_valid_labels(spark, monkeypatch):
    monkeypatch.setattr(ToxicityModel, "fit", list)
    rows = generate_labelled_rows(200)
    corpus_df = create_documents_df(
        spark, [row[:2] for row in rows] * 2 + [(None, "x"), (500, "unlabelled")]
    )
    labels = [(n, toxic) for n, _, toxic in rows] + [
        (0, 0),
        (500, None),
        (None, 1),
        (999, 1),
    ]
    labels = create_df(spark, LABEL_SCHEMA, labels)
    sample = train_toxicity_model(corpus_df, labels, texts_per_class=50)
    assert Counter((e.toxic, e.weight) for e in sample) == {
        (True, 1): 50,
        (False, 3): 50,
    }
    byte_limited_sample = train_toxicity_model(corpus_df, labels, bytes_per_class=2000)
    assert 3000 < sum(len(example.text) for example in byte_limited_sample) <= 4000
    assert train_toxicity_model(create_documents_df(spark, []), labels) == []


def test_query_is_accurate_on_held_out_labels(spark, medium):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(medium, "labels")}
    scored_rows = queries.toxicity_scores(spark, medium).collect()
    assert len(scored_rows) == len(read_rows(medium, "documents"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
