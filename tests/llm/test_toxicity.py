"""Tests for toxicity scoring on held-out documents. All insults are synthetic."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    random_text,
    collect_dicts,
)
from townscope.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    _Sentences,
    fit_toxicity,
    score_toxicity,
)
from townscope.sources.local import create_local_df

INSULTS = ("grumph", "Zorkface", "ZORKHEAD", "zorkling")
LABELS_SCHEMA = "doc_id long, toxic int"


def make_document(
    rng: random.Random, num_sentences: int, insult: str | None = None
) -> tuple[str, str]:
    """Return a random text and the sentence containing the insult, or None if there is no insult."""
    sentences = [random_text(rng, rng.randrange(2, 12)) for _ in range(num_sentences)]
    index = rng.randrange(num_sentences)
    sentences[index] = f"{sentences[index]} {insult}" if insult else sentences[index]
    return ". ".join(sentences), insult and sentences[index]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    insults = [rng.choice(INSULTS) if n % 5 == 0 else None for n in range(600)]
    docs = [
        (n, make_document(rng, rng.randrange(1, 30), word)[0])
        for n, word in enumerate(insults)
    ]
    labels = [(n, int(bool(word))) for n, word in enumerate(insults)]
    docs += [(600, None), (601, ""), (None, "grumph"), docs[0]]
    labels += [(600, 1), (601, 0), (None, 0), (1, None), labels[0], (9999, 1)]
    return fit_toxicity(
        make_corpus(spark, docs),
        create_local_df(spark, labels, LABELS_SCHEMA),
        max_examples=500,
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    rng = random.Random(7)
    insults = [*INSULTS, "zorkish", None, None, None]
    cases = [
        make_document(rng, size, word) for size in (1, 20, 3000) for word in insults
    ]
    docs_df = make_corpus(
        spark, [(n, f"😀 İ! {text}") for n, (text, _) in enumerate(cases)]
    )
    rows = collect_dicts(
        score_toxicity(docs_df.withColumn("Score", F.lit("stale")), model)
    )
    for row in rows:
        _, toxic_sentence = cases[row["doc_id"]]
        assert (row["score"] >= TOXICITY_THRESHOLD) == bool(toxic_sentence)
        flagged_sentences = [
            row["text"][span["start"] : span["end"]] for span in row["offending"]
        ]
        assert flagged_sentences == ([toxic_sentence] if toxic_sentence else [])
    assert_extra_columns_preserved(rows)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    texts = [None, "", "?!", "one. two\nthree grumph! four", "one"]
    rows = collect_dicts(
        score_toxicity(make_corpus(spark, enumerate(texts)), model, 0.0).orderBy(
            "doc_id"
        )
    )
    assert [len(row["offending"]) for row in rows] == [0, 0, 0, 4, 1]
    for row in rows:
        clean_prob = math.prod(1 - span["score"] for span in row["offending"])
        leak = model.leak if row["offending"] else 0
        assert row["score"] == pytest.approx(1 - (1 - leak) * clean_prob)


def test_scores_match_reference_implementation(spark):
    weights = {"bah": 9.0, "pff": 5.0, "meh": 2.0}
    _, hashes = _Sentences(pa.array([" ".join(weights)])).features()
    order = hashes.argsort()
    model = ToxicityModel(
        hashes[order], np.array([*weights.values()])[order], leak=0.03
    )

    def reference_score(text: str) -> float:
        sentences = [
            words
            for part in re.split("[.!?\n]", text)
            if (words := part.lower().split())
        ]
        feature_sets = {frozenset(weights.keys() & words) for words in sentences}
        odds = [
            math.exp(-8 + sum(map(weights.get, features))) for features in feature_sets
        ]
        clean_prob = math.prod((1 + math.exp(-8)) / (1 + x) for x in odds)
        return 1 - 0.97 * clean_prob if sentences else 0.0

    rng = random.Random(9)
    tokens = [*weights, "BAH", "fine", "day", "fine", ".", "!", "\n"]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(200)] * 2
    scored_df = score_toxicity(
        make_corpus(spark, [(None, text) for text in texts]), model
    )
    assert_rows(
        scored_df.select("text", "score"),
        [(text, reference_score(text)) for text in texts],
    )


def test_keeps_all_features_that_pass_feature_selection(spark):
    toxic_text = ". ".join(f"{n:03x}q" for n in range(4096))
    docs = [(n, f"{'' if n % 3 else toxic_text} day {n}") for n in range(60)]
    labels_df = create_local_df(
        spark, [(n, int(n % 3 == 0)) for n in range(60)], LABELS_SCHEMA
    )
    assert len(fit_toxicity(make_corpus(spark, docs), labels_df).features) == 4096
    assert (
        len(
            fit_toxicity(make_corpus(spark, docs), labels_df, max_bytes=30_000).features
        )
        == 0
    )


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_fits_constant_model_with_too_few_labels(spark, labels, toxic):
    docs_df = make_corpus(spark, [(1, "some words")])
    [row] = collect_dicts(
        score_toxicity(
            docs_df,
            fit_toxicity(docs_df, create_local_df(spark, labels, LABELS_SCHEMA)),
        )
    )
    assert (row["score"] >= TOXICITY_THRESHOLD) == toxic
