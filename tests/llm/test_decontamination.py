"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

import random

import pytest

from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    random_text,
    collect_dicts,
    replace_random_words,
)
from townscope.llm.decontamination import mark_contamination
from townscope.sources.local import create_local_df

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "options", [{}, {"window": 13, "gram": 3, "broadcast_rows": 0}]
)
def test_finds_every_benchmark_ngram_occurrence(spark, options):
    rng = random.Random(2)
    passages = [
        random_text(rng, count) for count in (1, 2, 3, 5, 7, 9, 10, 11, 14, 30, 30, 60)
    ]
    items = list(enumerate([*passages, passages[9], "la " * 25, None, "", "?!"]))
    items += [(None, random_text(rng, 15)), items[8]]
    texts = [
        None,
        "",
        "la " * 9,
        "LA, la! " * 40,
        items[-2][1],
        random_text(rng, 20_000) + " " + passages[11],
    ]
    for _ in range(150):
        excerpt_words = rng.choice(passages).split()[rng.randrange(3) :][
            : rng.choice([9, 10, 13, 99])
        ]
        excerpt = replace_random_words(
            rng, " ".join(excerpt_words), rng.randrange(2)
        ).replace(" ", rng.choice(" _\n-"))
        excerpt = rng.choice([excerpt, excerpt.title(), excerpt.upper()])
        texts.append(
            f"{random_text(rng, rng.randrange(3))} {excerpt} {random_text(rng, rng.randrange(3))}"
        )
    docs = [*enumerate(texts), (3, texts[3]), (3, passages[6]), (None, passages[7])]
    marked_df = mark_contamination(
        make_corpus(spark, docs),
        create_local_df(spark, items, BENCHMARK_SCHEMA),
        **options,
    )
    expected = brute_force.find_contamination(docs, items, options.get("window", 10))
    assert sum(bool(spans) for _, spans, _ in expected) > 15
    assert_rows(marked_df.select("doc_id", "hit_spans", "item_ids"), expected)
    assert_extra_columns_preserved(collect_dicts(marked_df))


def test_empty_benchmark_flags_no_documents(spark, jvm_only):
    marked_df = mark_contamination(
        make_corpus(spark, [(1, "some text")]),
        create_local_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert_rows(marked_df.select("doc_id", "hit_spans", "item_ids"), [(1, (), ())])
