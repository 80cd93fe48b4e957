"""Test Misra-Gries summaries, frequent phrases and collocations against brute-force counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows, collect_rows
from tests.llm import brute_force
from townscope.llm import frequent_phrases as phrases
from townscope.llm.collocations import mine_collocations, rank_phrases
from townscope.llm.misra_gries import MisraGriesSummary
from townscope.sources.local import create_local_df

WORDS = [
    "the",
    "The",
    "of",
    "É",
    "é",
    "a\xa0b",
    "😀",
    "new york",
    *(f"w{n}" for n in range(300)),
]
SEPARATORS = [" "] * 20 + [
    "  ",
    "\t",
    ". ",
    ",",
    ";",
    ":",
    "!",
    "?",
    "\n",
    "\v",
    "\f",
    "\r",
]
# These two Thue-Morse strings have the same polynomial hash, regardless of the base.
HASH_COLLISION_WORDS = [
    "".join(pair[n.bit_count() % 2] for n in range(2048)) for pair in ("ab", "ba")
]


def texts() -> list[tuple]:
    rng = random.Random(3)
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]

    def make_text(n_words: int) -> str:
        return "".join(
            word + rng.choice(SEPARATORS)
            for word in rng.choices(WORDS, weights, k=n_words)
        )

    languages = rng.choices(["en", "en", "", "und", None], k=300)
    rows = [(lang, make_text(rng.randrange(60))) for lang in languages]
    rows += [("en", "all rights are reserved by the owner")] * 150
    rows += [("xx", f"{HASH_COLLISION_WORDS[0]} z")] * 5 + [
        ("xx", f"{HASH_COLLISION_WORDS[1]} z")
    ] * 3
    return [
        *rows,
        ("en", make_text(60_000)),
        ("de", None),
        ("de", ""),
        ("fr", "?"),
        ("it", "a a a a a"),
    ]


def make_documents(spark, rows: list[tuple]):
    docs = create_local_df(spark, rows, "lang string, text string")
    return docs.selectExpr("*", "0 AS phrase", "0 AS count", "0 AS part")


@given(
    st.lists(
        st.lists(st.sampled_from([*range(12), 2**32 - 1]), max_size=30), min_size=1
    ),
    st.integers(1, 25),
    st.randoms(),
)
def test_frequent_keys_are_retained_in_any_merge_order(streams, threshold, rng):
    exact_counts = Counter(key for stream in streams for key in stream)
    capacity = exact_counts.total() // threshold + 1
    summaries = [
        MisraGriesSummary(np.array(stream, np.uint32), np.ones(len(stream), int))
        for stream in streams
    ]
    while True:
        rng.shuffle(summaries)
        summaries[:2] = [merged := MisraGriesSummary.merge(summaries[:2], capacity)]
        assert len(merged.keys) <= capacity
        if len(summaries) == 1:
            break
    approx_counts = Counter(dict(zip(merged.keys.tolist(), merged.counts.tolist())))
    assert all(
        0 <= exact_counts[key] - approx_counts[key] <= merged.error
        for key in exact_counts
    )
    assert {key for key, n in exact_counts.items() if n >= threshold} <= set(
        merged.reaching(threshold)
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"min_count": 4},
        {"min_count": 4, "filter_bytes": 8},
        {"min_count": 300, "part_bytes": 30_000},
    ],
    ids=["plain", "full filter", "many partitions"],
)
def test_frequent_phrases_are_counted_exactly(
    spark, monkeypatch, lost_executors, settings
):
    monkeypatch.setattr(phrases, "_KEYS_PER_MERGE", 50)
    monkeypatch.setattr(phrases, "_HELD_TALLIES", 50)
    monkeypatch.setattr(phrases, "_KEYS_PER_FILTER_BYTE", 10**6)
    expected = [
        (lang, " ".join(phrase), n)
        for lang, counts in brute_force.count_phrases(texts()).items()
        for phrase, n in counts.items()
        if n >= settings["min_count"]
    ]
    assert_rows(
        phrases.frequent_phrases(make_documents(spark, texts()), **settings), expected
    )


def test_summaries_prune_nearly_all_rare_phrases(spark, monkeypatch):
    def raise_with_candidate_count(candidates_df, _):
        raise InterruptedError(candidates_df.count())

    monkeypatch.setattr(phrases, "_bloom_filter", raise_with_candidate_count)
    with pytest.raises(InterruptedError) as exc_info:
        phrases.frequent_phrases(make_documents(spark, texts()), min_count=20)
    counts = [
        n
        for lang_counts in brute_force.count_phrases(texts()).values()
        for n in lang_counts.values()
    ]
    assert (
        exc_info.value.args[0] <= 1.5 * sum(n >= 20 for n in counts) < len(counts) / 20
    )


@pytest.mark.parametrize("top, percent", [(2000, 100), (30, 60)])
def test_collocations_match_brute_force(spark, top, percent):
    actual_df = mine_collocations(make_documents(spark, texts()), 5, 4, top, percent)
    assert_rows(actual_df, brute_force.collocations(texts(), 4, top, percent))


def test_scores_are_exact_beyond_64_bits(spark):
    n_words = 9 * 10**17 - 1
    phrase_count = 10**17
    left_count = 3 * 10**17
    right_count = 3 * 10**17
    counts = [
        ("en", "", n_words),
        ("en", "a b", phrase_count),
        ("en", "a", left_count),
        ("en", "b", right_count),
    ]
    ranked_df = rank_phrases(
        create_local_df(spark, counts, "lang string, phrase string, count long")
    )
    assert_rows(
        ranked_df,
        [("en", 1, "a b", phrase_count, left_count, right_count, n_words, 999)],
    )


@pytest.mark.parametrize("min_count, part_bytes", [(4, 1 << 20), (300, 10_000)])
def test_join_fallback_prunes_rare_phrases_when_candidates_exceed_bloom_filter(
    spark, monkeypatch, configure, lost_executors, min_count, part_bytes
):
    def spy_count(*args):
        counts_df = original_count(*args)
        counted_phrases.update(row[:2] for row in collect_rows(counts_df) if row[1])
        return counts_df

    original_count = phrases._count_by_lots
    counted_phrases = set()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    monkeypatch.setattr(phrases, "_count_by_lots", spy_count)
    monkeypatch.delattr(phrases, "_bloom_filter")
    # Add enough null texts that some batches contain no words.
    rows = [*texts(), *[("de", None)] * 200]
    all_counts = [
        (lang, " ".join(phrase), n)
        for lang, counts in brute_force.count_phrases(rows).items()
        for phrase, n in counts.items()
    ]
    actual_df = phrases.frequent_phrases(
        make_documents(spark, rows), 5, min_count, part_bytes, 8
    )
    assert_rows(actual_df, [row for row in all_counts if row[2] >= min_count])
    assert 0 < len(counted_phrases) < 0.25 * len(all_counts)
