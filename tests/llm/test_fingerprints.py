"""Test I-Match fingerprinting."""

import math
import random
import struct
from collections import Counter, defaultdict
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import VOCABULARY, make_corpus, random_text, replace_random_words
from townscope.llm.fingerprints import (
    fingerprint_texts,
    fingerprint_similarity,
    select_lexicon,
)
from townscope.sources.local import create_local_df


def make_lexicon(spark, terms):
    return create_local_df(spark, [(term,) for term in set(terms)], "term string")


def test_lexicon_selects_terms_within_idf_range(spark, jvm_only):
    rng = random.Random(8)
    texts = [f"The {random_text(rng, 40)}" for _ in range(100)] + [None, ""]
    doc_freqs = Counter(
        term for text in texts for term in set((text or "").lower().split())
    )
    term_idfs = [
        (term, math.log(len(texts) / count)) for term, count in doc_freqs.items()
    ]
    lexicon = select_lexicon(make_corpus(spark, enumerate(texts)), 3.0, 4.0)
    assert_rows(lexicon, [(term, idf) for term, idf in term_idfs if 3 <= idf <= 4])


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark):
    texts = [
        "red green blue",
        "The BLUE, red, and green red",
        "red green",
        "x",
        "x",
        "y",
        "",
        None,
    ]
    docs = make_corpus(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    lexicon = make_lexicon(spark, ["red", "green", "blue"])
    rows = collect_rows(fingerprint_texts(docs, lexicon))
    groups = {
        frozenset(doc_id for doc_id, other in rows if other == fingerprint)
        for _, fingerprint in rows
    }
    assert len(rows) == 9
    assert groups == set(map(frozenset, [{0, 1, None}, {2}, {3, 4}, {5}, {6, 7}]))
    assert_rows(fingerprint_texts(docs, lexicon, broadcast_terms=0), rows)
    assert all(
        "," not in fingerprint
        for _, fingerprint in collect_rows(fingerprint_texts(docs, lexicon, subsets=1))
    )


def test_edited_texts_score_higher_than_unrelated_texts_at_any_length(spark):
    rng = random.Random(9)
    terms = [f"{word}{n}" for word in VOCABULARY for n in range(40)]
    rows = []
    for length in (30, 300, 3000):
        text, unrelated = (" ".join(rng.choices(terms, k=length)) for _ in range(2))
        variants = {
            "own": text,
            "edited": replace_random_words(rng, text, length // 10),
            "stranger": unrelated,
        }
        rows += [(length, *variant) for variant in variants.items()]
    texts_df = create_local_df(spark, rows, "length int, role string, text string")
    fingerprints_df = fingerprint_texts(
        texts_df, make_lexicon(spark, terms), ["length", "role"]
    )
    pivoted_df = (
        fingerprints_df.groupBy("length")
        .pivot("role", list(variants))
        .agg(F.max("fingerprint"))
    )
    scores = collect_rows(
        pivoted_df.select(
            *(fingerprint_similarity(F.col("own"), F.col(role)) for role in variants)
        )
    )
    assert len(scores) == 3
    assert all(
        identical == 1 > edited > 0.2 > 0.05 > unrelated
        for identical, edited, unrelated in scores
    )


def similarity_to_first(spark, lexicon, texts):
    fingerprints_df = fingerprint_texts(make_corpus(spark, enumerate(texts)), lexicon)
    first_fingerprint = F.lit(dict(collect_rows(fingerprints_df))[0])
    scores = collect_rows(
        fingerprints_df.select(
            "doc_id", fingerprint_similarity(first_fingerprint, F.col("fingerprint"))
        )
    )
    return [score for _, score in sorted(scores)][1:]


def test_lexicon_is_unchanged_when_a_third_of_rows_are_duplicates(spark):
    rng = random.Random(10)
    texts = [random_text(rng, 60) for _ in range(200)]
    duplicates = [
        texts[0],
        texts[0].upper(),
        texts[0].replace(" ", "  "),
        f"{texts[0]}!",
    ] * 25
    expected = collect_rows(select_lexicon(make_corpus(spark, enumerate(texts))))
    assert_rows(
        select_lexicon(make_corpus(spark, enumerate(texts + duplicates))), expected
    )


@pytest.mark.parametrize("changes", [0, 2])
def test_near_duplicates_match_when_their_cluster_is_a_third_of_rows(spark, changes):
    rng = random.Random(11)
    text = random_text(rng, 100)
    unrelated_texts = [random_text(rng, 100) for _ in range(200)]
    cluster = [replace_random_words(rng, text, changes) for _ in range(100)]
    lexicon = select_lexicon(make_corpus(spark, enumerate(cluster + unrelated_texts)))
    reference = cluster[0]
    new_ending = f"{reference[: len(reference) * 3 // 4]} {random_text(rng, 25)}"
    probes = [
        reference,
        reference.upper().replace(" ", "  "),
        replace_random_words(rng, text, 1),
        new_ending,
        *unrelated_texts,
    ]
    reformatted, near_duplicate, edited, *unrelated = similarity_to_first(
        spark, lexicon, probes
    )
    assert reformatted == 1 > near_duplicate > 0.6
    assert edited > 0.2 > max(unrelated)


def test_out_of_lexicon_texts_fall_back_to_all_terms(spark):
    rng = random.Random(12)
    text = random_text(rng, 100)
    lexicon = make_lexicon(spark, ["red"])
    probes = [
        text,
        text.upper(),
        replace_random_words(rng, text, 1),
        f"{text} red",
        random_text(rng, 100),
    ]
    reformatted, edited, extended, unrelated = similarity_to_first(
        spark, lexicon, probes
    )
    assert reformatted == 1 > min(edited, extended) > 0.8 > 0.2 > unrelated
    assert similarity_to_first(spark, lexicon, ["?!", "?!", "...", ""]) == [1, 0, 0]


def test_fingerprints_and_similarity_match_reference_i_match(spark):
    def chained_xxhash64(*chunks: bytes) -> int:
        digest = reduce(
            lambda seed, chunk: xxhash.xxh64_intdigest(chunk, seed), chunks, 42
        )
        return digest - (digest >> 63 << 64)

    def compute_subset_hashes(terms: set[str]) -> set[str]:
        subsets = defaultdict(list)
        for term_hash in sorted(
            chained_xxhash64(bytes(4), term.encode()) for term in terms
        ):
            subsets[min(int(-math.log(term_hash / 2**64 + 0.5) * 8), 63)].append(
                struct.pack("<q", term_hash)
            )
        return {
            f"{chained_xxhash64(*term_hashes) % 2**64:016X}"
            for term_hashes in subsets.values()
        }

    rng = random.Random(13)
    lexicon_terms = set(VOCABULARY[:1500])
    original = random_text(rng, 400)
    texts = [
        original,
        replace_random_words(rng, original, 5),
        random_text(rng, 400),
        "none of these are known",
    ]
    expected = [
        compute_subset_hashes(set(text.split()) & lexicon_terms or set(text.split()))
        for text in texts
    ]
    fingerprints_df = fingerprint_texts(
        make_corpus(spark, enumerate(texts)), make_lexicon(spark, lexicon_terms)
    )
    first_fingerprint = F.lit(",".join(expected[0]))
    for doc_id, fingerprint, similarity in collect_rows(
        fingerprints_df.select(
            "*", fingerprint_similarity(F.col("fingerprint"), first_fingerprint)
        )
    ):
        expected_hashes = expected[doc_id]
        assert set(fingerprint.split(",")) == expected_hashes
        assert similarity == len(expected_hashes & expected[0]) / max(
            len(expected_hashes), len(expected[0])
        )
