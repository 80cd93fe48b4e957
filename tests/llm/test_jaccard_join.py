"""Tests for the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, random_text, replace_random_words
from townscope.llm.components import connected_components
from townscope.llm.corpus import steps
from townscope.llm.jaccard_join import JaccardJoin
from townscope.llm.parity_sketches import ShingleSets, Signatures
from townscope.sources.local import create_local_df


def make_near_duplicates(seed: int) -> list[tuple]:
    """Return near-duplicates around the threshold, a chain of edits, boilerplate and edge cases."""
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE ",
        "É",
        "é",
        "a b c",
        "a\vb\fc",
        "a b c " * 30,
    ]
    for length in (6, 12, 30, 70, 150, 400, 5000):
        base = random_text(rng, length)
        texts += [
            replace_random_words(rng, base, rng.randrange(length // 40 + 2))
            for _ in range(8)
        ]
        texts += [
            f"{base} {random_text(rng, rng.randrange(length // 3))}" for _ in range(4)
        ]
    base, chain_text, boilerplate = (
        random_text(rng, 150),
        random_text(rng, 120),
        random_text(rng, 60),
    )
    texts += [replace_random_words(rng, base, rng.randrange(1, 5)) for _ in range(80)]
    texts += [chain_text := replace_random_words(rng, chain_text, 2) for _ in range(12)]
    texts += [f"{boilerplate} {random_text(rng, rng.randrange(30))}" for _ in range(40)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, tile_shingles", [(4, 85, 2_000), (5, 80, 800_000)]
)
def test_components_match_brute_force(spark, width, percent, tile_shingles):
    docs = make_near_duplicates(width)
    join = JaccardJoin(
        width, percent / 100, tile_shingles, tile_documents=tile_shingles // 200
    )
    component_ids = brute_force.components(
        list(dict(docs)), brute_force.jaccard_links(docs, width, percent)
    )
    assert_rows(
        join.components(make_corpus(spark, docs)),
        [
            (i, len(brute_force.shingles(text, width)), component_ids[i])
            for i, text in docs
        ],
    )


def test_pairs_include_every_edge_between_equivalence_classes(spark):
    docs = make_near_duplicates(7)
    edges = brute_force.jaccard_links(docs, 3, 70)
    class_ids = brute_force.components(
        list(dict(docs)), [pair for pair in edges if edges[pair] == 1]
    )
    pairs_df, membership_df = JaccardJoin(3, 0.7, 6_000, tile_documents=30).pairs(
        make_corpus(spark, docs)
    )
    assert_rows(membership_df.select("doc_id", "class_id"), class_ids.items())
    assert_rows(
        pairs_df,
        [
            (a, b, s)
            for (a, b), s in edges.items()
            if (class_ids[a], class_ids[b]) == (a, b)
        ],
    )


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(
    spark, lost_executors
):
    def make_text(start: int, end: int) -> str:
        return " ".join(map(str, range(start, end)))

    docs = [
        (1, make_text(0, 20)),
        (2, make_text(0, 17)),
        (2, make_text(0, 17)),
        (3, make_text(4, 20)),
    ]
    docs += [(None, make_text(0, 20)), (4, "x"), (5, "y"), (6, "x"), (6, "y")]
    assert_rows(
        JaccardJoin(1, 0.85)
        .components(make_corpus(spark, docs))
        .select("doc_id", "component_id"),
        [(1, 1), (2, 1), (2, 1), (3, 3), (None, None), (4, 4), (5, 4), (6, 4), (6, 4)],
    )


@settings(deadline=None)
@given(
    st.integers(1, 300), st.integers(0, 30), st.integers(0, 30), st.integers(0, 10**6)
)
def test_sketch_and_signature_filters_have_no_false_negatives(
    shared, left_only, right_only, start
):
    tokens = [str(start + n) for n in range(left_only + shared + right_only)]
    sets = ShingleSets.of(
        pa.array(
            [" ".join(tokens[: left_only + shared]), " ".join(tokens[left_only:])]
        ),
        1,
    )
    left, right = sets.bit_sketches(4)
    assert np.bitwise_count(left ^ right).sum() <= left_only + right_only
    if 100 * shared >= 85 * len(tokens):
        signatures = Signatures.of(sets, Fraction(85, 100))
        keys = np.split(signatures.keys, signatures.offsets[1:-1])
        assert any(
            len(np.intersect1d(keys[i], keys[j]))
            > min(signatures.spare[i], signatures.spare[j])
            for i in np.flatnonzero(signatures.owners == 0)
            for j in np.flatnonzero(signatures.owners == 1)
        )


def test_long_path_and_star_graph_each_form_one_component(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 200)),
        (5, None),
        (300, 300),
    ]
    with steps(spark, "test") as materialize_step:
        components_df = connected_components(
            create_local_df(spark, edges, "a long, b long"), materialize_step
        )
        assert_rows(
            components_df,
            [(n, 0) for n in range(1, 60)]
            + [(n, 100) for n in (*range(101, 200), 999)],
        )
