"""Test the BPE tree encoder against tiktoken, and the encode/decode round trip in Spark."""

import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    random_text,
    collect_dicts,
)
from townscope.llm import bpe
from townscope.sources.local import create_local_df

RANKS = bpe.load_ranks()
ENCODER = bpe.TreeEncoder(RANKS)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpack_ids(packed_ids: bytes) -> list[int]:
    return [value for (value,) in struct.iter_unpack("<I", packed_ids)]


REFERENCE_ENCODER = make_reference_encoder(RANKS)


@settings(deadline=None, max_examples=300)
@given(st.text("aeinst' \n\t\x1c\x85\xa0\u2028\0-=.07²é中😀", max_size=80))
def test_token_ids_match_tiktoken(text):
    assert unpack_ids(ENCODER.encode(text)) == REFERENCE_ENCODER.encode_ordinary(text)


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=90),
)
def test_token_ids_match_tiktoken_for_arbitrary_merge_ranks(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    assert unpack_ids(bpe.TreeEncoder(ranks).encode(text)) == make_reference_encoder(
        ranks
    ).encode_ordinary(text)


@settings(deadline=None)
@given(*[st.text("aeinrst", max_size=12).map(str.encode)] * 3)
def test_join_is_associative_and_matches_merge(a, b, c):
    x, y, z = map(ENCODER.reduce, (a, b, c))
    expected = ENCODER.merge(a + b + c)
    assert (
        ENCODER.join(ENCODER.join(x, y), z)
        == ENCODER.join(x, ENCODER.join(y, z))
        == expected
    )


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, packed):
    rng = random.Random(5)
    texts = [
        None,
        "",
        "x",
        "<|endoftext|>",
        "a" * 10_001,
        " " * 999,
        random_text(rng, 120_000),
    ]
    texts.append(random_text(rng, 2_000).replace(" ", ""))
    docs = make_corpus(spark, [*enumerate(texts), (2, "x"), (None, "it's")])
    rows = collect_dicts(
        bpe.decode_tokens(bpe.encode_texts(docs, RANKS, packed=packed), RANKS)
    )
    assert len(rows) == len(texts) + 2
    for row in rows:
        ids = unpack_ids(row["token_ids"]) if packed else row["token_ids"]
        assert ids == REFERENCE_ENCODER.encode_ordinary(row["text"] or "")
        assert (row["n_tokens"], row["decoded"]) == (
            len(ids),
            (row["text"] or "").encode(),
        )
    assert_extra_columns_preserved(rows)


def test_unknown_ids_decode_as_null(spark):
    rows = [(None,), ([],), ([RANKS[b"a"]],), ([0, -1],), ([10**6],), ([None],)]
    tokens_df = create_local_df(spark, rows, "token_ids array<int>").coalesce(1)
    assert_rows(
        bpe.decode_tokens(tokens_df, RANKS, keep=[]),
        [(b"",), (b"",), (b"a",)] + [(None,)] * 3,
    )
