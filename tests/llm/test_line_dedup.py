"""Tests for line deduplication against a brute-force comparison of all lines."""

import random

import pytest

from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    random_text,
    collect_dicts,
)
from townscope.llm import line_dedup
from townscope.llm.line_dedup import dedup_lines


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randrange(len(line) + 1)])
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def test_removes_only_lines_within_one_edit_of_an_earlier_line(spark, lost_executors):
    rng = random.Random(1)
    base_lines = [
        random_text(rng, count) for count in (1, 2, 3, 8, 40, 3000) for _ in range(5)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4))
        for _ in range(500)
    ]
    lines += ["".join(rng.choices("abc ", k=rng.randrange(8))) for _ in range(300)]
    rng.shuffle(lines)
    docs = [(7 * i % 101 - 9, "\n".join(lines[i::100])) for i in range(100)]
    docs += [(200, None), (201, ""), (202, "\n\n"), docs[3], docs[3]]
    expected = brute_force.dedup_lines(docs)
    rows = collect_dicts(dedup_lines(make_corpus(spark, docs)))
    assert len(rows) == len(docs)
    assert all(row["text"] == expected[row["doc_id"]] for row in rows)
    assert_extra_columns_preserved(rows)


def test_keeps_transpositions_blank_lines_and_rows_with_null_id(spark, jvm_only):
    docs = [
        (2, "the quick fox\n\nthe qiuck fox\n\nthe quick fix\nthe quick fit"),
        (1, "the quick fox"),
        (None, "the quick fox"),
        (3, "the quick fox\nfirst text"),
        (3, "another text\nthe quick fox"),
    ]
    assert_rows(
        dedup_lines(make_corpus(spark, docs)).select(
            "doc_id", "text", "n_lines_removed"
        ),
        [
            (1, "the quick fox", 0),
            (2, "\nthe qiuck fox\n", 3),
            (None, "the quick fox", 0),
            (3, "first text", 1),
            (3, "another text", 1),
        ],
    )


def test_exact_matching_keeps_short_lines_and_near_duplicates(spark):
    docs_df = make_corpus(spark, [(1, "ok\nlong line\nok\nlong lines\nlong line")])
    deduped_df = dedup_lines(docs_df, max_edits=0, min_chars=3)
    assert_rows(deduped_df.select("text"), [("ok\nlong line\nok\nlong lines",)])
    with pytest.raises(ValueError):
        dedup_lines(docs_df, max_edits=-1)


@pytest.mark.parametrize("max_edits", [2, 5])
def test_larger_max_edits_matches_brute_force_across_tiles(
    spark, jvm_only, monkeypatch, max_edits
):
    monkeypatch.setattr(line_dedup, "_TILE_LINES", 7)
    rng = random.Random(max_edits)
    base_lines = ["ab", *(random_text(rng, count) for count in (1, 2, 3, 6, 10))]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(3 * max_edits))
        for _ in range(90)
    ]
    lines = [line for line in lines if line.strip()]
    expected = [
        (
            n,
            int(
                any(
                    brute_force.edit_distance(line, other) <= max_edits
                    for other in lines[:n]
                )
            ),
        )
        for n, line in enumerate(lines)
    ]
    deduped_df = dedup_lines(make_corpus(spark, enumerate(lines)), max_edits)
    assert_rows(deduped_df.select("doc_id", "n_lines_removed"), expected)
