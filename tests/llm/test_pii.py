"""Tests for PII detection. All addresses and numbers are synthetic."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import assert_extra_columns_preserved, make_corpus, collect_dicts
from townscope.llm.pii import DISCOVERED_KIND, BootstrapSettings, detect_pii
from townscope.sources.local import create_local_df

FRAGMENTS = [
    *"a é 😀 @ . - + _ ( ) 1 25 256 007 x.y".split(),
    " ",
    "\n",
    "ann@example.org",
    "192.0.2.1",
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "+1 (202) 555-0100",
    "+4111111111111111",
    "+378282246310005",
]


def get_spans(row: dict, discovered: bool) -> list[tuple]:
    spans = (
        span
        for span in row["pii_spans"]
        if (span["kind"] == DISCOVERED_KIND) == discovered
    )
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def get_discovered_values(rows: list[dict]) -> set[str]:
    return {
        row["text"][start:end] for row in rows for _, start, end in get_spans(row, True)
    }


def test_regex_spans_match_brute_force(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(600)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000255.0.0.1",
        "192.0.2.1, " * 3000,
    ]
    docs = [*enumerate(texts), (5, texts[5]), (5, texts[6]), (None, "ann@example.org")]
    rows = collect_dicts(detect_pii(make_corpus(spark, docs)))
    assert len(rows) == len(docs)
    for row in rows:
        regex_spans = get_spans(row, False)
        assert regex_spans == brute_force.find_pii(row["text"])
        assert not any(
            a < d and c < b
            for _, a, b in get_spans(row, True)
            for _, c, d in regex_spans
        )
    assert_extra_columns_preserved(rows)


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = ["7" * 300_000, "1 " * 150_000, "a" * 300_000 + " 1", "x@" + "a." * 100_000]
    rows = collect_dicts(
        detect_pii(make_corpus(spark, enumerate(texts))).orderBy("doc_id")
    )
    assert [get_spans(row, False) for row in rows] == [
        [],
        [],
        [],
        [("email", 0, 200_001)],
    ]


def test_bootstrapping_discovers_new_formats_from_context_patterns(spark):
    texts = [f"Please reach me at user{n}@example.org today" for n in range(60)]
    texts += [f"Or REACH ME  at nick_{n}" for n in range(12)]
    texts += [f"my handle is nick_{n}" for n in range(12)] + ["my handle is far_away7."]
    texts += ["far_away7 was here", "see page 12345", "see page ann@example.org"]
    texts += [
        f"order number {n}"
        for n in (*range(4111111111111100, 4111111111111160), "AB-1234")
    ]
    docs_df = make_corpus(spark, enumerate(texts))
    nicknames = {f"nick_{n}" for n in range(12)}
    assert (
        get_discovered_values(
            collect_dicts(detect_pii(docs_df, None, BootstrapSettings(max_passes=1)))
        )
        == nicknames
    )
    rows = collect_dicts(detect_pii(docs_df))
    assert get_discovered_values(rows) == nicknames | {"far_away7"}
    assert get_discovered_values(
        [row for row in rows if "was here" in row["text"]]
    ) == {"far_away7"}


def test_bootstraps_from_custom_seeds(spark, jvm_only):
    docs_df = make_corpus(
        spark, [(n, f"patient no. P-{1000 + n} was seen") for n in range(10)]
    )
    seeds_df = create_local_df(
        spark, [(f"P-{1000 + n}",) for n in range(8)], "value string"
    )
    assert (
        len(get_discovered_values(collect_dicts(detect_pii(docs_df, seeds_df)))) == 10
    )


def make_handle_chain(spark, group_sizes):
    """Return a corpus linking each group of synthetic handles to the next, seeds, and all handles."""
    groups = [
        [f"id_{step}_{n}" for n in range(size)] for step, size in enumerate(group_sizes)
    ]
    links = zip("abcdef", groups, groups[1:])
    texts = [
        f"list {name} {handle}"
        for name, group, next_group in links
        for handle in group + next_group
    ]
    seeds_df = create_local_df(
        spark, [(handle,) for handle in groups[0]], "value string"
    )
    return make_corpus(spark, enumerate(texts)), seeds_df, set().union(*groups)


def test_confidence_propagates_to_end_of_long_chain(spark):
    docs_df, seeds_df, handles = make_handle_chain(spark, [256, 128, 64, 32, 16, 1])
    assert (
        get_discovered_values(collect_dicts(detect_pii(docs_df, seeds_df))) == handles
    )


def test_bootstrapping_continues_after_pass_that_only_raises_confidence(spark):
    docs_df, seeds_df, handles = make_handle_chain(spark, [60, 60, 60])
    assert (
        get_discovered_values(collect_dicts(detect_pii(docs_df, seeds_df))) == handles
    )


def test_warns_when_bootstrapping_does_not_converge(spark):
    docs_df, seeds_df, _ = make_handle_chain(spark, [60, 60, 60])
    with pytest.warns(RuntimeWarning, match="not settled"):
        detect_pii(docs_df, seeds_df, BootstrapSettings(max_passes=1))


def test_context_patterns_use_whole_tokens(spark):
    texts = [
        f"see {prefix}{'x' * 80} {prefix}_{n}000" for prefix in "ab" for n in range(12)
    ]
    seeds_df = create_local_df(
        spark, [(f"a_{n}000",) for n in range(11)], "value string"
    )
    rows = collect_dicts(detect_pii(make_corpus(spark, enumerate(texts)), seeds_df))
    assert get_discovered_values(rows) == {f"a_{n}000" for n in range(12)}


def test_confidence_matches_reference_iteration_on_random_graph(spark):
    rng = random.Random(5)
    values_by_pattern = {
        name: {f"id_{10 * i + rng.randrange(45)}x" for _ in range(70)}
        for i, name in enumerate("abcdef")
    }
    values_by_pattern["g"] = {f"id_{n}x" for n in range(80, 160)}
    seeds = {f"id_{n}x": 1.0 for n in range(25)}
    scores = dict(seeds)
    for _ in range(100):
        for values in values_by_pattern.values():
            total = sum(scores.get(value, 0) for value in values)
            confidence = total / (total + 0.25 * (len(values) - total) + 2)
            if confidence >= 0.7:
                scores |= {
                    value: max(scores.get(value, 0), 0.95 * confidence)
                    for value in values
                }

    texts = [
        f"list {name} {value}"
        for name, values in values_by_pattern.items()
        for value in sorted(values)
    ]
    seeds_df = create_local_df(spark, [(value,) for value in seeds], "value string")
    docs_df = make_corpus(spark, enumerate(texts))
    rows = collect_dicts(
        detect_pii(docs_df, seeds_df, BootstrapSettings(tolerance=1e-3))
    )
    actual = {
        row["text"].split()[-1]: s["confidence"]
        for row in rows
        for s in row["pii_spans"]
    }
    corpus_values = set().union(*values_by_pattern.values())
    assert len(seeds) < len(actual) < len(corpus_values)
    expected = {value: scores[value] for value in corpus_values & scores.keys()}
    assert actual == pytest.approx(expected, abs=1e-3)
