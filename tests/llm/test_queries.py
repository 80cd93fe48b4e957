"""Tests for the built-in corpus queries and the pipeline, on sample data and empty tables."""

import hashlib
import html
import re
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import assert_extra_columns_preserved, make_corpus, collect_dicts
from tests.llm.test_bpe import REFERENCE_ENCODER
from townscope.llm import queries
from townscope.sources.folders import materialize

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


def sample(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def total_span_length(spans: tuple) -> int:
    return sum(end - start for start, end in spans)


@pytest.fixture(scope="module")
def docs(tiny_dir):
    return sample(tiny_dir, "documents", "doc_id", "text")


def test_toxicity_recall_and_precision_on_held_out_labels(spark, medium_dir):
    labels = dict(sample(medium_dir, "labels", "doc_id", "toxic"))
    rows = collect_dicts(queries.toxicity_scores(spark, medium_dir).where("held_out"))
    outcomes = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["doc_id"] in labels
    ]
    true_positives = outcomes.count((1, 1))
    # In this sample, the rarer insults also occur in documents that are labelled clean.
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.85
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.95


def test_long_document_is_dropped_only_if_it_contains_an_insult(spark, medium_dir):
    clean_text = " ".join(f"The river {n} is calm." for n in range(50_000))
    # The insult is synthetic test data.
    texts = [
        f"{clean_text} {clean_text}",
        f"{clean_text} You stupid idiot, you worthless clown. {clean_text}",
    ]
    filtered_df = corpus_pipeline.drop_toxic(
        spark, make_corpus(spark, enumerate(texts)), medium_dir
    )
    assert_rows(filtered_df.select("doc_id"), [(0,)])


def test_main_texts_match_article_elements(spark, tiny_dir):
    expected = []
    for page_id, url, page_html in sample(tiny_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.main_texts(spark, tiny_dir), expected)


def test_every_url_gets_a_verdict(spark, tiny_dir):
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    rows = collect_dicts(queries.url_verdicts(spark, tiny_dir))
    assert sorted((row["page_id"],) for row in rows) == sorted(
        sample(tiny_dir, "pages", "page_id")
    )
    labels = sample(tiny_dir, "labels", "doc_id", "quality", "toxic")
    rejected_by_id = {
        doc_id: not quality or bool(toxic) for doc_id, quality, toxic in labels
    }

    def get_label(row: dict) -> bool | None:
        review_label = rejected_by_id.get(int(re.findall("[0-9]+", row["path"])[-1]))
        return verdicts[row["rule"]] == "block" if row["rule"] else review_label

    urls = dict(sample(tiny_dir, "pages", "page_id", "url"))
    training_rows = [(urls[row["page_id"]], get_label(row)) for row in rows]
    for row in rows:
        purity = brute_force.url_purity(training_rows, urls[row["page_id"]])
        assert row["purity"] == pytest.approx(purity)
        assert row["verdict"] == verdicts.get(
            row["rule"], "block" if purity >= 0.8 else "allow"
        )


def test_personal_data(spark, tiny_dir, docs):
    expected = []
    for doc_id, text in docs:
        spans = brute_force.find_pii(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert_rows(queries.personal_data(spark, tiny_dir), expected)


def test_token_round_trip(spark, tiny_dir, docs):
    encoded = [
        (doc_id, text, REFERENCE_ENCODER.encode_ordinary(text)) for doc_id, text in docs
    ]
    assert_rows(
        queries.token_round_trip(spark, tiny_dir),
        [
            (i, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(t))
            for i, t, ids in encoded
        ],
    )


def test_near_duplicate_groups(spark, tiny_dir, docs):
    component_ids = brute_force.components(
        list(dict(docs)), brute_force.jaccard_links(docs, 4, 85)
    )
    assert_rows(
        queries.near_duplicate_groups(spark, tiny_dir),
        [
            (doc_id, len(brute_force.shingles(text, 4)), component_ids[doc_id])
            for doc_id, text in docs
        ],
    )


def test_benchmark_overlap(spark, tiny_dir, docs):
    matches = brute_force.find_contamination(
        docs, sample(tiny_dir, "benchmark", "item_id", "text")
    )
    expected = []
    for (doc_id, text), (_, spans, items) in zip(docs, matches):
        words = brute_force.normalize_words(text)
        digest = sha256(",".join(sorted(map(str, items))))
        expected.append(
            (
                doc_id,
                len(words),
                total_span_length(spans),
                len(items),
                digest,
                bool(spans),
            )
        )
    assert_rows(queries.benchmark_overlap(spark, tiny_dir), expected)


def test_repeated_bytes(spark, tiny_dir, docs):
    expected = [
        (
            doc_id,
            len(deduped) + total_span_length(spans),
            total_span_length(spans),
            len(spans),
            sha256(deduped),
        )
        for doc_id, spans, deduped in brute_force.remove_duplicate_substrings(docs)
    ]
    assert_rows(queries.repeated_bytes(spark, tiny_dir), expected)


def test_deduplicated_lines(spark, tiny_dir, docs):
    deduped_df = queries.deduplicated_lines(spark, tiny_dir).select("doc_id", "text")
    assert_rows(deduped_df, brute_force.dedup_lines(docs).items())


def test_fingerprints_match_for_equal_texts_and_rarely_collide(spark, tiny_dir, docs):
    fingerprints = dict(collect_rows(queries.document_fingerprints(spark, tiny_dir)))
    texts = {text for _, text in docs}
    assert len({(text, fingerprints[doc_id]) for doc_id, text in docs}) == len(texts)
    assert len(set(fingerprints.values())) > 0.95 * len(texts)


def test_spelling_variants(spark, tiny_dir, docs):
    words = (word for _, text in docs for word in brute_force.letter_runs(text))
    assert_rows(
        queries.spelling_variants(spark, tiny_dir), brute_force.spelling_variants(words)
    )


def test_collocations(spark, small_dir):
    expected = brute_force.collocations(sample(small_dir, "documents", "lang", "text"))
    assert expected
    assert_rows(queries.collocations(spark, small_dir), expected)


def test_nearest_embeddings_meet_recall_target(spark, medium_dir):
    vectors = dict(sample(medium_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force.nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = collect_rows(queries.nearest_embeddings(spark, medium_dir))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.deduplicated_lines,
        queries.document_fingerprints,
        queries.url_verdicts,
        queries.main_texts,
        queries.personal_data,
        queries.token_round_trip,
        queries.near_duplicate_groups,
        queries.benchmark_overlap,
        queries.repeated_bytes,
        queries.spelling_variants,
        queries.collocations,
        queries.nearest_embeddings,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tiny_dir, tmp_path, query):
    for table in TABLES:
        schema = pq.read_schema(f"{tiny_dir}/{table}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{table}.parquet")
    assert_rows(query(spark, str(tmp_path)), [])


def test_each_stage_drops_only_its_injected_document(spark, small_dir):
    def make_text(prefix: str) -> str:
        return " ".join(f"{prefix}{n}" for n in range(200))

    [(benchmark_text,), *_] = sample(small_dir, "benchmark", "text")
    clean_docs = [
        (1, make_text("a")),
        (2, make_text("b")),
        (2, make_text("b")),
        (3, None),
        (4, ""),
        (None, "x"),
    ]
    clean_docs.append((6, " ".join(f"The river {n} is calm." for n in range(6000))))
    # The insults are synthetic test data.
    injected_docs = {
        "toxicity": (10, f"{make_text('c')}. You stupid idiot, you worthless clown."),
        "line_dedup": (11, make_text("a") + "!"),
        "jaccard_join": (12, make_text("b").replace("b100", "changed")),
        "decontamination": (13, f"{make_text('d')} {benchmark_text}"),
    }
    pending_docs = dict(injected_docs)
    df = make_corpus(
        spark, [*clean_docs, (5, f"{make_text('a')}\nkept"), *injected_docs.values()]
    )
    df = df.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "0 AS score", "0 AS hit_spans"
    )
    for name, stage in corpus_pipeline.STAGES:
        input_df = df
        df = materialize(stage(spark, df, small_dir))
        if pending_docs.pop(name, None):
            assert df.dtypes == input_df.dtypes
        assert_rows(
            df.select("doc_id"),
            [(5,), *(row[:1] for row in (*clean_docs, *pending_docs.values()))],
        )
    assert_rows(
        df.select(
            "doc_id", "text", "n_chars", "n_tokens", "round_trip", "score", "hit_spans"
        ),
        [
            (
                i,
                t,
                None if t is None else len(t),
                len(REFERENCE_ENCODER.encode_ordinary(t or "")),
                True,
                0,
                0,
            )
            for i, t in [*clean_docs, (5, "kept")]
        ],
    )
    assert_extra_columns_preserved(collect_dicts(df))
