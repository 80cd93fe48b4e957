"""Detect benchmark contamination in training documents using winnowing.

Every word k-gram is hashed, and only the minimum hash in each sliding window is kept. Identical
passages select the same fingerprint, so no match spanning a full window is missed, even though
only about a quarter of the hashes are joined. Each hit is then extended to the benchmark windows
that selected that fingerprint and verified by exact word comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.llm.corpus import (
    MAX_BROADCAST_ROWS,
    DOCUMENT_KEY,
    filter_by_doc_ids,
    join_findings,
    broadcast_if_small,
    steps,
    select_versioned_texts,
)
from townscope.llm.expressions import (
    ascii_lower,
    evaluate_once,
    index_range,
    merge_spans,
    or_empty,
    sliding_reduce,
    span,
)
from townscope.operators.relational import join_on, union_all
from townscope.sources.folders import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = r"[\p{Alnum}\P{ASCII}]+"
_POSITION_MASK = 2**31 - 1


def count_words(text: Column) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _words() -> Column:
    return or_empty(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD), 0))


def winnow(words: Column, guarantee: int, gram: int) -> Column:
    """Return the `position` and `fingerprint` of the min-hash k-gram per `guarantee`-word window."""
    gram = min(gram, guarantee)

    def select_fingerprints(hashes: Column) -> Column:
        def unpack_key(sort_key: Column) -> Column:
            position = sort_key.bitwiseAND(_POSITION_MASK).cast("int")
            return F.struct(
                position.alias("position"), hashes[position].alias("fingerprint")
            )

        # Pack the position into the low bits so each minimum carries its index and ties break left.
        sort_keys = F.transform(
            hashes, lambda h, i: h.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
        )
        window_minima = sliding_reduce(
            sort_keys, guarantee - gram + 1, lambda a, b: F.least(a, b)
        )
        return F.transform(F.array_distinct(window_minima), unpack_key)

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return evaluate_once(
        sliding_reduce(word_hashes, gram, lambda a, b: F.xxhash64(a, b)),
        select_fingerprints,
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the `item_id`, `words` and winnowing `guarantee` threshold of each benchmark window.

    For items shorter than `window`, the threshold is their length rounded down to a power of two,
    which limits the number of winnowing passes.
    """

    def sliding_windows(words: Column) -> Column:
        starts = index_range(
            F.greatest(F.size(words) - window + 1, F.least(F.size(words), F.lit(1)))
        )
        return F.transform(starts, lambda i: F.slice(words, i + 1, window))

    windows = benchmark.select(
        "item_id", F.explode(evaluate_once(_words(), sliding_windows)).alias("words")
    ).distinct()
    length = F.size("words")
    rounded_length = F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    return windows.withColumn(
        "guarantee", F.when(length == window, window).otherwise(rounded_length)
    )


def _candidate_spans(
    texts: DataFrame,
    windows: DataFrame,
    guarantees: set[int],
    gram: int,
    broadcast_rows: int,
) -> DataFrame:
    """Join on fingerprint and return the candidate benchmark window `span` for each hit.

    Each text is read and tokenized once, regardless of the number of guarantee thresholds.
    """

    def build_anchors(guarantee: int) -> DataFrame:
        anchor = winnow(F.slice("words", 1, guarantee), guarantee, gram)
        columns = F.size("words").alias("length"), F.inline(anchor).alias(
            "offset", "fingerprint"
        )
        return windows.where(F.col("guarantee") == guarantee).select(*columns)

    def winnow_all(words: Column) -> Column:
        return F.concat(*(winnow(words, guarantee, gram) for guarantee in guarantees))

    anchors = union_all(map(build_anchors, guarantees)).distinct()
    doc_fingerprints = texts.select(
        *DOCUMENT_KEY, F.inline(evaluate_once(_words(), winnow_all))
    )
    hits = doc_fingerprints.join(
        broadcast_if_small(anchors, broadcast_rows), "fingerprint"
    )
    start = F.col("position") - F.col("offset")
    candidate_span = span(start, start + F.col("length")).alias("span")
    return hits.where(start >= 0).select(*DOCUMENT_KEY, candidate_span)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the `hit_spans` and `item_ids` of documents that contain a benchmark window."""
    if min(window, gram) < 1:
        raise ValueError("window and gram must be positive")
    texts = select_versioned_texts(docs)

    def extract_passages(words: Column) -> Column:
        def extract_passage(bounds: Column) -> Column:
            span_words = F.slice(
                words, bounds["start"] + 1, bounds["end"] - bounds["start"]
            )
            passage = F.when(
                bounds["end"] <= F.size(words), F.array_join(span_words, " ")
            )
            return F.struct(bounds.alias("span"), passage.alias("passage"))

        return F.transform("spans", extract_passage)

    with steps(docs.sparkSession, "winnowing") as checkpoint:
        windows = checkpoint(_benchmark_windows(benchmark, window))
        guarantees = {
            window,
            *(row[0] for row in windows.select("guarantee").distinct().collect()),
        }
        hits = _candidate_spans(texts, windows, guarantees, gram, broadcast_rows)
        candidates = checkpoint(
            hits.groupBy(*DOCUMENT_KEY).agg(F.collect_set("span").alias("spans"))
        )
        candidate_docs = join_on(
            filter_by_doc_ids(texts, candidates),
            candidates,
            DOCUMENT_KEY,
            optional=["doc_id"],
        )
        doc_passages = candidate_docs.select(
            *DOCUMENT_KEY, F.inline(evaluate_once(_words(), extract_passages))
        )
        benchmark_passages = windows.select(
            "item_id", F.array_join("words", " ").alias("passage")
        )
        matches = (
            doc_passages.join(benchmark_passages, "passage")
            .groupBy(*DOCUMENT_KEY)
            .agg(
                merge_spans(F.collect_set("span")).alias("hit_spans"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )
        return materialize(matches)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Add the `hit_spans` where each document matches `benchmark` items, and their `item_ids`.

    Each item (item_id, text) is split into sliding windows of `window` words; a shorter, non-empty
    item forms a single window. Matching is case-insensitive for ASCII letters. Spans are the
    maximal end-exclusive ranges of word positions covered by matching windows. Both arrays are
    empty for a clean document. An item with a null ID contributes spans but is omitted from
    `item_ids`. `options` are passed to `find_contamination`; `gram` and `broadcast_rows` affect
    only performance, never the result.

    A null text has no words. Duplicate documents each get a result, and duplicate items count
    once. Empty input gives empty output, and existing columns with either name are overwritten.
    """
    return join_findings(
        docs,
        find_contamination(docs, benchmark, **options),
        lambda finding: {
            name: or_empty(finding[name]) for name in ("hit_spans", "item_ids")
        },
    )
