"""Detect PII with rule-based detectors, then bootstrap more identifiers from their contexts.

Email addresses, IP addresses, card numbers and phone numbers are detected by regex and validation,
and serve as seeds. The words around each seed form context patterns such as "call me _", which also
match other identifier-like tokens. Patterns and tokens form a bipartite graph. Each pass scores a
pattern by the tokens it matches and a token by its best pattern, so trust propagates to identifier
formats that no rule covers. Regex matches that fail validation are negative examples that lower a
pattern's score, which limits semantic drift.
"""

import itertools
import operator
import warnings
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.llm.corpus import (
    DOCUMENT_KEY,
    join_findings,
    steps,
    select_versioned_texts,
)
from townscope.llm.expressions import evaluate_once, index_range, or_empty, prefix_scan
from townscope.operators.relational import aggregate_for_skew_join
from townscope.sources.folders import Materializer, materialize

DISCOVERED_KIND = "identifier"

_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        weighted = F.substr(digits, -position - 1, F.lit(1)).cast("int") * (
            position % 2 + 1
        )
        return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(index_range(F.length(digits)), F.lit(0), add_digit)
    return F.when(F.length(digits).between(12, 19), checksum % 10 == 0)


@dataclass(frozen=True)
class _PiiDetector:
    """A regex and a validator that returns true for PII, false for a negative example, else null."""

    pattern: str
    check: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs.
_DETECTORS = {
    "email": _PiiDetector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _PiiDetector(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"),
    ),
    "card": _PiiDetector(
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: evaluate_once(_extract_digits(value), _passes_luhn),
    ),
    "phone": _PiiDetector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.when(F.length(_extract_digits(value)).between(9, 15), True),
    ),
}
PII_KINDS = tuple(_DETECTORS)

# A candidate has at least five characters, including a digit, an underscore or an at sign.
_CANDIDATE_DETECTOR = _PiiDetector(
    r"(?<![\p{L}0-9_@./-])(?=[\p{L}./-]*+[0-9_@])(?=[\p{L}0-9_@./-]{5})"
    r"[\p{L}0-9_@]++(?:[./-][\p{L}0-9_@]++)*+",
    lambda value: F.lit(None).cast("boolean"),
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings that control trust propagation.

    A pattern's confidence is the total trust of its distinct instances, divided by that total plus
    a penalty: `smoothing`, 1 per negative example, and `unknown_weight` per untrusted instance. A
    pattern with at least `min_confidence` propagates `decay` times its confidence to its instances.

    Iteration stops when a pass finds no new instance and raises no trust score by more than
    `tolerance`. Convergence is guaranteed because trust is non-decreasing and bounded. If
    `max_passes` is set and is reached first, a `RuntimeWarning` is issued.
    """

    max_passes: int | None = None
    min_confidence: float = 0.7
    smoothing: float = 2.0
    unknown_weight: float = 0.25
    decay: float = 0.95
    tolerance: float = 1e-6


def _leading_tokens(text: Column, count: int) -> Column:
    return F.regexp_extract(text, r"\A" + r"\s*+\S*+" * count, 0)


def _find_matches(text: Column, detector: _PiiDetector, rank: int) -> Column:
    """Return the leftmost non-overlapping matches with their offsets and surrounding tokens."""

    def build_mentions(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                detector.check(values[i]).alias("valid"),
                values[i].alias("value"),
                F.reverse(_leading_tokens(F.reverse(gaps[i]), 2)).alias("before"),
                _leading_tokens(gaps[i + 1], 1).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, detector.pattern))
        return F.struct(values.alias("values"), gaps.alias("gaps"))

    return evaluate_once(
        evaluate_once(
            F.regexp_extract_all(text, F.lit(detector.pattern), 0), with_gaps
        ),
        build_mentions,
    )


def _drop_overlapping_candidates(ordered: Column) -> Column:
    """Drop the candidates that overlap a seed or a negative example."""

    def get_labelled_offsets(field: str) -> Column:
        return F.transform(ordered, lambda m: F.when(m["valid"].isNotNull(), m[field]))

    def filter_overlaps(bounds: Column) -> Column:
        def overlaps(mention: Column, i: Column) -> Column:
            has_overlap = (bounds["reach"][i] > mention["start"]) | (
                bounds["next"][i] < mention["end"]
            )
            return has_overlap.eqNullSafe(True)

        return F.filter(ordered, lambda m, i: m["valid"].isNotNull() | ~overlaps(m, i))

    running_max_end = prefix_scan(get_labelled_offsets("end"), F.greatest)
    next_start = F.reverse(
        prefix_scan(F.reverse(get_labelled_offsets("start")), F.least)
    )
    return evaluate_once(
        F.struct(running_max_end.alias("reach"), next_start.alias("next")),
        filter_overlaps,
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Return a mention's context patterns: the two preceding tokens, and one token on each side."""

    def extract_context(context: Column, regex: str) -> Column:
        return F.nullif(F.regexp_extract(F.lower(context), regex, 0), F.lit(""))

    placeholder = F.lit("_")
    left_pattern = F.concat(
        extract_context(before, r"(?<!\S)\S++\s++\S++\s*+\z"), placeholder
    )
    surrounding_pattern = F.concat(
        extract_context(before, r"(?<!\S)\S++\s*+\z"),
        placeholder,
        extract_context(after, r"\A\s*+\S+"),
    )
    return F.array_compact(
        F.array(
            *(
                F.regexp_replace(p, r"\s+", " ")
                for p in (left_pattern, surrounding_pattern)
            )
        )
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed (`valid` is true), negative example (false) and candidate (null)."""
    text = F.col("text")
    rule_matches = [
        _find_matches(text, detector, rank)
        for rank, detector in enumerate(_DETECTORS.values())
    ]
    labelled_mentions = F.filter(
        F.concat(*rule_matches), lambda mention: mention["valid"].isNotNull()
    )
    sorted_mentions = F.sort_array(
        F.concat(
            labelled_mentions, _find_matches(text, _CANDIDATE_DETECTOR, len(PII_KINDS))
        )
    )
    candidate_docs = select_versioned_texts(docs).where(text.rlike("[0-9_@]"))
    return candidate_docs.select(
        *DOCUMENT_KEY,
        F.inline(evaluate_once(sorted_mentions, _drop_overlapping_candidates)),
    ).select(
        *DOCUMENT_KEY,
        "start",
        "rank",
        "end",
        "valid",
        F.xxhash64("value").alias("instance"),
        _context_patterns(F.col("before"), F.col("after")).alias("patterns"),
    )


def _propagate_trust(
    edges: DataFrame, trusted: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Score patterns by their instances, and return trust for the candidates of confident ones."""
    trust = F.coalesce(F.col("valid").cast("double"), "trust", F.lit(0.0))
    penalty = (1 - trust) * F.when(
        F.col("valid").isNull(), settings.unknown_weight
    ).otherwise(1.0)
    confidence = F.sum(trust) / (F.sum(trust + penalty) + settings.smoothing)
    scored_edges = edges.join(trusted, "instance", "left")
    patterns = aggregate_for_skew_join(
        scored_edges, ["pattern"], F.round(confidence, 9).alias("confidence")
    )
    confident_patterns = patterns.where(F.col("confidence") >= settings.min_confidence)
    matched_candidates = edges.where(F.col("valid").isNull()).join(
        confident_patterns, "pattern"
    )
    return matched_candidates.select(
        "instance", (F.col("confidence") * settings.decay).alias("trust")
    )


def _bootstrap_identifiers(
    mentions: DataFrame,
    seeds: DataFrame | None,
    settings: BootstrapSettings,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the `trust` score of every candidate `instance` that is in `seeds` or is discovered."""
    edges = mentions.select(F.explode("patterns").alias("pattern"), "instance", "valid")
    edges = checkpoint(edges.distinct())
    seed_instances = edges.select("instance").limit(0)
    if seeds is not None:
        seed_instances = seeds.select(F.xxhash64("value"))
    trusted = seed_instances.toDF("instance").distinct().withColumn("trust", F.lit(1.0))
    has_changed = F.col("before").isNull() | (
        F.col("trust") - F.col("before") > settings.tolerance
    )
    for _ in itertools.islice(itertools.count(), settings.max_passes):
        trust_scores = trusted.withColumn("before", F.col("trust")).unionByName(
            _propagate_trust(edges, trusted, settings), allowMissingColumns=True
        )
        max_scores = (F.max(name).alias(name) for name in ("trust", "before"))
        updated = checkpoint(trust_scores.groupBy("instance").agg(*max_scores))
        trusted = updated.drop("before")
        if updated.where(has_changed).isEmpty():
            return trusted
    message = f"trust has not settled in {settings.max_passes} passes; identifiers may be missing"
    warnings.warn(message, RuntimeWarning, stacklevel=3)
    return trusted


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add a `pii_spans` column with kind, start, exclusive end (in code points) and confidence.

    Spans of the `PII_KINDS` have confidence 1 and may overlap each other. `DISCOVERED_KIND` spans
    never overlap another span. Spans are ordered by start and then kind. `seeds` may provide
    additional known identifiers in a `value` column. A null or PII-free text has no spans.
    Duplicate rows each get their spans but add no weight to a pattern. Empty input returns no rows,
    and an existing `pii_spans` column is overwritten.
    """
    kinds = F.array(*map(F.lit, (*PII_KINDS, DISCOVERED_KIND)))

    def format_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "confidence"))
        return F.struct(kinds[span["rank"]].alias("kind"), *fields)

    with steps(docs.sparkSession, "personal-data") as checkpoint:
        mentions = checkpoint(_extract_mentions(docs))
        trusted = _bootstrap_identifiers(mentions, seeds, settings, checkpoint).toDF(
            "instance", "confidence"
        )
        validated = mentions.where("valid").withColumn("confidence", F.lit(1.0))
        discovered = mentions.where(F.col("valid").isNull()).join(trusted, "instance")
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", "rank", "end", "confidence"))
        )
        spans_by_doc = validated.unionByName(discovered).groupBy(*DOCUMENT_KEY)
        findings = materialize(
            spans_by_doc.agg(F.transform(sorted_spans, format_span).alias("spans"))
        )
    return join_findings(
        docs,
        findings,
        lambda doc_findings: {"pii_spans": or_empty(doc_findings["spans"])},
    )
