"""Toxicity classification with multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. A logistic model scores each
sentence from its words and their stems, and a leaky noisy-OR combines the scores: the document
score is 1 - (1 - leak) * prod(1 - sentence score). Labels exist only at the document level, so
training infers which sentences are toxic, and the fitted model can report them.

Length alone does not raise the score. A sentence with no model features scores 0, and toxicity that
no sentence explains is attributed to the leak term, which applies once per document. Noisy-OR
assumes independent sentences, so sentences with identical feature sets are deduplicated.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.llm.adam import Adam, sigmoid
from townscope.llm.batches import (
    add_columns,
    expand_lengths,
    make_list_array,
    lengths_to_offsets,
    split_batches,
    run_offsets,
    make_struct_array,
    token_bounds,
)
from townscope.llm.corpus import bounded_sample, steps
from townscope.llm.hashing import PrefixHashes, mix64

TOXICITY_THRESHOLD = 0.7

_STEM_LENGTHS = (4, 5, 6, 7)
_SENTENCE_ENDS = [ord(mark) for mark in ".!?\n。！？"]
# Maps each letter and digit in the Basic Multilingual Plane to lowercase, and everything else to 0.
_CASE_FOLD_TABLE = np.array(
    [ord(c.lower()[0]) * c.isalnum() for c in map(chr, range(2**16))], np.uint16
)
# Critical value of the G-test statistic at p = 0.001.
_MIN_EVIDENCE = 10.8
_FILTER_SLOTS = 2**18
# Intercept: a sentence's log-odds before any feature weights are added.
_BIAS = -8.0
_FIT_STEPS = 400
_LEARNING_RATE = 1.0
_MIN_STEP_SCALE = 0.1


class _Sentences:
    """A batch of texts split into sentences of at least one word. Positions are in code points."""

    def __init__(self, texts: pa.Array):
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        text_offsets = lengths_to_offsets([len(string) for string in strings])
        case_folded = _CASE_FOLD_TABLE.take(code_points, mode="clip")
        self._hashes = PrefixHashes(case_folded)
        self._word_starts, self._word_ends = token_bounds(case_folded > 0, text_offsets)

        boundaries = np.concatenate(
            [np.flatnonzero(np.isin(code_points, _SENTENCE_ENDS)), text_offsets]
        )
        self._word_offsets = np.unique(np.searchsorted(self._word_starts, boundaries))
        starts = self._word_starts[self._word_offsets[:-1]]
        self.offsets = np.searchsorted(starts, text_offsets)
        self.texts, _ = expand_lengths(np.diff(self.offsets))
        self.starts = starts - text_offsets[self.texts]
        self.ends = (
            self._word_ends[self._word_offsets[1:] - 1] - text_offsets[self.texts]
        )

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and hash of every word and stem."""
        starts, ends = self._word_starts, self._word_ends
        word_sentence_ids, _ = expand_lengths(np.diff(self._word_offsets))
        sentence_ids = [word_sentence_ids]
        hashes = [self._hashes.of_tokens(starts, ends)]
        for length in _STEM_LENGTHS:
            long_words = np.flatnonzero(ends - starts > length)
            sentence_ids.append(word_sentence_ids[long_words])
            hashes.append(
                mix64(self._hashes.of(starts[long_words], starts[long_words] + length))
            )
        return np.concatenate(sentence_ids), np.concatenate(hashes).view(np.int64)

    def cues(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (sentence, feature) index pairs. `vocabulary` must be sorted."""
        sentence_ids, hashes = self.features()
        prefilter = np.zeros(_FILTER_SLOTS, bool)
        prefilter[vocabulary & (_FILTER_SLOTS - 1)] = True
        candidates = np.flatnonzero(prefilter[hashes & (_FILTER_SLOTS - 1)])
        feature_ids = np.searchsorted(vocabulary, hashes[candidates])
        in_vocab = vocabulary.take(feature_ids, mode="clip") == hashes[candidates]
        stride = max(len(vocabulary), 1)
        return np.divmod(
            np.unique(
                sentence_ids[candidates[in_vocab]] * stride + feature_ids[in_vocab]
            ),
            stride,
        )

    def echoes(self, sentence_ids: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        """Flag sentences whose feature set duplicates an earlier sentence's in the same text."""
        run_starts = run_offsets(sentence_ids)[:-1]
        matched_ids = sentence_ids[run_starts]
        signatures = np.add.reduceat(
            mix64((feature_ids + 1).view(np.uint64)), run_starts
        ).view(np.int64)
        is_duplicate = np.zeros(len(self.texts), bool)
        is_duplicate[matched_ids] = True
        is_duplicate[
            matched_ids[
                np.unique(signatures + self.texts[matched_ids], return_index=True)[1]
            ]
        ] = False
        return is_duplicate


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, their log-odds weights, and the leak (the score when no feature matches)."""

    features: np.ndarray
    weights: np.ndarray
    leak: float


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Return each sentence's hazard, -ln(1 - score), from its summed weights. No features give 0."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk counts of the documents and toxic documents that contain each feature."""
    for chunk in split_batches(batches, "text"):
        sentences = _Sentences(chunk["text"])
        sentence_ids, hashes = sentences.features()
        features, feature_ids = np.unique(hashes, return_inverse=True)
        pairs = np.sort(feature_ids * len(chunk) + sentences.texts[sentence_ids])
        feature_ids, text_ids = np.divmod(pairs[run_offsets(pairs)[:-1]], len(chunk))
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        counts = [
            np.bincount(ids, minlength=len(features))
            for ids in (feature_ids, feature_ids[is_toxic])
        ]
        yield pa.record_batch([features, *counts], ["feature", "docs", "toxic"])


def _screen_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features significantly associated with toxicity, and their toxic counts."""
    toxic_rate = F.lit(
        examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    )
    counts = examples.mapInArrow(_count_features, "feature long, docs long, toxic long")
    docs, toxic = F.col("docs"), F.col("toxic")
    totals = counts.groupBy("feature").agg(
        F.sum(docs).alias("docs"), F.sum(toxic).alias("toxic")
    )

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    g_statistic = g_test_term(toxic, docs * toxic_rate) + g_test_term(
        docs - toxic, docs * (1 - toxic_rate)
    )
    significant = totals.where(
        (toxic > docs * F.sqrt(toxic_rate)) & (g_statistic >= _MIN_EVIDENCE)
    )
    selected = significant.toArrow().sort_by("feature")
    return selected["feature"].to_numpy(), selected["toxic"].to_numpy()


def _collect_bags(examples: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect each example to the driver as the selected features found in its sentences."""

    def extract_features(texts: pa.Array) -> list:
        sentences = _Sentences(texts)
        sentence_ids, feature_ids = sentences.cues(features)
        is_first = ~sentences.echoes(sentence_ids, feature_ids)[sentence_ids]
        sentence_ids = sentence_ids[is_first]
        feature_ids = feature_ids[is_first]
        positions = sentence_ids - sentences.offsets[sentences.texts[sentence_ids]]
        offsets = np.searchsorted(sentence_ids, sentences.offsets)
        return [
            make_list_array(
                offsets, make_struct_array(sentence=positions, feature=feature_ids)
            )
        ]

    added_schema = "cues array<struct<sentence: long, feature: long>>"
    bags = add_columns(
        examples, "text", added_schema, extract_features, keep=["doc_id", "toxic"]
    )
    return bags.toArrow().sort_by("doc_id")


def _fit_noisy_or(
    bags: pa.Table, penalties: np.ndarray, toxic_weight: float
) -> tuple[np.ndarray, float]:
    """Maximize the L2-penalized likelihood of the bag labels. Return the weights and the leak.

    A bag's hazard is the sum of the leak hazard and its sentence hazards, and the bag is toxic with
    probability 1 - exp(-hazard). Weights are non-negative, so benign padding cannot mask toxicity.
    """
    is_toxic = bags["toxic"].to_numpy()
    bag_features = bags["cues"].combine_chunks()
    bag_ids, _ = expand_lengths(bag_features.value_lengths().to_numpy())
    positions, feature_ids = (
        field.to_numpy() for field in bag_features.flatten().flatten()
    )
    offsets = run_offsets(bag_ids, positions)
    sentence_ids, _ = expand_lengths(np.diff(offsets))
    sentence_bag_ids = bag_ids[offsets[:-1]]

    # Adam updates all parameters at a similar rate, so rescale to give lightly penalized weights
    # larger steps.
    step_scales = np.sqrt(penalties.min(initial=np.inf) / penalties).clip(
        _MIN_STEP_SCALE
    )
    raw_weights = np.zeros(len(penalties))
    leak_logit = np.array([-4.0])
    optimizer = Adam([raw_weights, leak_logit])
    for step in range(_FIT_STEPS):
        weights = step_scales * raw_weights
        weight_sums = np.bincount(sentence_ids, weights[feature_ids])
        hazards = np.logaddexp(0, leak_logit) + np.bincount(
            sentence_bag_ids, _compute_hazards(weight_sums), len(is_toxic)
        )
        grad_hazard = np.where(
            is_toxic, -toxic_weight / np.expm1(hazards.clip(1e-12, 50)), 1.0
        )
        grad_logit = grad_hazard[sentence_bag_ids] * sigmoid(_BIAS + weight_sums)
        grad_weight = np.bincount(feature_ids, grad_logit[sentence_ids], len(weights))
        grad_leak = grad_hazard.sum() * sigmoid(leak_logit)
        grad_raw_weight = step_scales * (grad_weight + penalties * weights)
        optimizer.step(
            [grad_raw_weight, grad_leak], _LEARNING_RATE * (1 - step / _FIT_STEPS)
        )
        np.maximum(raw_weights, 0, out=raw_weights)
    return step_scales * raw_weights, float(sigmoid(leak_logit)[0])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 1 << 30,
    l2_penalty: float = 0.005,
    toxic_weight: float = 3.0,
) -> ToxicityModel:
    """Fit a model on the documents that have a row in `labels` (doc_id, toxic 0 or 1).

    At most `max_examples` labelled ids are sampled by hash, and fewer if their full texts would
    exceed about `max_bytes`. Feature selection over words and stems runs in Spark, and only
    occurrences of the selected features are collected. `l2_penalty` is the regularization strength,
    scaled to be highest for features found in few toxic examples. `toxic_weight` is the class weight
    of toxic examples. Null labels are ignored, duplicate rows count once, and an id with conflicting
    labels is treated as toxic. With no toxic examples, as in an empty table, every score is 0.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    sampled_labels = bounded_sample(doc_labels.dropna(), max_examples)
    with steps(docs.sparkSession, "toxicity") as checkpoint:
        examples = checkpoint(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .distinct()
        )
        num_examples, total_bytes = examples.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        if (total_bytes or 0) > max_bytes:
            examples = checkpoint(
                bounded_sample(
                    examples, max(num_examples * max_bytes // total_bytes, 1)
                )
            )
        features, support = _screen_features(examples)
        bags = _collect_bags(examples, features)
    num_toxic = np.count_nonzero(bags["toxic"].to_numpy())
    if not num_toxic:
        return ToxicityModel(features, np.zeros(len(features)), 0.0)
    penalties = l2_penalty * (num_toxic / support) ** 2 / support
    return ToxicityModel(features, *_fit_noisy_or(bags, penalties, toxic_weight))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a document-level `score` from 0 to 1 and the `offending` sentences, without a shuffle.

    A sentence is offending if its own score is at least `sentence_threshold`. It is reported as its
    start, its exclusive end (both in code points) and that score. Null texts and texts without words
    score 0. Duplicate rows get identical results, empty input gives empty output, and existing
    columns with either name are overwritten.
    """

    def score_batch(texts: pa.Array) -> list:
        sentences = _Sentences(texts)
        sentence_ids, feature_ids = sentences.cues(model.features)
        hazards = _compute_hazards(
            np.bincount(sentence_ids, model.weights[feature_ids], len(sentences.texts))
        )
        deduped_hazards = np.where(
            sentences.echoes(sentence_ids, feature_ids), 0, hazards
        )
        benign_probs = np.exp(
            -np.bincount(sentences.texts, deduped_hazards, len(texts))
        )
        leaks = model.leak * (np.diff(sentences.offsets) > 0)
        sentence_scores = -np.expm1(-hazards)
        flagged = np.flatnonzero(sentence_scores >= sentence_threshold)
        spans = make_struct_array(
            start=sentences.starts[flagged],
            end=sentences.ends[flagged],
            score=sentence_scores[flagged],
        )
        return [
            1 - (1 - leaks) * benign_probs,
            make_list_array(np.searchsorted(flagged, sentences.offsets), spans),
        ]

    added_schema = (
        "score double, offending array<struct<start: long, end: long, score: double>>"
    )
    return add_columns(docs, "text", added_schema, score_batch, keep)
