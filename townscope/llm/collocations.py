"""Mine collocations: phrases that occur much more often than their parts would suggest.

`frequent_phrases` supplies exact counts. Every subphrase of a frequent phrase is also frequent, so
scoring needs only those counts and does not rescan the texts.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.llm.frequent_phrases import frequent_phrases
from townscope.operators.relational import aggregate_for_skew_join, top_per_key

_PHRASE_KEY = ["lang", "phrase"]
# Number of buckets merged into one in each round of the top-k tree reduction.
_FAN_IN = 32


def _drop_subsumed(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Drop candidates contained in a longer candidate with at least `min_percent` of their count.

    Counts never increase as a phrase grows, so only phrases one word longer need to be checked.
    """
    subphrase_exprs = (
        F.expr(f"substring_index(phrase, ' ', {k})") for k in ("size - 1", "1 - size")
    )
    subphrases = candidates.where("size > 2").withColumn(
        "phrase", F.explode(F.array(*subphrase_exprs))
    )
    superphrase_counts = aggregate_for_skew_join(
        subphrases, _PHRASE_KEY, F.max("a").alias("longer")
    )
    is_subsumed = 100 * F.col("longer") >= min_percent * F.col("a")
    return (
        candidates.join(superphrase_counts, _PHRASE_KEY, "left")
        .where(~is_subsumed.eqNullSafe(True))
        .drop("longer")
    )


def _min_split_scores(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring two-way split of each candidate, choosing the leftmost on ties."""
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, size - 1)) AS k"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - size) AS tail",
    )
    split_counts = (
        splits.join(counts.toDF("lang", "head", "l"), ["lang", "head"])
        .join(counts.toDF("lang", "tail", "r"), ["lang", "tail"])
        .join(counts.where("phrase = ''").selectExpr("lang", "count AS n"), "lang")
    )
    score_expr = (
        "(1000 * CAST(a AS decimal(19)) * n) div (CAST(l AS decimal(19)) * r) AS score"
    )
    min_split = F.min(F.struct(F.expr(score_expr), "k", "l", "r", "n")).alias("cut")
    return (
        split_counts.groupBy(*_PHRASE_KEY, "a")
        .agg(min_split)
        .select(*_PHRASE_KEY, "a", "cut.*")
    )


def rank_phrases(
    counts: DataFrame, top_k: int = 2_000, subsumption_percent: int = 100
) -> DataFrame:
    """Return the `top_k` collocations per language from the output of `frequent_phrases`.

    The columns are `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`. A phrase of two or
    more words that occurs `a` times in `n` words is split into parts that occur `l` and `r` times.
    Its score is the minimum of floor(1000 * a * n / (l * r)) over all splits, in exact arithmetic.
    A phrase is excluded if a longer phrase containing it has at least `subsumption_percent` of its
    count. Ranks start at 1 and are ordered by descending score, then descending `a`, then the
    phrase's bytes. Ranking uses a tree reduction, so group sizes stay bounded however large a
    language is.
    """
    phrases = counts.selectExpr(
        *_PHRASE_KEY, "count AS a", "size(split(phrase, ' ')) AS size"
    )
    ranked = _min_split_scores(
        _drop_subsumed(phrases.where("size > 1"), subsumption_percent), counts
    )
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    num_buckets = math.ceil(counts.count() / top_k)
    while (num_buckets := math.ceil(num_buckets / _FAN_IN)) > 1:
        ranked = top_per_key(
            ranked, ["lang", F.pmod(F.xxhash64("phrase"), num_buckets)], order_by, top_k
        )
    return top_per_key(ranked, ["lang"], order_by, top_k).selectExpr(
        "lang", "bigint(position) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    top_k: int = 2_000,
    subsumption_percent: int = 100,
) -> DataFrame:
    """Run `frequent_phrases` and then `rank_phrases` on documents with `lang` and `text` columns.

    Other columns are ignored. Null and empty texts have no words, long texts are not truncated,
    and duplicate rows are each counted. A language with no frequent phrases produces no rows, and
    empty input gives empty output.
    """
    return rank_phrases(
        frequent_phrases(docs, max_words, min_count), top_k, subsumption_percent
    )
