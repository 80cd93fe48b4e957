"""Document fingerprinting using I-Match with randomised lexicons.

Very common terms are uninformative and very rare ones are mostly noise, so the lexicon contains
only terms within a range of inverse document frequency (IDF). A document's distinct lexicon terms
are sorted and hashed. Changing one term would change that hash, so the lexicon is partitioned into
random subsets that are hashed separately. Subset sizes decrease geometrically, so for any document
length some are small enough to be robust to edits and large enough to distinguish documents.

Lexicon coverage can be low: terms in a large cluster of near-duplicates are too common, and terms
in a rare language are too rare. Such texts also get subset hashes computed over all their terms.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.llm.corpus import MAX_BROADCAST_ROWS, broadcast_if_small, steps
from townscope.llm.expressions import evaluate_once, index_range
from townscope.sources.folders import materialize

# The last subset contains a fraction of about exp(-_SCALE_RANGE) of the lexicon.
_SCALE_RANGE = 8


def _distinct_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def select_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 9.0
) -> DataFrame:
    """Return the `term` and `idf` of each term with an IDF between `min_idf` and `max_idf`.

    Terms are lowercased runs of letters and digits. IDF is ln(term sets / term sets containing the
    term). Term sets are deduplicated first, so duplicate documents do not push their terms out of
    range. The empty set and null both count as term sets. The lexicon size is at most
    exp(`max_idf`) times the average term set size.
    """
    with steps(docs.sparkSession, "lexicon") as checkpoint:
        term_sets = checkpoint(
            docs.select(
                F.array_join(F.sort_array(_distinct_terms()), " ").alias("set")
            ).distinct()
        )
        terms = term_sets.where("set != ''").select(
            F.explode(F.split("set", " ")).alias("term")
        )
        idf = F.log(F.lit(term_sets.count()) / F.col("count"))
        term_idfs = terms.groupBy("term").count().select("term", idf.alias("idf"))
        return materialize(term_idfs.where(F.col("idf").between(min_idf, max_idf)))


def _subset_hashes(term_hashes: Column, subsets: int) -> Column:
    """Hash each subset of the sorted term hashes. A subset is a hash range, so it is a slice."""

    def assign_subset(term_hash: Column) -> Column:
        depth = -F.log(term_hash / 2.0**64 + 0.5)
        return F.least(F.floor(depth * subsets / _SCALE_RANGE), F.lit(subsets - 1))

    def find_boundaries(subset_ids: Column) -> Column:
        positions = index_range(F.size(subset_ids) + 1)
        return F.filter(
            positions,
            lambda i: ~F.get(subset_ids, i).eqNullSafe(F.get(subset_ids, i - 1)),
        )

    def hash_slices(offsets: Column) -> Column:
        return F.transform(
            index_range(F.size(offsets) - 1),
            lambda i: F.xxhash64(
                F.slice(term_hashes, offsets[i] + 1, offsets[i + 1] - offsets[i])
            ),
        )

    return evaluate_once(
        evaluate_once(F.transform(term_hashes, assign_subset), find_boundaries),
        hash_slices,
    )


def fingerprint_texts(
    df: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    subsets: int = 64,
    seed: int = 0,
    broadcast_terms: int = MAX_BROADCAST_ROWS,
    min_coverage: float = 1 / 3,
) -> DataFrame:
    """Return the `keys` and `fingerprint` for each distinct combination of keys and full `text`.

    A fingerprint is a comma-separated list of hexadecimal hashes, one for each subset in which the
    text has a lexicon term. If the fraction of its terms in the lexicon is below `min_coverage`,
    hashes over all its terms are appended. The lexicon hashes are retained, so texts on either side
    of the threshold remain comparable. A text with no terms falls back to the hash of its bytes.
    Null keys are treated as regular values. With one subset and sufficient coverage, this is
    standard I-Match. A lexicon with more than `broadcast_terms` terms uses a shuffle join instead
    of a broadcast, with the same result.
    """

    def hash_term(col_name: str) -> Column:
        return F.xxhash64(F.lit(seed), col_name)

    def hash_subsets(term_hashes: Column) -> Column:
        return evaluate_once(
            F.sort_array(term_hashes),
            lambda sorted_hashes: _subset_hashes(sorted_hashes, subsets),
        )

    hashed_lexicon = broadcast_if_small(
        lexicon.select(hash_term("term").alias("_code")), broadcast_terms
    )
    text_hash = F.xxhash64(F.coalesce("text", F.lit(""))).alias("_whole")
    terms = df.select(*keys, text_hash, "text").select(
        *keys, "_whole", F.explode_outer(_distinct_terms()).alias("_term")
    )
    joined = terms.join(
        hashed_lexicon, hash_term("_term") == F.col("_code"), "left"
    ).withColumn(
        "_other",
        F.when(
            F.col("_code").isNull() & F.col("_term").isNotNull(), hash_term("_term")
        ),
    )
    term_sets = joined.groupBy(*keys, "_whole").agg(
        F.collect_set("_code").alias("_codes"), F.collect_set("_other").alias("_others")
    )
    lexicon_terms = F.col("_codes")
    all_terms = F.concat("_codes", "_others")
    is_covered = (F.size(lexicon_terms) > 0) & (
        F.size(lexicon_terms) >= min_coverage * F.size(all_terms)
    )
    hashes = (
        F.when(is_covered, hash_subsets(lexicon_terms))
        .when(
            F.size(all_terms) > 0,
            F.array_union(hash_subsets(lexicon_terms), hash_subsets(all_terms)),
        )
        .otherwise(F.array("_whole"))
    )
    hex_hashes = F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
    return term_sets.select(*keys, F.array_join(hex_hashes, ",").alias("fingerprint"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction, from 0 to 1, of the longer fingerprint's hashes found in the other."""
    left_hashes, right_hashes = (
        F.array_distinct(F.split(col, ",")) for col in (left, right)
    )
    return F.size(F.array_intersect(left_hashes, right_hashes)) / F.greatest(
        F.size(left_hashes), F.size(right_hashes)
    )
