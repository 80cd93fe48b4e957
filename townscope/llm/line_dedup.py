"""Deduplicate lines within a small edit distance, using a deletion-neighbourhood join.

A line's variants are the strings obtained by deleting one character, or none, at some position. Two
lines are at most one edit apart if and only if they have the same variant at the same position. All
lines with the same variant hash are therefore near-duplicates, so each is verified only against the
earliest one, with no all-pairs comparison.

One key per character would be many times the size of the corpus, so variant keys are built
hierarchically: first from the text outside one half of the line, then outside a block, then outside
the position. A partial key that no other line shares cannot produce a match and is pruned.

For k > 1 edits, a line is split into k + 1 blocks, and each block is a blocking key. Any line
within k edits contains one of those blocks at a slightly shifted offset. Lines that share a key are
not necessarily near-duplicates, so they are compared pairwise, in tiles of bounded size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.llm.corpus import (
    DOCUMENT_KEY,
    filter_by_doc_ids,
    join_findings,
    steps,
    select_versioned_texts,
)
from townscope.llm.expressions import evaluate_once, index_range, or_empty
from townscope.operators.relational import aggregate_for_skew_join
from townscope.sources.folders import Materializer, materialize

_TILE_LINES = 1000


def _split_lines() -> Column:
    return F.split("text", "\n")


def _narrow_region(region: Column, part: Column, parts: Column) -> Column:
    """Restrict a region's edit position to range number `part` out of `parts`.

    A region is a substring (`core`) starting at `offset`, plus a hash (`key`) of the rest of the
    line.
    """
    core, deletes = region["core"], region["deletes"]
    length = (F.length(core) - deletes).cast("long")
    low = F.floor(part * (length + 1) / parts).cast("int")
    high = F.floor((part + 1) * (length + 1) / parts).cast("int") - 1
    prefix = F.left(core, low)
    suffix = F.substr(core, high + deletes + 1)
    return F.struct(
        F.xxhash64(region["key"], length, part, prefix, suffix).alias("key"),
        F.substr(core, low + 1, high - low + deletes).alias("core"),
        (region["offset"] + low).alias("offset"),
        deletes.alias("deletes"),
    )


def _half_region(deletes: Column, half: Column) -> Column:
    initial_fields = F.lit(0).alias("key"), F.lit(0).alias("offset")
    full_region = F.struct(
        *initial_fields, F.col("line").alias("core"), deletes.alias("deletes")
    )
    return _narrow_region(full_region, half, F.lit(2))


def _subdivide_regions(regions: DataFrame, parts: Column) -> DataFrame:
    with_parts = regions.withColumn("parts", parts.cast("int"))
    with_parts = with_parts.withColumn("part", F.explode(index_range(F.col("parts"))))
    region = _narrow_region(
        F.struct("key", "core", "offset", "deletes"), F.col("part"), F.col("parts")
    )
    return with_parts.select("place", region.alias("region")).select(
        "place", "region.*"
    )


def _is_within_one_edit(line: Column, other_line: Column, offset: Column) -> Column:
    """Check for an edit distance of at most 1. `levenshtein` on whole lines would be quadratic."""
    suffix_length = F.greatest(F.length(line), F.length(other_line)) - offset - 1
    edit_windows = (
        F.substr(text, offset + 1, F.length(text) - offset - suffix_length)
        for text in (line, other_line)
    )
    return (
        (F.abs(F.length(line) - F.length(other_line)) <= 1)
        & (F.left(line, offset) == F.left(other_line, offset))
        & (F.right(line, suffix_length) == F.right(other_line, suffix_length))
        & (F.levenshtein(*edit_windows) <= 1)
    )


def _filter_candidate_regions(regions: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep regions whose key is shared by several rows, at least one of which has a deletion."""
    is_candidate = ((F.count("*") > 1) & (F.max("deletes") == 1)).alias("useful")
    candidate_keys = (
        aggregate_for_skew_join(regions, ["key"], is_candidate, *aggregates)
        .where("useful")
        .drop("useful")
    )
    return regions.join(candidate_keys, "key")


def _with_line_text(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the `line` text at each row's location (`place`), splitting each document only once."""
    places_by_doc = places.groupBy(
        *(F.col("place")[name].alias(name) for name in DOCUMENT_KEY)
    ).agg(F.collect_list(F.struct(*places.columns)).alias("wanted"))

    def look_up_lines(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda row: row.withField("line", lines[row["place"]["line_no"]])
        )

    matched_docs = filter_by_doc_ids(texts, places.select("place.doc_id")).join(
        places_by_doc, list(DOCUMENT_KEY)
    )
    return matched_docs.select(
        F.inline(evaluate_once(_split_lines(), look_up_lines))
    ).distinct()


def _find_single_edit_duplicates(
    distinct_lines: DataFrame, texts: DataFrame, keep: Materializer
) -> DataFrame:
    """Return the locations of the distinct lines that are one edit away from an earlier line."""
    halves = _filter_candidate_regions(
        distinct_lines.select("place", F.inline("halves"))
    ).drop("key")
    candidates = keep(_with_line_text(keep(halves), texts))

    region = _half_region(F.col("deletes"), F.col("half"))
    regions = candidates.select("place", region.alias("region")).select(
        "place", "region.*"
    )
    n_positions = F.length("core") - F.col("deletes") + 1
    blocks = keep(
        _filter_candidate_regions(
            _subdivide_regions(regions, F.ceil(F.sqrt(n_positions)))
        )
    )
    variants = _subdivide_regions(blocks, n_positions).drop("core")

    pairs = _filter_candidate_regions(variants, F.min("place").alias("earliest"))
    grouped_pairs = pairs.where("place != earliest").groupBy("place", "earliest")
    lines = candidates.select("place", "line").distinct()
    line_pairs = (
        grouped_pairs.agg(F.min("offset").alias("offset"))
        .join(lines.toDF("earliest", "earlier_line"), "earliest")
        .join(lines, "place")
    )
    is_duplicate = _is_within_one_edit(
        F.col("line"), F.col("earlier_line"), F.col("offset")
    )
    return line_pairs.where(is_duplicate).select("place")


def _build_blocking_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return a `key` for each of a line's `own` blocks and each possible near-duplicate's block."""
    size, block, growth, shift = map(F.col, ("size", "block", "growth", "shift"))
    deltas = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))
    other_length = size - growth
    low, high = (
        F.floor(other_length * n / (max_edits + 1)) + shift for n in (block, block + 1)
    )
    # Edits before a block shift it, and edits after it explain the remaining length difference.
    within_edit_budget = F.abs(shift) + F.abs(growth - shift) <= max_edits
    return (
        lines.withColumn("size", F.length("line").cast("long"))
        .withColumn("growth", deltas)
        .withColumn("shift", deltas)
        .withColumn("block", F.explode(index_range(F.lit(max_edits + 1))))
        .where(within_edit_budget & (other_length > 0) & (low >= 0) & (high <= size))
        .select(
            "place",
            F.xxhash64(
                other_length, block, F.substr("line", low + 1, high - low)
            ).alias("key"),
            ((growth == 0) & (shift == 0)).alias("own"),
        )
    )


def _find_multi_edit_duplicates(
    distinct_lines: DataFrame, texts: DataFrame, max_edits: int, keep: Materializer
) -> DataFrame:
    """Return the locations of the distinct lines that are within `max_edits` of an earlier line."""
    lines = keep(_with_line_text(distinct_lines.select("place"), texts))
    keys = _build_blocking_keys(lines, max_edits)
    tile_grids = aggregate_for_skew_join(
        keys,
        ["key"],
        (F.min(F.when(F.col("own"), F.col("place"))) < F.max("place")).alias("useful"),
        F.ceil(F.count_if("own") / _TILE_LINES).alias("rows"),
        F.ceil(F.count("*") / _TILE_LINES).alias("columns"),
    )
    candidates = keep(keys.join(tile_grids.where("useful"), "key")).join(lines, "place")

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        hashed_index = F.pmod(F.xxhash64("place"), F.col(f"{hashed_axis}s")).alias(
            hashed_axis
        )
        replicated_index = F.explode(index_range(F.col(f"{replicated_axis}s"))).alias(
            replicated_axis
        )
        return df.select("key", hashed_index, replicated_index, "place", "line")

    earlier = assign_tiles(candidates.where("own"), "row", "column").alias("earlier")
    later = assign_tiles(candidates, "column", "row").alias("later")
    same_tile = [
        F.col(f"earlier.{name}") == F.col(f"later.{name}")
        for name in ("key", "row", "column")
    ]
    is_earlier = F.col("earlier.place") < F.col("later.place")
    within_max_edits = F.levenshtein("earlier.line", "later.line", max_edits) >= 0
    return later.join(
        earlier, [*same_tile, is_earlier, within_max_edits], "semi"
    ).select("place")


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Return the sorted duplicate line numbers (`removed`) for each document that has any."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = select_versioned_texts(docs).where(F.col("doc_id").isNotNull())
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(_split_lines()).alias("line_no", "line")
    )
    lines = lines.where(F.col("line").rlike(r"\S") & (F.length("line") >= min_chars))
    half_keys = [
        F.struct(
            _half_region(deletes, half)["key"].alias("key"),
            deletes.alias("deletes"),
            half.alias("half"),
        )
        for deletes in map(F.lit, range(2 if max_edits == 1 else 1))
        for half in map(F.lit, range(2))
    ]
    place = F.struct(*DOCUMENT_KEY, "line_no").alias("place")
    digest = F.unhex(F.md5("line")).alias("digest")

    with steps(docs.sparkSession, "lines") as keep:
        hashed_lines = keep(
            lines.select(place, digest, F.array(*half_keys).alias("halves"))
        )
        distinct_lines = keep(
            hashed_lines.groupBy("digest").agg(
                F.min("place").alias("place"),
                F.first("halves").alias("halves"),
                F.count("*").alias("copies"),
            )
        )
        first_occurrences = distinct_lines.where("copies > 1").select(
            "digest", F.col("place").alias("earliest")
        )
        duplicates = (
            hashed_lines.join(first_occurrences, "digest")
            .where("place != earliest")
            .select("place")
        )
        if max_edits == 1:
            duplicates = duplicates.union(
                _find_single_edit_duplicates(distinct_lines, texts, keep)
            )
        elif max_edits > 1:
            duplicates = duplicates.union(
                _find_multi_edit_duplicates(distinct_lines, texts, max_edits, keep)
            )
        line_numbers = F.sort_array(F.collect_set("line_no")).alias("removed")
        return materialize(
            duplicates.select("place.*").groupBy(*DOCUMENT_KEY).agg(line_numbers)
        )


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 1) -> DataFrame:
    """Drop from `text` each line within `max_edits` of an earlier one; add `n_lines_removed`.

    Lines are split on line feeds, and edits are counted in code points. A line is earlier if it is
    in a document with a smaller id or further up in the same document, even if it is itself
    removed. Blank lines, lines shorter than `min_chars` and rows with a null id are kept and never
    match. Null text stays null. Different texts with the same id are ordered by their hash, and
    duplicate rows get the same result. Empty input returns no rows, and an existing
    `n_lines_removed` column is overwritten.
    """

    def build_output_columns(findings: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            line_numbers = F.array_except(
                index_range(F.size(lines)), findings["removed"]
            )
            return F.array_join(
                F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
            )

        return {
            "text": F.when(findings.isNull(), F.col("text")).otherwise(
                evaluate_once(_split_lines(), join_remaining_lines)
            ),
            "n_lines_removed": F.size(or_empty(findings["removed"])).cast("long"),
        }

    return join_findings(
        docs, find_duplicate_lines(docs, max_edits, min_chars), build_output_columns
    )
