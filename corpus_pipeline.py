"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the output of the previous stage and the data directory. All
stages except the last preserve the input columns. Rows are never dropped for having null or empty
text, and rows with the same id and text are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.functions.columns import quote_identifier
from townscope.llm import bpe, toxicity
from townscope.llm.corpus import DOCUMENT_KEY, join_findings, broadcast_if_small
from townscope.llm.decontamination import find_contamination
from townscope.llm.jaccard_join import JaccardJoin
from townscope.llm.line_dedup import dedup_lines
from townscope.llm.queries import read_table, toxicity_model
from townscope.sources.folders import materialize, scratch_space


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest the non-text columns in a `row` struct so operator outputs cannot overwrite them."""
    passthrough_cols = map(quote_identifier, docs.drop("text").columns)
    return docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("row"))


def _unwrap_rows(wrapped_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return wrapped_df.select("row.*", "text").select(
        *map(quote_identifier, original_df.columns)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    scored_df = toxicity.score_toxicity(_wrap_rows(docs), toxicity_model(spark, sf_dir))
    return _unwrap_rows(
        scored_df.where(F.col("score") < toxicity.TOXICITY_THRESHOLD), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, and documents left blank as a result."""
    deduped_df = dedup_lines(_wrap_rows(docs))
    is_modified = F.col("n_lines_removed") > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        deduped_df = deduped_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unwrap_rows(
        deduped_df.where(~is_modified | F.col("text").rlike(r"\S")), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component of near-duplicates (5-word shingles, Jaccard >= 0.8)."""
    duplicates_df = (
        JaccardJoin(width=5, threshold=0.8)
        .components(docs)
        .where("doc_id != component_id")
    )
    deduped_df = docs.join(
        broadcast_if_small(duplicates_df.select("doc_id")), "doc_id", "anti"
    )
    return deduped_df.select(*map(quote_identifier, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter item."""
    contaminated_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    ).select(*DOCUMENT_KEY)
    flagged_df = join_findings(
        _wrap_rows(docs),
        broadcast_if_small(contaminated_df),
        lambda finding: {"clean": finding.isNull()},
    )
    return _unwrap_rows(flagged_df.where("clean"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed `token_ids`, `n_tokens` and `round_trip` (whether the ids decode back to the text)."""
    return bpe.encode_texts(docs, bpe.load_ranks(), packed=True, verify=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_space(spark, "pipeline") as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
