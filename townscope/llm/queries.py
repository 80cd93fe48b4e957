"""Predefined corpus queries. Each takes a session and a data directory and processes a full table.

The directory contains the Parquet tables `documents`, `labels`, `benchmark`, `pages` and
`embeddings`. Where an operator's output is large, the query returns its size and SHA-256 checksum
instead, which is enough to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.llm import bpe, pii, toxicity
from townscope.llm.collocations import mine_collocations
from townscope.llm.decontamination import count_words, mark_contamination
from townscope.llm.expressions import total_span_length
from townscope.llm.fingerprints import fingerprint_texts, select_lexicon
from townscope.llm.html_extraction import extract_main_text, fit_labeller
from townscope.llm.jaccard_join import JaccardJoin
from townscope.llm.line_dedup import dedup_lines
from townscope.llm.spelling import group_variants, extract_words
from townscope.llm.suffix_dedup import remove_duplicate_spans
from townscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    learn_templates,
)
from townscope.llm.vector_search import build_index

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on labelled documents, holding out a third of the IDs for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate its offending sentences."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity_model(spark, data_dir), keep=["doc_id"]
    )
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "offending"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines_removed")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document using a lexicon selected from the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprint_texts(docs, select_lexicon(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using `URL_RULES`, falling back to its path template.

    Template training labels come from the rule verdicts and the `labels` table. If no rule matches
    a URL and the last number in its path is the ID of a labelled document, the URL is labelled bad
    when that document is low-quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    last_number = F.try_element_at(
        F.regexp_extract_all("path", F.lit("[0-9]+"), 0), F.lit(-1)
    )
    rule_verdicts = apply_rules(pages, URL_RULES).withColumn(
        "doc_id", last_number.try_cast("long")
    )
    is_rejected = F.expr("bool_or(quality = 0 OR toxic = 1) AS rejected")
    doc_labels = (
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_rejected)
    )
    is_bad = F.coalesce(F.col("verdict") == BLOCK, "rejected").alias("bad")
    templates = learn_templates(
        rule_verdicts.join(doc_labels, "doc_id", "left").select("url", is_bad)
    )
    classified = classify_urls(pages, templates, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_labeller(pages), keep=["page_id", "url"])
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the default BPE vocabulary, then decode it."""
    ranks = bpe.load_ranks()
    docs = read_table(spark, data_dir, "documents")
    decoded = bpe.decode_tokens(
        bpe.encode_texts(docs, ranks, packed=True, keep=["doc_id"]), ranks
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(width=4, threshold=0.85).components(
        read_table(spark, data_dir, "documents")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and report which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    with_word_counts = docs.withColumn("n_words", count_words(F.col("text")))
    return mark_contamination(with_word_counts, benchmark).select(
        "doc_id",
        "n_words",
        total_span_length(F.col("hit_spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 50-byte substrings that also occur in an earlier document."""
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_table(spark, data_dir, "documents").withColumn("n_bytes", num_bytes)
    return remove_duplicate_spans(docs).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the corpus to a much more frequent word at edit distance 1, if any."""
    return group_variants(extract_words(read_table(spark, data_dir, "documents")))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 collocations per language among phrases with at least 100 occurrences."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 10 nearest neighbours of each embedding whose ID is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.where(F.col("vec_id") % 100 == 0))
