"""Queries that run each corpus operator on a full table with standard parameters.

The data directory contains these Parquet tables: ``documents`` (doc_id, text, source), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from clicksieve.llm import quality
from clicksieve.llm.columns import text_or_empty
from clicksieve.llm.decontamination import find_leaks
from clicksieve.llm.html_extraction import extract_main_text, train_extractor
from clicksieve.llm.line_dedup import drop_shared_lines
from clicksieve.llm.mixing import mix_sources
from clicksieve.llm.near_dedup import find_near_duplicates
from clicksieve.llm.personal_data import (
    DISCOVERED_KIND,
    SEED_RECOGNIZERS,
    find_personal_data,
)
from clicksieve.llm.sharding import assign_shards, stored_size
from clicksieve.llm.shingles import SimilarityConfig
from clicksieve.llm.token_counts import count_tokens
from clicksieve.llm.toxicity import score_severity, train_severity

SHARDS = 16
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or consist mostly of repeated phrases.
    """
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed = quality.assess_quality(
        read_table(spark, data_dir, "documents"), report=metric_names
    )
    metrics = {name: col(name) for name in metric_names}
    base_failed = quality.TOO_SHORT.rejects(metrics) | quality.REPEATED_PHRASES.rejects(
        metrics
    )
    return assessed.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    text = text_or_empty()
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size(text).alias("size"),
        crc32(text).alias("text_crc32"),
        sha2(text, 256).alias("text_sha256"),
    )
    sharded = assign_shards(digests, SHARDS, group=col("text_sha256"), size=col("size"))
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_report(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Report byte and token counts per document, flagging those over a 1,024-token context."""
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return token_counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of dropped boilerplate lines and a hash of its cleaned text."""
    cleaned = drop_shared_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus into a mixture of the same size with a flatter source distribution.

    The result has one row per sampled copy of a document.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text with a model trained on a sample of the same pages."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_extractor(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with match count and minimum word edit distance."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.min("edits").alias("fewest_edits")
    )
    return (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna({"n_items": 0})
        .select(
            "doc_id",
            (col("n_items") > 0).alias("contaminated"),
            "n_items",
            "fewest_edits",
        )
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted label and expected severity, 0 (harmless) to 2 (severe).

    The labels are binary, so toxic examples are split into two severity levels for training.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return score_severity(docs, train_severity(docs, labels, "toxic", split_flags=True))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(words=3, percent=85))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as comma-separated ``kind:start:end`` entries.

    The counts and ``base_sha256`` cover only the spans matched by the seed recognizers.
    """

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    seed_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, SEED_RECOGNIZERS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
