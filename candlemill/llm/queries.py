"""Queries that run each corpus operator with production settings on a folder of input tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from candlemill.llm.decontamination import find_contamination
from candlemill.llm.frames import total_span_length
from candlemill.llm.jaccard_join import similarity_components
from candlemill.llm.mixing import (
    resample_corpus,
    repetition_rates,
    source_sizes,
    temperature_weights,
)
from candlemill.llm.quality_classifier import fit_quality
from candlemill.llm.quality_rules import apply_rules
from candlemill.llm.substring_dedup import with_repeated_spans
from candlemill.llm.tables import read
from candlemill.llm.toxicity import ToxicityModel, fit_toxicity
from candlemill.llm.url_filters import filter_urls, pattern_rules, site_rules

# Classification threshold: scores at or above this value predict label 1.
DECISION_SCORE = 0.3

# Site rules as (verdict, host, path).
SITES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# URL patterns for gambling, drug sales, adult content, link farms, tracking and executables.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^free^bets^",
    "^cheap^pills^",
    "^viagra^",
    "^adult^x^",
    "^porn^",
    "^xxx^",
    "^spam^farm^",
    "^ads^track*",
    "/adserver/",
    "/download/*.exe^",
)


def mix_by_temperature(docs: DataFrame) -> DataFrame:
    """Resample to a shuffled corpus of the same size, weighting each source by sqrt(size)."""
    sizes = source_sizes(docs)
    return resample_corpus(
        docs, repetition_rates(sizes, temperature_weights(sizes, temperature=2.0))
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample and shuffle the documents so that no source dominates."""
    return mix_by_temperature(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its longest matching site rule, falling back to URL patterns."""
    sites_df = _create_literal_df(spark, SITES, "verdict", "host", "path")
    patterns_df = _create_literal_df(
        spark,
        [("block", pattern) for pattern in BLOCKED_PATTERNS],
        "verdict",
        "pattern",
    )
    rules_df = site_rules(sites_df).unionByName(pattern_rules(patterns_df))
    verdicts_df = filter_urls(read(spark, folder, "pages"), rules_df)
    rule = col("site_rule").alias("rule")
    return verdicts_df.select(
        "page_id", "host", "path", rule, "verdict", "pattern_rule"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and failed quality rules.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    quality_df = apply_rules(read(spark, folder, "documents"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = col("quality.failed")
    return quality_df.select(
        "doc_id",
        *(f"quality.counts.{name}" for name in count_fields),
        arrays_overlap(failed_rules, lit(["n_words", "repeated_word_ratio"])).alias(
            "base_failed"
        ),
        (size(failed_rules) == 0).alias("kept"),
        array_join(failed_rules, ",").alias("failed_rules"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking documents at Jaccard similarity >= 0.9 on word trigrams."""
    components_df = similarity_components(
        read(spark, folder, "documents"), n_words=3, threshold=0.9
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination_df = find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's substring deduplication counts and a hash of the remaining text.

    Bytes are removed if they fall in a 50-byte window that also occurs in an earlier document.
    """
    return with_repeated_spans(read(spark, folder, "documents")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the quality model and score every document, holding out 20% of labels for evaluation."""
    docs = read(spark, folder, "documents")
    is_holdout = _fold_id(5) == 0
    model = fit_quality(
        docs, _read_labels(spark, folder, "quality").filter(~is_holdout)
    )
    return _select_predictions(model.score(docs), is_holdout)


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Fit the toxicity classifier, holding out the labels of 25% of the documents."""
    return fit_toxicity(
        docs, _read_labels(spark, folder, "toxic").filter(~_is_toxicity_holdout())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted toxicity and whether its label was held out."""
    docs = read(spark, folder, "documents")
    return _select_predictions(
        fit_toxicity_model(spark, docs, folder).score(docs), _is_toxicity_holdout()
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _fold_id(4) == 2


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read(spark, folder, "labels").select("doc_id", col(label_col).alias("label"))


def _select_predictions(scored_df: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_SCORE).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_holdout.alias("held_out"), "score", predicted)


def _create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[str]], *columns: str
) -> DataFrame:
    """Create a small DataFrame from literals, built entirely in the JVM."""
    structs = [
        struct(*(lit(v).alias(name) for v, name in zip(row, columns))) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
