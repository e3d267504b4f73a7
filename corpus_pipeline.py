"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes a Spark session, the previous stage's output documents, and the input table
directory. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.llm.decontamination import decontaminate
from candlemill.llm.frames import stage, unique_column_name
from candlemill.llm.jaccard_join import drop_near_duplicates
from candlemill.llm.queries import (
    DECISION_SCORE,
    mix_by_temperature,
    fit_toxicity_model,
)
from candlemill.llm.substring_dedup import remove_repeated_spans
from candlemill.llm.tables import read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop all documents predicted toxic."""
    score_col = unique_column_name(docs, "score")
    scored_docs = fit_toxicity_model(spark, docs, sf_dir).score(docs, into=score_col)
    return scored_docs.filter(col(score_col) < DECISION_SCORE).drop(score_col)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of at least 50 bytes that also occur in an earlier document."""
    return remove_repeated_spans(docs, width=50)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans matching at least 10 words of a benchmark item, or a shorter item in full."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size."""
    return mix_by_temperature(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
