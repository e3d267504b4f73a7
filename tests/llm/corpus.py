"""Helpers for small test DataFrames. All texts, URLs and chat turns in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their own intermediate columns.
CLASHING_COLUMNS = (
    "facts",
    "text_hash",
    "key",
    "size",
    "count",
    "token",
    "label",
    "offset",
    "start",
    "rate",
    "address",
    "segment",
    "sign",
    "set_id",
)


def table(spark: SparkSession, rows, schema_ddl: str, partitions: int = 3) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df.repartition(partitions)


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    return with_clashing_columns(
        table(spark, rows, "doc_id long, text string", partitions)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def preserves_clashing_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def words(rng: random.Random, n: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tra",
        "ver",
        "ón",
        "ße",
        "ch",
        "ou",
        "ri",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]


def random_text(rng: random.Random, n: int) -> str:
    return " ".join(words(rng, n))


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(node in get_executed_plan(df) for node in ("Python", "Pandas", "Arrow"))
