"""Mixing sources to target weights by Poisson replication, in built-in expressions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    exp,
    explode,
    greatest,
    length,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from candlemill.llm.frames import left_join_as_struct, stage
from candlemill.session import get_shuffle_partitions


def source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """The total ``size`` of each ``source``, by default in characters. Null counts as nothing."""
    size = length("text") if size is None else size
    return stage(
        docs.groupBy("source").agg(F.sum(greatest(size, lit(0))).alias("size"))
    )


def temperature_weights(sizes: DataFrame, temperature: float = 2.0) -> DataFrame:
    """A ``weight`` per source: in proportion to its size at 1, and more even the higher."""
    return sizes.select("source", F.pow("size", 1 / temperature).alias("weight"))


def repetition_rates(
    sizes: DataFrame, weights: DataFrame, budget: float | None = None
) -> DataFrame:
    """The mean ``rate`` at which each source must repeat to fill its share of the ``budget``.

    The budget is in the unit of the sizes, and by default their total. ``weights (source, weight)``
    are relative, and add up where a source repeats. Sources without a size or without a positive
    weight have no row and no share. Null is a source like any other.
    """
    positive = weights.filter(col("weight") > 0)
    wanted = positive.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources, given = left_join_as_struct(
        sizes.filter(col("size") > 0), wanted, {"source": col("source")}
    )
    weight = col(given)["weight"]
    total_size, total_weight = sources.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / lit(total_weight) * lit(total_size if budget is None else budget)
    rate = (share / col("size")).cast("double")
    return stage(
        sources.filter(weight.isNotNull()).select("source", rate.alias("rate"))
    )


def poisson_count(mean: Column, uniform: Column) -> Column:
    """The least count whose cumulative Poisson probability is above ``uniform``.

    The terms are carried as logarithms, which do not underflow for large means. The sum ends where
    the rest of the distribution is too small for a double to show.
    """

    def state(count: Column, log_term: Column, below: Column) -> Column:
        return struct(
            count.alias("count"), log_term.alias("log_term"), below.alias("below")
        )

    def step(so_far: Column, count: Column) -> Column:
        below = so_far["below"] + exp(so_far["log_term"])
        reached = when(below <= uniform, count).otherwise(so_far["count"])
        return state(reached, so_far["log_term"] + log(mean / count), below)

    counts = sequence(lit(1), (mean + 9 * sqrt(mean) + 12).cast("int"))
    return aggregate(counts, state(lit(0), -mean, lit(0.0)), step)["count"]


def resample_corpus(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each of ``docs (doc_id, source)`` a Poisson number of times, and shuffle all copies.

    The mean is the source's :func:`repetition_rates`; a source without one is left out. Rows keep
    all columns and gain ``copy`` (from 0) and ``shuffle_key``, which replace columns of those
    names. The result is in the order of that key across partitions, however many they are.

    Counts and order depend only on the seed, the id and the rate, so a retried task gives the same
    rows. Rows with equal or null ids draw alike, and what a text holds does not matter.
    """
    rated, source = left_join_as_struct(docs, rates, {"source": col("source")})
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(1 << 53)
    count = poisson_count(col(source)["rate"], uniform)
    numbers = transform(array_repeat(lit(0), count), lambda _, number: number)
    copies = rated.withColumn("copy", explode(numbers)).drop(source)
    key = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "copy"), 1)
    # The keys are uniform, so equal ranges of them need no sampling pass to be found.
    n_ranges = get_shuffle_partitions(docs.sparkSession)
    key_range = shiftright(shiftright("shuffle_key", 32) * n_ranges, 31).cast("int")
    shuffled = copies.withColumn("shuffle_key", key).repartitionById(
        n_ranges, key_range
    )
    return shuffled.sortWithinPartitions("shuffle_key")
