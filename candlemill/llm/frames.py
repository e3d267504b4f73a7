"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from candlemill.sources.folders import session_defaults
from candlemill.sources.scratch import repartition_by_input_size, materialize

# Composite key of a document. The text hash ensures that rows with colliding ids are each
# evaluated on their own text.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files."""
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def stage_narrow(df: DataFrame, *keys: str) -> DataFrame:
    """:func:`stage` a DataFrame without text in few files, repartitioned by unskewed ``keys``."""
    return stage(repartition_by_input_size(df, *keys))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow join side that grows with the corpus.

    This prevents it from being broadcast. Both sides are shuffled regardless of size, with this one
    as the build side, so the texts do not need to be sorted.
    """
    return df.hint("shuffle_hash")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> dict[str, Column]:
    """Return the expressions that compute ``DOCUMENT_KEY`` from a document table."""
    return {"doc_id": col("doc_id").cast("long"), "text_hash": xxhash64("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key columns and ``text`` of every document."""
    return docs.select(
        *(expr.alias(name) for name, expr in document_key().items()), "text"
    )


def left_join_as_struct(
    left: DataFrame, right: DataFrame, join_keys: dict[str, Column]
) -> tuple[DataFrame, str]:
    """Left-join ``right``, which must be unique on the join keys, as a single struct column.

    ``join_keys`` maps columns of ``right`` to expressions over ``left``; the join is null-safe.
    Returns the joined DataFrame and the name of the struct column, chosen to avoid collisions.
    """
    struct_col = unique_column_name(left, "facts")
    packed = right.select(struct("*").alias(struct_col))
    condition = reduce(
        and_,
        (expr.eqNullSafe(col(struct_col)[field]) for field, expr in join_keys.items()),
    )
    return left.join(packed, condition, "left"), struct_col


def merge_spans(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge each document's overlapping or adjacent half-open spans ``(start, end)``.

    Returns one row per document with its sorted ``spans``. ``extra_aggs`` are additional aggregates
    over the input rows of each merged span.
    """
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("apart", col("start") > prev_max_end)
    runs = flagged.withColumn("run", count_if("apart").over(window))
    merged_span = struct(
        F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs
    )
    merged = runs.groupBy(*DOCUMENT_KEY, "run").agg(merged_span.alias("span"))
    return merged.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("span")).alias("spans")
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the segments of a text's UTF-8 bytes outside the sorted, disjoint byte ``spans``.

    Segments are cast to strings for concatenation, but may start or end mid-character.
    """

    def extract_gaps(data: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], F.length(data).cast("long"))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return let(coalesce(text, lit("")).cast("binary"), extract_gaps)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte ``spans`` from each document's text, joining on the document key.

    Partially covered characters are removed entirely, and documents reduced to whitespace are
    dropped. ``n_chars`` is recomputed if the column exists. Documents without spans are returned
    unchanged.
    """
    joined, spans_col = left_join_as_struct(
        docs, spans.select(*DOCUMENT_KEY, "spans"), document_key()
    )
    is_unmatched = col(spans_col).isNull()
    aligned_spans = _align_to_char_boundaries(col("text"), col(spans_col)["spans"])
    remaining_text = array_join(
        let(aligned_spans, lambda spans: bytes_outside_spans(col("text"), spans)), ""
    )
    non_blank = F.filter(array(remaining_text), lambda text: text.rlike(r"\S"))
    cleaned = joined.withColumn(
        "text", explode(when(is_unmatched, array("text")).otherwise(non_blank))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", when(is_unmatched, col("n_chars")).otherwise(length)
        )
    return cleaned.drop(spans_col)


def _align_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Expand byte spans to the nearest UTF-8 character boundaries."""

    def expand_spans(data: Column) -> Column:
        def find_boundary(offset: Column, step: int) -> Column:
            def skip_continuation_byte(offset: Column, _: Column) -> Column:
                is_continuation = substring(data, offset + 1, 1).between(
                    b"\x80", b"\xbf"
                )
                return when(is_continuation, offset + step).otherwise(offset)

            return aggregate(array_repeat(lit(0), 3), offset, skip_continuation_byte)

        return transform(
            spans,
            lambda span: struct(
                find_boundary(span.start, -1).alias("start"),
                find_boundary(span.end, 1).alias("end"),
            ),
        )

    return let(text.cast("binary"), expand_spans)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, other values and conflicting ids."""
    typed = labels.select(col("doc_id").cast("long"), col("label").cast("int"))
    valid = typed.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    consistent_label = when(F.min("label") == F.max("label"), F.min("label"))
    return valid.groupBy("doc_id").agg(consistent_label.alias("label")).dropna()
