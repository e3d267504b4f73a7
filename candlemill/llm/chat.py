"""Format conversations for training, with a loss mask and references to attachments."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.llm.chat_template import (
    ChatTemplate,
    Flattener,
    parse_turns,
    parse_parts,
    unescape,
)
from candlemill.llm.frames import left_join_as_struct, stage
from candlemill.operators.summing import Batches

PART_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"
_FORMATTED_SCHEMA = (
    "conv_id long, segment long, piece long, is_whole boolean, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<type: string, uri: string, at: long, n_tokens: long>>, "
    "attachment_tokens long"
)
_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_attachments long, attachment_tokens long"
)
_BATCH_ROWS = 256
# Flush an output batch at this many characters, counting a row's other fields as a fixed overhead.
_BATCH_CHARS = 1 << 22
_ROW_OVERHEAD = 256

Record = dict[str, Any]


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add or replace ``parts`` for turns whose content is just their ``text``."""
    return turns.withColumn("parts", array(struct(lit("text").alias("type"), "text")))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Apply the chat template to ``turns (conv_id, turn, role, parts)``.

    Parts may have any subset of the fields in ``PART_SCHEMA``.

    Returns the formatted ``text``, its ``loss_spans`` (the text of trained roles), and the
    ``attachments`` in placeholder order, each with its token count. A conversation produces one
    row with ``is_whole`` set, unless it is very long: each ``segment`` of ``segment_turns`` turn
    numbers is partitioned separately, and a new ``piece`` begins with the first turn after
    ``piece_chars`` characters. Turns are never split or dropped.

    Turns are ordered by number (nulls last), then role and parts; duplicate rows are preserved.
    A null role, text or list of parts is treated as empty. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """

    def format_partition(rows: Iterator[Record]) -> Iterator[Record]:
        for (conv_id, segment, is_split), segment_rows in groupby(
            rows, itemgetter("conv_id", "segment", "split")
        ):
            for piece, (flattener, is_last) in enumerate(
                _flatten_turns(segment_rows, template, piece_chars)
            ):
                yield {
                    "conv_id": conv_id,
                    "segment": segment,
                    "piece": piece,
                    "is_whole": piece == 0 and is_last and not is_split,
                    "n_turns": flattener.n_turns,
                    "text": "".join(flattener.pieces),
                    "loss_spans": flattener.loss_spans,
                    "attachments": flattener.attachments,
                    "attachment_tokens": sum(
                        part["n_tokens"] for part in flattener.attachments
                    ),
                }

    segment = expr(f"turn div {segment_turns:d}").alias("segment")
    turns = turns.select(col("conv_id").cast("long"), segment, "turn", "role", "parts")
    segment_counts = (
        turns.select("conv_id", "segment").distinct().groupBy("conv_id").count()
    )
    turns, match_col = left_join_as_struct(
        turns, stage(segment_counts.where("count > 1")), {"conv_id": turns.conv_id}
    )
    sorted_turns = (
        turns.withColumn("split", isnotnull(match_col))
        .drop(match_col)
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", asc_nulls_last("turn"), "role", "parts")
    )
    return _map_records(sorted_turns, format_partition, _FORMATTED_SCHEMA)


def _flatten_turns(
    turns: Iterable[Record], template: ChatTemplate, piece_chars: int
) -> Iterator[tuple[Flattener, bool]]:
    """Format turns in pieces, yielding ``(flattener, is_last)`` for each piece."""
    flattener = Flattener(template)
    for turn in turns:
        if flattener.length >= piece_chars:
            yield flattener, False
            flattener = Flattener(template)
        flattener.add_turn(turn["role"] or "", parse_parts(turn["parts"] or ()))
    yield flattener, True


def summarize_formatted_chats(formatted: DataFrame) -> DataFrame:
    """Parse :func:`format_chats` output into counts and digests for round-trip validation.

    ``turns_sha256`` covers role, line feed, content and line feed of each turn; ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. Hashing is order-dependent, so a
    multi-row conversation streams through one task, a piece at a time.
    """

    def summarize_partition(rows: Iterator[Record]) -> Iterator[Record]:
        for conv_id, pieces in groupby(rows, itemgetter("conv_id")):
            turns_hash, loss_hash = sha256(), sha256()
            counts = Counter(n_turns=0, loss_chars=0)
            for piece in pieces:
                for role, content in parse_turns(piece["text"]):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    counts["n_turns"] += 1
                for span in piece["loss_spans"]:
                    loss_text = unescape(piece["text"][span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    counts["loss_chars"] += len(loss_text)
                counts["formatted_chars"] += len(piece["text"])
                counts["n_attachments"] += len(piece["attachments"])
                counts["attachment_tokens"] += piece["attachment_tokens"]
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id, **digests, **counts}

    pieces = formatted.where("NOT is_whole").repartition("conv_id")
    sorted_pieces = pieces.sortWithinPartitions(
        "conv_id", asc_nulls_last("segment"), "piece"
    )
    return _map_records(
        formatted.where("is_whole").union(sorted_pieces),
        summarize_partition,
        _SUMMARY_SCHEMA,
    )


def _map_records(
    df: DataFrame,
    transform: Callable[[Iterator[Record]], Iterator[Record]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_records(batches: Batches) -> Iterator[Record]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield from batch.slice(start, _BATCH_ROWS).to_pylist()

    def transform_batches(batches: Batches) -> Batches:
        buffer, size = [], 0
        for record in transform(iter_records(batches)):
            buffer.append(record)
            size += _ROW_OVERHEAD + len(record.get("text", ""))
            if size >= _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(transform_batches, schema)
