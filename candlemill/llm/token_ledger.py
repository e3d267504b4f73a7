"""Token totals by source, language and tokenizer version, updated incrementally from deltas.

Storage is append-only: a batch only adds folders. ``entries/N`` has a row with sign +1 for every
inserted count and -1 for every retracted count. ``totals/N`` is the previous totals plus those
rows, and completing it commits the batch. No text is ever counted twice. Entries are periodically
compacted into a ``balances/N`` snapshot, so that a batch reads only a few folders.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_set,
    grouping,
    isnull,
    lit,
)
from pyspark.sql.types import StructType

from candlemill.errors import JobError
from candlemill.llm.frames import stage
from candlemill.operators.keys import deduplicate_by_max, union_all
from candlemill.schemas import LONG, STRING, schema
from candlemill.sources.folders import (
    iter_child_names,
    is_complete,
    scan_parquet,
    overwrite_and_read,
    write_folder,
)

_GROUP_SCHEMA = schema(source=STRING, lang=STRING, tokenizer=STRING)
COUNTS_SCHEMA = schema(schema(doc_id=LONG), _GROUP_SCHEMA, n_tokens=LONG)
ENTRIES_SCHEMA = schema(COUNTS_SCHEMA, sign=LONG)
TOTALS_SCHEMA = schema(_GROUP_SCHEMA, n_docs=LONG, n_tokens=LONG)


class LateBatchError(JobError):
    """Raised when an uncommitted batch arrives after a later batch was committed."""


@dataclass(frozen=True)
class TokenLedger:
    """A token count ledger stored under ``path``. Supports one writer at a time."""

    spark: SparkSession
    path: str
    batches_per_balance: int = 32

    def apply(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Upsert ``counts`` (see ``COUNTS_SCHEMA``) and retract the counts of ``deleted (doc_id)``.

        Batch ids increase from 0, as in a streaming query. Replaying a committed batch is a no-op
        that returns ``False``; an interrupted batch is simply applied again.

        A count replaces the document's previous count for that tokenizer, even if the source or
        language changed. A deletion retracts its counts for all tokenizers, except those upserted
        in the same batch. Conflicting counts within a batch resolve to the largest. Rows with a
        null id or tokenizer, deletions of unknown documents and other columns are ignored. A null
        count is treated as zero, and a null source or language forms its own group.
        """
        if batch_id < 0:
            raise ValueError(f"batches are numbered from 0, not {batch_id}")
        if is_complete(self.spark, self._folder("totals", batch_id)):
            return False
        if (last_id := self.last_batch()) is not None and batch_id < last_id:
            raise LateBatchError(
                f"batch {batch_id} cannot follow batch {last_id} in {self.path}"
            )

        incoming = (self._none(COUNTS_SCHEMA) if counts is None else counts).select(
            _cast_columns(COUNTS_SCHEMA)
        )
        incoming = incoming.dropna(subset=["doc_id", "tokenizer"]).fillna(0, "n_tokens")
        upserts = stage(
            deduplicate_by_max(incoming, ["doc_id", "tokenizer"], ["n_tokens"])
        )
        changes = upserts.withColumn("sign", lit(1)).unionByName(
            self._reversals(upserts, deleted)
        )
        entries = overwrite_and_read(
            _net_entries(changes), self._folder("entries", batch_id)
        )

        sign = col("sign")
        deltas = entries.withColumns(
            {"n_docs": sign, "n_tokens": sign * col("n_tokens")}
        )
        combined = union_all(
            df.select(TOTALS_SCHEMA.names) for df in (self.totals(), deltas)
        )
        totals = (
            combined.groupBy(*_GROUP_SCHEMA.names)
            .agg(*_sum_counts())
            .filter(col("n_docs") != 0)
        )
        write_folder(totals, self._folder("totals", batch_id))
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per group after the last batch up to ``as_of``."""
        last_id = self.last_batch(as_of)
        return self._read("totals", TOTALS_SCHEMA, [] if last_id is None else [last_id])

    def rollups(self) -> DataFrame:
        """Return each tokenizer's totals by source and language, by each alone, and overall.

        ``level`` identifies the grouping set. Counts are never summed across tokenizers.
        """
        grouping_sets = [
            ["tokenizer", *dims]
            for dims in (["source", "lang"], ["source"], ["lang"], [])
        ]
        level_names = array(*map(lit, ("source_and_lang", "source", "lang", "all")))
        level = level_names[2 * grouping("source") + grouping("lang")].alias("level")
        return (
            self.totals()
            .groupingSets(grouping_sets, "tokenizer", "source", "lang")
            .agg(level, *_sum_counts())
        )

    def last_batch(self, as_of: int | None = None) -> int | None:
        """Return the id of the last committed batch up to ``as_of``, or ``None``."""
        return next(self._finished("totals", last=as_of), None)

    def _reversals(self, upserts: DataFrame, deleted: DataFrame | None) -> DataFrame:
        """Return retractions of all earlier entries for the counts a batch replaces or deletes."""
        affected = upserts.select("doc_id", col("tokenizer").alias("replaced"))
        if deleted is not None:
            deleted_ids = deleted.select(col("doc_id").cast("long"))
            affected = affected.unionByName(deleted_ids, allowMissingColumns=True)
        affected = affected.groupBy("doc_id").agg(
            collect_set("replaced").alias("replaced"),
            bool_or(isnull("replaced")).alias("gone"),
        )
        affected = stage(affected)
        # The range filter is pushed down to the scan, so a batch of new ids skips earlier files.
        in_range = col("doc_id").between(
            *affected.agg(F.min("doc_id"), F.max("doc_id")).first()
        )
        is_stale = col("gone") | array_contains("replaced", col("tokenizer"))
        stale_entries = (
            self._entries().filter(in_range).join(affected, "doc_id").filter(is_stale)
        )
        return stale_entries.select(*COUNTS_SCHEMA.names, (-col("sign")).alias("sign"))

    def _entries(self) -> DataFrame:
        """Return the latest snapshot plus the entries committed since, compacting them when due."""
        snapshot_ids = list(islice(self._finished("balances"), 1))
        recent_ids = list(
            self._finished("totals", first=snapshot_ids[0] + 1 if snapshot_ids else 0)
        )
        entries = self._read("balances", ENTRIES_SCHEMA, snapshot_ids).union(
            self._read("entries", ENTRIES_SCHEMA, recent_ids)
        )
        if len(recent_ids) < self.batches_per_balance:
            return entries
        return overwrite_and_read(
            _net_entries(entries), self._folder("balances", recent_ids[0])
        )

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/{batch_id}"

    def _finished(
        self, kind: str, first: int = 0, last: int | None = None
    ) -> Iterator[int]:
        """Yield the batch ids in a range whose ``kind`` folder is complete, latest first."""
        names = filter(str.isdigit, iter_child_names(self.spark, f"{self.path}/{kind}"))
        for batch_id in sorted(map(int, names), reverse=True):
            in_range = first <= batch_id and (last is None or batch_id <= last)
            if in_range and is_complete(self.spark, self._folder(kind, batch_id)):
                yield batch_id

    def _read(self, kind: str, columns: StructType, batch_ids: list[int]) -> DataFrame:
        folders = [self._folder(kind, batch_id) for batch_id in batch_ids]
        return (
            scan_parquet(self.spark, columns, *folders)
            if folders
            else self._none(columns)
        )

    def _none(self, columns: StructType) -> DataFrame:
        nulls = [lit(None).cast(field.dataType).alias(field.name) for field in columns]
        return self.spark.range(0).select(nulls).limit(0)


def _cast_columns(columns: StructType) -> list[Column]:
    return [col(field.name).cast(field.dataType) for field in columns]


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]


def _net_entries(entries: DataFrame) -> DataFrame:
    """Sum the signs of matching entries and drop those that cancel out, such as no-op updates."""
    summed = entries.groupBy(*COUNTS_SCHEMA.names).agg(F.sum("sign").alias("sign"))
    return summed.filter(col("sign") != 0).sortWithinPartitions("doc_id")
