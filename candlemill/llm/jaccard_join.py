"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are counted and deduplicated into a single set.
2. Similar sets must share tokens in their short prefixes, so only prefixes are indexed and
   shuffled (prefix filtering).
3. Each set is assigned to a *family*, keyed by the longest posting list that contains it. Any
   number of near duplicates fall into a few families. Candidates are then generated between sets
   and families, never between pairs of sets.
4. The candidate sets of each family pair are partitioned into tiles of bounded size. Each tile is
   joined using set-relation skipping and returns one row per set rather than per matching pair.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from candlemill.llm.frames import (
    DOCUMENT_KEY,
    left_join_as_struct,
    document_key,
    hint_shuffle_hash,
    select_keyed_texts,
    stage,
    stage_narrow,
)
from candlemill.llm.set_join import SimilarityThreshold, Tile
from candlemill.llm.shingles import build_frequency_sketch, is_rare, shingle_sets
from candlemill.llm.texts import (
    PackedTexts,
    lengths_to_offsets,
    groups,
    concat_ranges,
    rebatch_by_bytes,
)
from candlemill.operators.graphs import connected_components
from candlemill.operators.summing import Batches
from candlemill.session import get_shuffle_partitions
from candlemill.sources.scratch import (
    repartition_by_input_size,
    materialize_with_cleanup,
)

_PROFILES_SCHEMA = "doc_id long, text_hash long, size long, n_rare long, digest binary, prefix array<long>"
_TILE_KEY = ("low_family", "high_family", "low_part", "high_part")
# Minimum tile capacity that a set counts for, which caps the number of sets on each side.
_MIN_LOAD = 256
_N_HUBS = 16


def jaccard_join(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    tile_tokens: int = 1 << 19,
) -> DataFrame:
    """Match documents in ``docs (doc_id, text)`` with Jaccard similarity of at least ``threshold``.

    Returns each row's key, ``n_shingles``, ``n_links`` (the number of other rows it matches) and
    ``component_id`` (the smallest id in its connected component, including its own). There are no
    false negatives; shingles are identified by their length and a 54-bit hash.

    Null or blank texts have no shingles and no matches. Rows with a null id have no matches and no
    component. Duplicate rows match each other, while rows that only share an id are each evaluated
    on their own text. Other columns are ignored. Each side of a tile holds about ``tile_tokens``
    shingles.

    Counting matches among distinct near duplicates requires pairwise comparisons, which are
    distributed across tiles. :func:`similarity_components` omits the counts and avoids that cost.
    """
    sets = _ShingleSets.of(docs, n_words, threshold, tile_tokens)
    postings = sets.shared_postings()
    families = sets.families(postings)
    matches = sets.compare(sets.seats(postings, families), sets.texts_of(families))
    match_counts = matches.groupBy("set_id").agg(F.sum("n_links").alias("n_partners"))
    set_attrs = sets.with_components(matches).join(match_counts, "set_id", "left")
    n_links = col("copies") - 1 + coalesce("n_partners", lit(0))
    set_attrs = set_attrs.select("digest", "component", n_links.alias("n_links"))
    members = sets.documents(set_attrs).fillna(0, "n_links")
    return members.select(*DOCUMENT_KEY, *_membership_columns(), "n_links")


def similarity_components(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    tile_tokens: int = 1 << 19,
) -> DataFrame:
    """Return the same exact result as :func:`jaccard_join`, without ``n_links``.

    Each partition of a family with a long posting list is first compared with the list's most
    representative sets (hubs). Sets connected in that pass are not compared again, so the cost of
    a large near-duplicate cluster is linear in its size.
    """
    members = _assign_components(_ShingleSets.of(docs, n_words, threshold, tile_tokens))
    return members.select(*DOCUMENT_KEY, *_membership_columns())


def drop_near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    tile_tokens: int = 1 << 19,
) -> DataFrame:
    """Keep one full row with the smallest id from each of the :func:`similarity_components`.

    Rows with no shingles or a null id are only deduplicated against rows with the same id and text.
    """
    duplicates = materialize_with_cleanup(
        lambda: _find_duplicate_docs(
            _ShingleSets.of(docs, n_words, threshold, tile_tokens)
        )
    )
    joined, duplicate_col = left_join_as_struct(
        docs, hint_shuffle_hash(duplicates), document_key()
    )
    deduplicated = joined.filter(col(duplicate_col)["is_first"]).dropDuplicates(
        [duplicate_col]
    )
    return (
        joined.filter(col(duplicate_col).isNull())
        .union(deduplicated)
        .drop(duplicate_col)
    )


def _membership_columns() -> list[Column]:
    component_id = coalesce("component.doc_id", "doc_id")
    return [col("size").alias("n_shingles"), component_id.alias("component_id")]


def _assign_components(sets: _ShingleSets) -> DataFrame:
    """Add ``component`` to each row's profile, skipping comparisons of already connected sets."""
    postings = sets.shared_postings()
    families = sets.families(postings)
    texts = sets.texts_of(families)
    matches = sets.compare(sets.hub_seats(postings, families), texts)
    matches = matches.union(
        sets.compare(
            sets.seats(postings, _regroup_connected_sets(families, matches)), texts
        )
    )
    return sets.documents(sets.with_components(matches).select("digest", "component"))


def _find_duplicate_docs(sets: _ShingleSets) -> DataFrame:
    """Find documents that are not first in their component, or are first but have multiple rows."""
    key = struct(*DOCUMENT_KEY)
    is_first = key == coalesce(col("component").dropFields("set_id"), key)
    row_counts = (
        _assign_components(sets)
        .groupBy(*DOCUMENT_KEY, is_first.alias("is_first"))
        .count()
    )
    return repartition_by_input_size(
        row_counts.filter("count > 1 OR NOT is_first"), *DOCUMENT_KEY
    )


def _find_component_roots(matches: DataFrame) -> DataFrame:
    """Map each non-root ``set_id`` to its ``root``, the smallest set id in its component."""
    edges = matches.select(col("set_id").alias("node"), col("root").alias("target"))
    return connected_components(edges).toDF("set_id", "root")


def _regroup_connected_sets(families: DataFrame, matches: DataFrame) -> DataFrame:
    """Move connected sets to ``settled`` families, with negative ids to avoid token collisions."""
    non_roots = _find_component_roots(matches)
    roots = non_roots.select(col("root").alias("set_id"), "root").distinct()
    family = coalesce(-1 - col("root"), "family")
    with_roots = families.join(non_roots.unionByName(roots), "set_id", "left")
    return with_roots.withColumns(
        {"family": family, "settled": isnotnull("root")}
    ).drop("root")


def _hash_part_id() -> Column:
    return pmod(xxhash64("set_id"), col("parts"))


@dataclass(frozen=True)
class _ShingleSets:
    """A shingled corpus, with one profile per row and one ``distinct`` entry per non-empty set."""

    texts: DataFrame
    profiles: DataFrame
    distinct: DataFrame
    shingling: _Shingler
    tile_tokens: int

    @classmethod
    def of(
        cls, docs: DataFrame, n_words: int, min_similarity: float, tile_tokens: int
    ) -> _ShingleSets:
        if n_words < 1:
            raise ValueError(f"a shingle has at least one word, not {n_words}")
        threshold = SimilarityThreshold.of(min_similarity)
        sketch = docs.sparkSession.sparkContext.broadcast(
            build_frequency_sketch(docs, n_words)
        )
        shingler = _Shingler(n_words, threshold, sketch)
        texts = select_keyed_texts(docs)
        profiles = texts.mapInArrow(shingler.profile, _PROFILES_SCHEMA)
        is_matchable = col("doc_id").isNotNull() & (col("size") > 0)
        profiles = stage(
            profiles.withColumn("digest", when(is_matchable, col("digest")))
        )
        distinct_sets = (
            profiles.filter(col("digest").isNotNull())
            .groupBy("digest", "size", "n_rare")
            .agg(
                F.min(struct(*DOCUMENT_KEY)).alias("first"), count("*").alias("copies")
            )
            .select("digest", "size", "n_rare", "copies", "first.*")
        )
        # Assign ids in the write tasks so that a task retry cannot produce duplicate ids.
        set_id = monotonically_increasing_id()
        distinct_sets = stage(
            repartition_by_input_size(distinct_sets, "digest").withColumn(
                "set_id", set_id
            )
        )
        return cls(texts, profiles, distinct_sets, shingler, tile_tokens)

    def shared_postings(self) -> DataFrame:
        """Return the postings of shared prefix tokens, with the posting list size as ``count``."""
        prefixes = self.profiles.join(
            self.distinct.drop("digest", "size"), list(DOCUMENT_KEY)
        )
        postings = (
            prefixes.select("set_id", "size", "prefix")
            .dropDuplicates(["set_id"])
            .select("set_id", "size", posexplode("prefix").alias("position", "token"))
        )
        shared_tokens = stage_narrow(
            postings.groupBy("token").count().filter(col("count") > 1), "token"
        )
        return stage_narrow(
            postings.join(hint_shuffle_hash(shared_tokens), "token"), "set_id"
        )

    def families(self, postings: DataFrame) -> DataFrame:
        """Tag candidate sets with their longest posting list's token (``family``) and ``count``."""
        longest_list = F.max(struct("count", col("token").alias("family"))).alias(
            "longest"
        )
        sets = postings.groupBy("set_id", "size").agg(
            longest_list, self._enough().alias("may_link")
        )
        candidates = sets.filter("may_link").select("set_id", "size", "longest.*")
        return stage_narrow(candidates.withColumn("settled", lit(False)), "set_id")

    def texts_of(self, sets: DataFrame) -> DataFrame:
        """Return a representative ``text`` and the number of ``copies`` for each given set."""
        representatives = self.distinct.join(sets.select("set_id"), "set_id")
        texts = self.texts.join(
            hint_shuffle_hash(representatives), list(DOCUMENT_KEY)
        ).dropDuplicates(DOCUMENT_KEY)
        return stage(texts.select("set_id", "copies", "text"))

    def _enough(self) -> Column:
        """Check that a group's posting count meets the overlap of the smallest possible match."""
        numerator, denominator = astuple(self.shingling.threshold)
        # ``SimilarityThreshold.extension`` of the smallest set that could match.
        extension = F.expr(
            f"(size * {numerator} div {denominator}) * {denominator - numerator} div {3 * denominator}"
        )
        return count("*") > extension

    def seats(self, postings: DataFrame, families: DataFrame) -> DataFrame:
        """Assign each set to every tile needed to find all of its matches.

        A set is a candidate for a family if a shared token passes the positional filter for both
        sides' sizes, and their extended prefixes have the minimum overlap required for a match.
        """
        numerator, denominator = astuple(self.shingling.threshold)
        size = col("size")
        # ``SimilarityThreshold.reach`` scaled by ``numerator``.
        size_bound = size * denominator - col("position") * (numerator + denominator)
        membership = hint_shuffle_hash(families.select("set_id", "family", "settled"))
        postings = stage_narrow(
            postings.drop("count").join(membership, "set_id"), "set_id"
        )
        family_postings = postings.groupBy("token", col("family").alias("host")).agg(
            count("*").alias("n_hosts"),
            F.min(size).alias("host_size"),
            F.max(size_bound).alias("host_reach"),
        )
        needs_self_join = (col("n_hosts") > 1) & ~col("settled")
        positional_filter = (col("host_size") * numerator <= size_bound) & (
            size * numerator <= col("host_reach")
        )
        candidates = (
            postings.join(family_postings, "token")
            .filter((col("host") != col("family")) | needs_self_join)
            .groupBy("set_id", "size", "family", "host")
            .agg((bool_or(positional_filter) & self._enough()).alias("may_link"))
            .filter("may_link")
        )
        return self._seat(stage_narrow(candidates, "set_id", "host"))

    def hub_seats(self, postings: DataFrame, families: DataFrame) -> DataFrame:
        """Assign each partition of a large family to one tile with the hubs of its posting list.

        A family is large if its posting list exceeds the tile capacity. Hubs are the sets on that
        list with the fewest rare shingles, which tend to be similar to the most other sets.
        """
        load = col("count") * greatest("size", lit(_MIN_LOAD))
        members = families.filter(load > self.tile_tokens)
        large_families = stage_narrow(
            members.groupBy("family").agg(self._parts()), "family"
        )
        hub_candidates = postings.select("set_id", col("token").alias("family")).join(
            large_families, "family"
        )
        rank = row_number().over(
            Window.partitionBy("family").orderBy("n_rare", "set_id")
        )
        ranked = hub_candidates.join(self.distinct, "set_id").withColumn("place", rank)
        members = members.join(large_families, "family")
        hubs = ranked.filter(col("place") <= _N_HUBS)
        part_ids = explode(sequence(lit(0), col("parts") - 1))
        assignments = members.select("set_id", "family", _hash_part_id().alias("part"))
        assignments = assignments.union(
            hubs.select("set_id", "family", part_ids)
        ).distinct()
        tiles = assignments.select("set_id", "family", "family", "part", "part").toDF(
            "set_id", *_TILE_KEY
        )
        return tiles.withColumns({"is_probe": lit(True), "is_target": lit(True)})

    def _parts(self) -> Column:
        """Compute the number of partitions a group needs for each to fit one side of a tile."""
        load = F.sum(greatest("size", lit(_MIN_LOAD))) / self.tile_tokens
        return least(ceil(load), count("*")).alias("parts")

    def _seat(self, candidates: DataFrame) -> DataFrame:
        """Partition both sides of each family pair, replicating sets to all opposite partitions."""
        part_counts = candidates.groupBy("family", "host").agg(self._parts())
        family_pairs = part_counts.join(
            part_counts.toDF("host", "family", "host_parts"), ["family", "host"]
        )
        assignments = (
            candidates.join(
                stage_narrow(family_pairs, "family", "host"), ["family", "host"]
            )
            .withColumn("part", _hash_part_id())
            .withColumn("host_part", explode(sequence(lit(0), col("host_parts") - 1)))
        )
        own_side = struct("family", "part")
        other_side = struct(col("host").alias("family"), col("host_part").alias("part"))
        low = least(own_side, other_side)
        high = greatest(own_side, other_side)
        tile_key = (low["family"], high["family"], low["part"], high["part"])
        return assignments.select(
            "set_id",
            *(expr.alias(name) for name, expr in zip(_TILE_KEY, tile_key)),
            (own_side <= other_side).alias("is_probe"),
            (own_side >= other_side).alias("is_target"),
        )

    def compare(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``set_id``, a connected ``root`` and ``n_links`` per matched set in each tile."""
        assignments = stage_narrow(assignments, "set_id", *_TILE_KEY)
        if assignments.isEmpty():
            null_long = lit(None).cast("long")
            return assignments.select(
                "set_id", null_long.alias("root"), null_long.alias("n_links")
            ).limit(0)
        matches = (
            assignments.join(texts, "set_id")
            .repartition(get_shuffle_partitions(assignments.sparkSession), *_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY)
            .mapInArrow(
                self.shingling.join_tiles, "set_id long, root long, n_links long"
            )
        )
        return stage_narrow(matches, "set_id")

    def with_components(self, matches: DataFrame) -> DataFrame:
        """Tag each distinct set with the key and ``set_id`` of its ``component``'s first member."""
        sets = self.distinct.join(_find_component_roots(matches), "set_id", "left")
        sets = sets.withColumn("root", coalesce("root", "set_id"))
        representative = F.min(struct(*DOCUMENT_KEY, "set_id")).alias("component")
        return sets.join(
            stage_narrow(sets.groupBy("root").agg(representative), "root"), "root"
        )

    def documents(self, set_attrs: DataFrame) -> DataFrame:
        """Join ``set_attrs`` to each row's profile on ``digest``, keeping rows without a digest."""
        profiles = self.profiles.drop("prefix")
        is_matchable = col("digest").isNotNull()
        enriched = profiles.filter(is_matchable).join(set_attrs, "digest")
        return enriched.unionByName(
            profiles.filter(~is_matchable), allowMissingColumns=True
        )


@dataclass(frozen=True)
class _Shingler:
    """Executor-side logic for shingling texts, profiling them and joining tiles."""

    n_words: int
    threshold: SimilarityThreshold
    levels: Broadcast

    def _sets(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return shingle_sets(
            PackedTexts.of(batch["text"]), self.n_words, self.levels.value
        )

    def profile(self, batches: Batches) -> Batches:
        for shard in rebatch_by_bytes(batches):
            tokens, offsets = self._sets(shard)
            sizes = np.diff(offsets)
            extended_lengths = self.threshold.prefix_length(
                sizes
            ) + self.threshold.extension(sizes)
            lengths = np.minimum(sizes, extended_lengths)
            prefixes = tokens[concat_ranges(offsets[:-1], lengths)]
            yield pa.record_batch(
                {
                    **{name: shard[name] for name in DOCUMENT_KEY},
                    "size": sizes,
                    "n_rare": np.diff(lengths_to_offsets(is_rare(tokens))[offsets]),
                    "digest": [
                        sha256(tokens[start:end]).digest()[:16]
                        for start, end in pairwise(offsets)
                    ],
                    "prefix": pa.ListArray.from_arrays(
                        lengths_to_offsets(lengths), prefixes
                    ),
                }
            )

    def join_tiles(self, batches: Batches) -> Batches:
        for tile_batches in groups(batches, *_TILE_KEY):
            batch = pa.concat_batches(list(tile_batches))
            set_ids, copies, is_probe, is_target = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("set_id", "copies", "is_probe", "is_target")
            )
            roots = set_ids.copy()
            n_links = np.zeros_like(set_ids)
            tile = Tile(*self._sets(batch), self.threshold)
            for probes, targets, is_match in tile.links(is_probe, is_target):
                n_links[probes] += is_match @ copies[targets]
                # Skip targets that are also probes to avoid double-counting their matches.
                n_links[targets] += (copies[probes] @ is_match) * ~is_probe[targets]
                connected_roots = roots[
                    np.append(probes, targets[is_match.any(axis=0)])
                ]
                if len(connected_roots) > 1:
                    roots[np.isin(roots, connected_roots)] = connected_roots.min()
            result = pa.record_batch(
                {"set_id": set_ids, "root": roots, "n_links": n_links}
            )
            yield result.filter((n_links > 0) | (roots != set_ids))
