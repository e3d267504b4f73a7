"""Tests for substring deduplication against a brute-force index of all byte windows."""

import random

import pytest

from candlemill.llm import anchor_census, substring_dedup
from candlemill.llm.substring_dedup import (
    remove_repeated_spans,
    find_repeated_spans,
    with_repeated_spans,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    preserves_clashing_columns,
    random_text,
)


def make_edge_case_rows():
    """Build rows with boilerplate, varied shared passages, byte runs, duplicates and nulls."""
    rng = random.Random(7)
    boilerplate = random_text(rng, 12)
    source_text = random_text(rng, 200)
    long_text = random_text(rng, 9000)
    texts = []
    for n in range(150):
        offset = rng.randrange(len(source_text))
        excerpt = source_text[offset : offset + rng.randint(30, 90)]
        texts.append(
            random_text(rng, 5)
            + excerpt
            + random_text(rng, 8)
            + boilerplate * (n % 3 == 0)
        )
    texts += [random_text(rng, 40)] * 40
    texts += [long_text, long_text[7000:30_000], "ab" * 900, "ba" * 40, "\0" * 70] * 2
    texts += [
        None,
        "",
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
        random_text(rng, 20) * 3,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -3))
    return rows + rows[:9] + [(rows[30][0], source_text), (None, source_text)]


def test_removed_and_kept_bytes_match_brute_force(spark):
    rows = make_edge_case_rows()
    actual = with_repeated_spans(documents(spark, rows, partitions=7)).collect()
    assert preserves_clashing_columns(actual)
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force.repeats(rows, 50))


@pytest.mark.parametrize(
    "width, shard_bytes, bucket", [(50, 1500, 100), (9, 4000, 20_000)]
)
def test_spans_are_independent_of_shard_and_bucket_size(
    spark, configure, monkeypatch, width, shard_bytes, bucket
):
    # With the smaller bucket size, the boilerplate in every third text becomes a hot key.
    monkeypatch.setattr(substring_dedup, "_WINDOWS_PER_BUCKET", bucket)
    monkeypatch.setattr(anchor_census, "_FEW_SHARDS", 4)
    monkeypatch.setattr(anchor_census, "_ANCHORS_AT_ONCE", 500)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    hot_passage_counts = []
    resolve_hot_keys = substring_dedup._settle_floods

    def resolve_hot_keys_spy(passages, width):
        hot_passage_counts.append(passages.count())
        return resolve_hot_keys(passages, width)

    monkeypatch.setattr(substring_dedup, "_settle_floods", resolve_hot_keys_spy)
    rows = list(dict.fromkeys(make_edge_case_rows()))
    actual = find_repeated_spans(documents(spark, rows), width, shard_bytes).collect()
    expected = [row[:2] for row in brute_force.repeats(rows, width) if row[1]]
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in actual]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert any(hot_passage_counts) == (bucket == 100)


def test_matches_do_not_cross_document_boundaries(spark):
    left = "l" * 30 + "0123456789" * 3
    right = "abcdefghij" * 3 + "r" * 30
    rows = [(1, left), (2, right), (3, left[30:] + right[:30])]
    assert (
        find_repeated_spans(
            documents(spark, rows, partitions=1).orderBy("doc_id")
        ).collect()
        == []
    )


def test_span_removal_preserves_valid_utf8_and_drops_emptied_documents(spark):
    shared = "0123456789" * 5
    # In UTF-8, é and © share their last byte; ñ and ö share their first byte.
    rows = [
        (1, f"é{shared}ñ"),
        (2, f"A©{shared}öZ"),
        (3, f" {shared}\n"),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    deduped_df = remove_repeated_spans(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "text", "n_chars").collect())
    ) == [
        (1, f"é{shared}ñ", -1),
        (2, "AZ", 2),
        (4, None, -1),
        (5, "", -1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
