"""Tests for token counting and for totals maintained incrementally from signed deltas."""

import os
import random
from collections import Counter

import pytest

from candlemill.llm import token_ledger
from candlemill.llm.token_ledger import LateBatchError, TokenLedger
from candlemill.llm.vocabularies import Vocabulary, count_tokens
from tests.failing import INJECTED_ERROR_MESSAGE, expect_injected_failure
from tests.llm.corpus import to_sorted_tuples, table, with_clashing_columns

COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"), batches_per_balance=2)


def counts(spark, *rows):
    return with_clashing_columns(table(spark, rows, COUNTS_SCHEMA))


def make_doc_ids_df(spark, *doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_each_tokenizer_format_counts_without_truncation(spark, name):
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [
        None,
        "",
        "Hello world",
        "Hello world",
        "the" + " the" * 99_999,
        "<|endoftext|>",
    ]
    rows = [(doc_id, None, "en", text) for doc_id, text in enumerate(texts)]
    docs = with_clashing_columns(
        table(spark, rows, "doc_id long, source string, lang string, text string")
    )
    actual = count_tokens(docs, [vocabulary]).orderBy("doc_id").collect()
    assert [row.n_tokens for row in actual[:5]] == [0, 0, 2, 2, 100_000]
    assert actual[5].n_tokens > 1
    assert {row.tokenizer for row in actual} == {vocabulary.version}
    assert vocabulary.version != Vocabulary(name, vocabulary.content + b"\n").version
    assert count_tokens(docs.limit(0), [vocabulary]).collect() == []


def test_totals_match_full_recount_after_each_batch(spark, ledger):
    rng, state, expected_totals = random.Random(10), {}, []
    for batch in range(5):
        deleted_ids = rng.sample(range(40), 8)
        upserts = {
            (doc_id, rng.choice(["v1", "v2"])): (
                rng.choice(["a", None]),
                rng.choice("xy"),
            )
            + (rng.randrange(3),)
            for doc_id in rng.choices(range(30), k=25)
        }
        state = {
            key: value for key, value in state.items() if key[0] not in deleted_ids
        } | upserts
        rows = [
            (doc_id, *group, version, n)
            for (doc_id, version), (*group, n) in upserts.items()
        ]
        assert ledger.apply(
            2 * batch,
            counts(spark, *rows),
            make_doc_ids_df(spark, *deleted_ids, *deleted_ids, None),
        )
        n_docs, n_tokens = Counter(), Counter()
        for (_, version), (*group, n) in state.items():
            n_docs[(*group, version)] += 1
            n_tokens[(*group, version)] += n
        expected_totals.append(
            to_sorted_tuples((*key, n_docs[key], n_tokens[key]) for key in n_docs)
        )
        assert to_sorted_tuples(ledger.totals().collect()) == expected_totals[-1]
    assert to_sorted_tuples(ledger.totals(as_of=3).collect()) == expected_totals[1]


def test_batch_is_applied_exactly_once_despite_failures_and_retries(
    spark, ledger, monkeypatch
):
    def fail_write(*_):
        raise RuntimeError(INJECTED_ERROR_MESSAGE)

    ledger.apply(0, counts(spark, (1, "a", "x", "v", 10), (2, "a", "x", "v", 5)))
    with monkeypatch.context() as patch:
        patch.setattr(token_ledger, "write_folder", fail_write)
        for batch_id in (1, 2):
            with expect_injected_failure():
                ledger.apply(batch_id, counts(spark, (1, "a", "x", "v", 99)))
    assert to_sorted_tuples(ledger.totals().collect()) == [("a", "x", "v", 2, 15)]
    assert ledger.apply(2, deleted=make_doc_ids_df(spark, 1))
    assert not ledger.apply(2, deleted=make_doc_ids_df(spark, 2))
    assert not ledger.apply(0, counts(spark, (1, "a", "x", "v", 10)))
    with pytest.raises(LateBatchError):
        ledger.apply(1, deleted=make_doc_ids_df(spark, 2))
    assert to_sorted_tuples(ledger.totals().collect()) == [("a", "x", "v", 1, 5)]


def test_rollups_handle_duplicates_and_nulls_at_every_level(spark, ledger):
    assert ledger.rollups().collect() == []
    assert ledger.apply(0, counts(spark)) and ledger.totals().collect() == []
    duplicate_rows = [
        (1, "a", "x", "v", 3),
        (1, "a", "x", "v", 7),
        (1, "a", "x", "v", 7),
    ]
    rows_with_nulls = [
        (2, None, "x", "v", None),
        (None, "a", "x", "v", 1),
        (3, "a", "x", None, 1),
    ]
    ledger.apply(1, counts(spark, *duplicate_rows, *rows_with_nulls))
    assert to_sorted_tuples(ledger.rollups().collect()) == to_sorted_tuples(
        [
            ("v", "a", "x", "source_and_lang", 1, 7),
            ("v", None, "x", "source_and_lang", 1, 0),
            ("v", "a", None, "source", 1, 7),
            ("v", None, None, "source", 1, 0),
            ("v", None, "x", "lang", 2, 7),
            ("v", None, None, "all", 2, 7),
        ]
    )


def test_stream_replay_after_checkpoint_loss_is_idempotent(spark, ledger, tmp_path):
    for doc_id in (1, 2):
        input_df = table(
            spark, [(doc_id, "a", "x", "v", 10)], COUNTS_SCHEMA, partitions=1
        )
        input_df.write.parquet(f"{tmp_path}/arrivals", mode="append")
    stream = spark.readStream.load(
        f"{tmp_path}/arrivals", schema=COUNTS_SCHEMA, maxFilesPerTrigger=1
    )
    applied = []
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: applied.append(ledger.apply(batch_id, df))
    )
    for checkpoint in ("first", "lost"):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{tmp_path}/{checkpoint}"
        )
        query.awaitTermination()
    assert applied == [True, True, False, False]
    assert ledger.totals().collect() == [("a", "x", "v", 2, 20)]
