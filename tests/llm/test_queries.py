"""Tests for the built-in queries and the pipeline on sample data, edge cases and empty tables."""

import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from candlemill.llm import queries, statements
from candlemill.llm.tables import COLUMNS
from tests.comparing import assert_same_rows, run_sql
from tests.conftest import sample_folder
from tests.llm import brute_force
from tests.llm.corpus import preserves_clashing_columns, with_clashing_columns

EXPECTED_SQL = {
    queries.url_verdicts: statements.LONGEST_SITE_RULE,
    queries.rule_verdicts: statements.TEXT_COUNTS,
    queries.similar_documents: statements.SIMILARITY_COMPONENTS,
    queries.benchmark_overlap: statements.BENCHMARK_HITS,
}
# Synthetic rows appended to the sample data.
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -n, "text": text}
        for n, text in enumerate([None, "", "A b", "a B"], 1)
    ],
    "benchmark": [{"item_id": -1}, {"item_id": -2, "text": "A, b!"}],
    "pages": [
        {"page_id": -1},
        {"page_id": -2, "url": "org/"},
        {"page_id": -3, "url": "x://ORG/"},
    ],
    "labels": [{"doc_id": -1}],
}


def copy_sample_data(output_dir, transform):
    for name in COLUMNS:
        table = pq.read_table(f"{sample_folder('sf0.001')}/{name}.parquet")
        pq.write_table(transform(name, table), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    def append_edge_case_rows(name, table):
        return pa.concat_tables(
            [table, pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)]
        )

    return copy_sample_data(tmp_path_factory.mktemp("corpus"), append_edge_case_rows)


def read_texts(data_dir, table_name="documents"):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_sql(spark, corpus, query):
    expected = run_sql(EXPECTED_SQL[query], corpus)
    assert_same_rows(query(spark, corpus).select(expected.schema.names), expected)


def test_repeated_bytes_match_brute_force(spark, corpus):
    expected = []
    for doc_id, spans, kept_bytes in brute_force.repeats(read_texts(corpus), 50):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(queries.repeated_bytes(spark, corpus).collect()) == sorted(expected)


@pytest.mark.parametrize(
    "query, label, fold, least_accuracy",
    [
        (queries.quality_scores, "quality", (5, 0), 0.97),
        (queries.toxicity_scores, "toxic", (4, 2), 0.92),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, query, label, fold, least_accuracy
):
    data_dir = sample_folder("sf0.01")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]
    )
    scores = query(spark, data_dir).orderBy("doc_id").toPandas()
    labeled_scores = labels.merge(scores)
    assert labeled_scores.held_out.equals(held_out)
    assert (labeled_scores.predicted == labeled_scores[label])[
        held_out
    ].mean() >= least_accuracy

    labels.loc[held_out, label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    retrained_scores = query(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    assert list(retrained_scores.score) == pytest.approx(list(scores.score), abs=1e-6)


def test_each_pipeline_stage_produces_expected_output(spark, corpus, tmp_path):
    docs = with_clashing_columns(spark.read.parquet(f"{corpus}/documents.parquet"))
    docs = docs.union(docs.where("doc_id IN (-1, 7)"))
    input_dtypes = docs.dtypes
    snapshots = [docs.collect()]
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs, corpus).write.parquet(path := str(tmp_path / name))
        docs = spark.read.parquet(path)
        assert docs.drop("copy", "shuffle_key").dtypes == input_dtypes
        snapshots.append(docs.collect())
    assert preserves_clashing_columns(snapshots[-1])
    raw, non_toxic, doc_deduped, span_deduped, decontaminated, mixed = (
        [row[:2] for row in rows] for rows in snapshots
    )

    labels = (
        pq.read_table(f"{corpus}/labels.parquet").to_pandas().set_index("doc_id").toxic
    )
    is_dropped = labels.index.isin(dict(raw).keys() - dict(non_toxic).keys())
    assert (
        is_dropped[labels == 1].mean() >= 0.7 and is_dropped[labels == 0].mean() <= 0.03
    )
    component_ids = {
        component for _, _, component, _ in brute_force.jaccard(non_toxic, 5, 0.8)
    }
    assert sorted(doc_id for doc_id, _ in doc_deduped) == sorted(component_ids) and len(
        component_ids
    ) < len(non_toxic)
    repeats = brute_force.repeats(doc_deduped, 50)
    trimmed = {
        doc_id: kept_bytes.decode(errors="ignore")
        for doc_id, spans, kept_bytes in repeats
        if spans
    }
    unchanged = {doc_id: text for doc_id, text in doc_deduped if doc_id not in trimmed}
    assert trimmed and dict(span_deduped) == unchanged | {
        doc_id: text for doc_id, text in trimmed.items() if text.strip()
    }
    benchmark = read_texts(corpus, "benchmark")
    uncontaminated_ids = [
        doc_id
        for doc_id, _, n_hit, _ in brute_force.contamination(
            span_deduped, benchmark, 10
        )
        if not n_hit
    ]
    assert sorted(
        doc_id for doc_id, _ in set(decontaminated) & set(span_deduped)
    ) == sorted(uncontaminated_ids)
    assert not any(
        n_hit
        for _, _, n_hit, _ in brute_force.contamination(decontaminated, benchmark, 10)
    )
    assert set(mixed) < set(decontaminated) and len(mixed) > len(set(mixed))


def test_pipeline_handles_empty_tables(spark, tmp_path):
    data_dir = copy_sample_data(tmp_path, lambda _, table: table.slice(0, 0))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
