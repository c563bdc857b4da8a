"""End-to-end pipeline tests with one injected case per stage. The toxic word is made up."""

from collections import Counter

import corpus_pipeline
from tests.books import write_rows
from tests.llm.corpora import BENCHMARK, DOCUMENTS, LABELS, random_text

OUTPUT_SCHEMA = {**DOCUMENTS, "score": "string", "kept": "string"}


def write_corpus(corpus_dir, documents=(), labels=(), benchmark=()):
    write_rows(corpus_dir / "documents.parquet", documents, OUTPUT_SCHEMA)
    write_rows(corpus_dir / "labels.parquet", labels, LABELS)
    write_rows(corpus_dir / "benchmark.parquet", benchmark, BENCHMARK)
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch, stored_tables
):
    def make_text(seed, middle=""):
        prefix, suffix = (
            random_text(s, 20, vocabulary=200) for s in (seed, seed + 5000)
        )
        return f"{prefix} {middle} {suffix}"

    benchmark_text = random_text(9999, 12)
    clean = {i: make_text(i) for i in range(150)} | {
        150: None,
        151: "",
        152: random_text(1, 50_000),
    }
    toxic = {i: make_text(i, "grumblewort") for i in range(200, 240)}
    injected = {
        300: clean[0],
        301: f"{clean[1]} w1",
        302: make_text(302, benchmark_text),
    }
    rows = [
        (doc_id, text, None, None if doc_id == 152 else "small", "mine", "mine")
        for doc_id, text in (clean | toxic | injected).items()
    ]
    labels = [(i, int(i in toxic)) for i in range(0, 240, 2)]
    corpus_dir = write_corpus(tmp_path, [*rows, rows[5]], labels, [(1, benchmark_text)])
    monkeypatch.setattr(corpus_pipeline, "SHARDS", 2)

    result_df = corpus_pipeline.run(spark, corpus_dir)
    rows = result_df.collect()
    assert stored_tables() == ["sharding"]
    assert result_df.columns == [*OUTPUT_SCHEMA, "shard", "slot"]
    copy_counts = Counter(row.doc_id for row in rows if row.source == "small")
    assert copy_counts == dict.fromkeys(range(152), 3)
    assert all(
        row.text == clean[row.doc_id] and row.score == row.kept == "mine"
        for row in rows
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
