"""Tests that shards are balanced, clustered by metadata and numbered contiguously."""

import re
import zlib

import pyarrow.parquet as pq
import pytest

from bordereau.llm import queries
from bordereau.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, with_clashing_columns
from tests.plans import explain


def assert_contiguous_slots(pdf):
    for _, slots in pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_reach_target_size_with_skewed_data(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, repeat('c', 50), rpad(id, 5 + id % 90, 'x')) AS text",
        "if(id % 3 = 0, 3000, id) AS day",
        "7 AS constant",
    )
    sharded_df = assign_shards(docs, ["constant", "day"], target_bytes=62_000)
    assert not re.search("Python|Pandas|Arrow", explain(sharded_df))
    pdf = sharded_df.selectExpr("*", "length(text) + 1 AS size").toPandas()
    aggregations = {
        "size": ("size", "sum"),
        "low": ("day", "min"),
        "high": ("day", "max"),
    }
    shard_stats = pdf.groupby("shard").agg(**aggregations)
    assert sorted(pdf.doc_id) == list(range(6000))
    assert list(shard_stats.index) == [0, 1, 2, 3, 4]
    assert list(shard_stats["size"]) == pytest.approx(
        [pdf["size"].sum() / 5] * 5, rel=0.01
    )
    assert (shard_stats.high.to_numpy()[:-1] <= shard_stats.low.to_numpy()[1:]).all()
    assert_contiguous_slots(pdf)


def test_splits_along_widest_dimension(spark):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id", "'' AS text", "id % 20 AS x", "id DIV 20 AS y"
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], min_shards=4)
    quadrants = (
        sharded_df.selectExpr("shard", "x DIV 10", "y DIV 10").distinct().collect()
    )
    assert_same_rows(quadrants, [(0, 0, 0), (1, 0, 1), (2, 1, 0), (3, 1, 1)])


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    rows = [
        (None, None),
        (1, ""),
        (2, "twice", "en"),
        (2, "twice", "en"),
        (3, "é" * 10**6, "fr"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "_point", "_node", "size", "shard", "slot"
    )
    docs = docs.selectExpr(
        "*", "array(double('nan'), double('-inf'), 1e308, -1e308)[doc_id] AS x"
    )
    result_df = write_shards(
        assign_shards(docs, ["lang", "source", "x"], min_shards=4), str(tmp_path)
    )
    expected_df = docs.drop("shard", "slot")
    assert_same_rows(
        result_df.select(expected_df.columns).collect(), expected_df.collect()
    )
    assert_contiguous_slots(result_df.toPandas())


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), ["lang"], min_shards=2).collect() == []


def test_splits_sample_corpus_into_sixteen_balanced_shards(spark, sample_book):
    pdf = queries.shard_documents(spark, sample_book).toPandas()
    docs = pq.read_table(f"{sample_book}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        pdf[["doc_id", "size", "text_crc32"]].to_numpy().tolist(), expected
    )
    sizes = pdf.groupby("shard")["size"].sum()
    assert list(sizes) == pytest.approx([sizes.mean()] * 16, abs=int(pdf["size"].max()))
    assert_contiguous_slots(pdf)
