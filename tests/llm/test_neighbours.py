"""Tests for nearest-neighbour search against a brute-force reference."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bordereau.llm import queries
from bordereau.llm.learned_partitions import balanced_partition
from bordereau.llm.neighbours import build_index
from tests.comparing import assert_same_rows
from tests.llm.corpora import with_clashing_columns


def create_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [{"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def brute_force_neighbours(points, query_ids, k=10):
    neighbours = []
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        top_k = [int(i) for i in np.argsort(distances, kind="stable") if i != query_id][
            :k
        ]
        neighbours += [
            (query_id, rank, i, float(distances[i])) for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def compute_recall(actual, expected):
    return len({row[0::2] for row in actual} & {row[0::2] for row in expected}) / len(
        expected
    )


def make_clustered_points(count):
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 16))[np.arange(count) % 40] * 3 + rng.normal(
        size=(count, 16)
    )


def test_graph_partitions_are_balanced_with_small_edge_cut():
    edges = brute_force_neighbours(make_clustered_points(800), range(800))
    neighbours = np.array([vec_id for _, _, vec_id, _ in edges]).reshape(-1, 10)
    partition_ids = balanced_partition(neighbours, 5, seed=0)
    assert np.bincount(partition_ids) == pytest.approx([160] * 5, rel=0.1)
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.9


def test_clustered_vectors_need_few_probes(spark):
    points = make_clustered_points(4000)
    df = create_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(df, sample_rows=2000)
    actual = index.search(df.filter("vec_id % 51 = 0")).collect()
    assert index.sizes.sum() == 4000 and index.probes <= len(index.sizes) / 5
    assert (
        compute_recall(actual, brute_force_neighbours(points, range(0, 4000, 51)))
        >= 0.95
    )


def test_breaks_ties_by_smallest_id_with_many_duplicate_vectors(spark):
    points = make_clustered_points(600)
    points[::3] = points[0]
    df = create_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(df)
    result_df = replace(index, probes=len(index.sizes)).search(
        df.filter("vec_id < 70"), chunk_rows=40
    )
    assert_same_rows(result_df.collect(), brute_force_neighbours(points, range(70)))


def test_ignores_invalid_vectors(spark):
    valid = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [3.0, 5.0]), (3, [0.0, 1e30])]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = create_vectors_df(spark, [*valid, *enumerate(invalid, 4), (None, [1.0, 1.0])])
    df = with_clashing_columns(df, "part", "score", "rank")
    assert_same_rows(
        build_index(df).search(df).collect(),
        [(1, 1, 2, 5.0), (1, 2, 3, 1e30), (2, 1, 1, 5.0), (2, 2, 3, 1e30)]
        + [(3, 1, 1, 1e30), (3, 2, 2, 1e30)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    assert (
        build_index(create_vectors_df(spark, rows))
        .search(create_vectors_df(spark, rows))
        .collect()
        == []
    )


def test_recall_on_sample_embeddings(spark, large_book):
    table = pq.read_table(f"{large_book}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_neighbours(
        np.array(table["embedding"].to_pylist()), range(0, len(table), 100)
    )
    actual = queries.nearest_neighbours(spark, large_book).collect()
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
