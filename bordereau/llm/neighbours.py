"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

A router trained on a bounded sample assigns each vector to one partition. A query probes its most
likely partitions, whose vectors are ranked by exact distance. The number of probes needed depends
on the data, so it is tuned: validation queries are answered by brute force over all rows, and the
index probes enough partitions to reach the target recall on them.

Partitions and their queries are both split into chunks, and each task compares one pair of chunks.
This bounds task size under skew, even if a third of all rows hold the same vector. Queries are
never collected to the driver, so there can be any number of them.

Edge cases: a vector is ignored, as query and as candidate, if it is null or all zeros, has a null
or non-finite component, differs from the most common dimension, or has a null id. A query never
matches its own id. Rows are deduplicated by id, keeping the smallest vector. Distance ties go to
the smaller id. A query with fewer than ``k`` candidates gets them all. Other columns are not read.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.llm.learned_partitions import Router, balanced_partition
from bordereau.llm.ragged import lengths_to_offsets
from bordereau.operators.rows import constant_frame, summarize
from bordereau.operators.windows import top_per_group
from bordereau.sources.workspace import materialize

SAMPLE_ROWS = 16_384
TRIAL_QUERIES = 256
CHUNK_ROWS = 4096

_GRAPH_DEGREE = 10
# Approximate number of training examples the router needs per partition.
_EXAMPLES_PER_PARTITION = 32
_DISTANCE_BATCH_SIZE = 1 << 21

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}


@dataclass(frozen=True)
class NeighbourIndex:
    """A partitioned vector index for approximate nearest neighbour search.

    ``rows`` holds the valid vectors with their partition id in ``part``, and ``sizes`` holds the
    row count per partition. ``recall`` is the fraction of the validation queries' true neighbours
    found within ``probes`` partitions.
    """

    rows: DataFrame
    router: Router | None
    sizes: np.ndarray
    probes: int
    recall: float

    def search(
        self, queries: DataFrame, k: int = 10, chunk_rows: int = CHUNK_ROWS
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
        """
        if self.router is None:
            return constant_frame(queries.sparkSession, _RESULT_SCHEMA)
        routed = _filter_valid_vectors(queries, len(self.router.centre)).withColumn(
            "route", self._route(k)
        )
        query_probes = materialize(routed, "routed-queries").withColumn(
            "part", F.explode("route")
        )

        def count_chunks(sizes: np.ndarray) -> Column:
            return F.lit(np.ceil(sizes / chunk_rows).astype(np.int32))[F.col("part")]

        n_row_chunks = count_chunks(self.sizes)
        n_query_chunks = count_chunks(_sizes(query_probes, len(self.sizes)))
        query_cells = _assign_cells(
            query_probes,
            query_chunk=_hash_to_chunk(n_query_chunks),
            row_chunk=_explode_chunks(n_row_chunks),
        )
        index_cells = _assign_cells(
            self.rows,
            query_chunk=_explode_chunks(n_query_chunks),
            row_chunk=_hash_to_chunk(n_row_chunks),
        )

        def rerank(cell_queries: pa.Table, cell_rows: pa.Table) -> pa.Table:
            return _exact_knn(cell_queries, cell_rows, k)

        cell_keys = "part", "query_chunk", "row_chunk"
        candidates = (
            query_cells.groupBy(*cell_keys)
            .cogroup(index_cells.groupBy(*cell_keys))
            .applyInArrow(rerank, _CANDIDATE_SCHEMA)
        )
        return _best(candidates, k)

    def _route(self, k: int) -> Column:
        """Select each query's top ``probes`` partitions, or more if those hold too few rows."""
        router = self.router
        sizes = self.sizes
        probes = self.probes

        @F.arrow_udf("array<int>")
        def route(embeddings: pa.Array) -> pa.Array:
            order = np.argsort(
                -router.scores(_to_matrix(embeddings)), axis=1, kind="stable"
            )
            rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            is_probed = (np.arange(len(sizes)) < probes) | (rows_before <= k)
            offsets = lengths_to_offsets(is_probed.sum(axis=1)).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, order[is_probed].astype(np.int32))

        return route("embedding")


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    partitions: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> NeighbourIndex:
    """Index ``vec_id`` and ``embedding`` so that top-``k`` searches reach about ``target_recall``.

    Collects at most ``sample_rows`` vectors to the driver for training, and ``TRIAL_QUERIES`` more
    for validation. By default the partition count grows with the square root of the row count.
    """
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("width"))
        .count()
    )
    most_common = dim_counts.orderBy(F.desc("count"), "width").first()
    if most_common is None:
        return NeighbourIndex(
            _filter_valid_vectors(vectors), None, np.zeros(0, np.int64), 0, 1.0
        )
    rows = _filter_valid_vectors(vectors, most_common.width)
    sample = rows.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(
        sample_rows + TRIAL_QUERIES
    )
    sample = sample.toArrow().combine_chunks()
    n_validation = min(TRIAL_QUERIES, len(sample) // 4)
    validation = sample[:n_validation]
    train = sample[n_validation : n_validation + sample_rows]

    target_partitions = partitions or math.isqrt(most_common["count"]) // 2
    n_partitions = max(1, min(target_partitions, len(train) // _EXAMPLES_PER_PARTITION))
    graph = _build_knn_graph(vectors.sparkSession, train)
    labels = balanced_partition(graph, n_partitions, seed)
    router = Router.fit(
        _to_matrix(train["embedding"]), np.c_[labels, labels[graph]], n_partitions, seed
    )

    @F.arrow_udf("int")
    def predict_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.scores(_to_matrix(embeddings)).argmax(axis=1), pa.int32()
        )

    indexed = materialize(
        rows.withColumn("part", predict_partition("embedding")), "vector-index"
    )
    exhaustive = NeighbourIndex(
        indexed, router, _sizes(indexed, n_partitions), n_partitions, 1.0
    )
    return (
        _tune_probes(exhaustive, validation, k, target_recall)
        if n_validation
        else exhaustive
    )


def _filter_valid_vectors(vectors: DataFrame, dim: int | None = None) -> DataFrame:
    valid = vectors.selectExpr("CAST(vec_id AS BIGINT)", "embedding").filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('infinity'))"""
    )
    if dim is None:
        return valid
    matching_dim = valid.filter(F.size("embedding") == dim)
    return summarize(matching_dim, ["vec_id"], embedding="min(embedding)")


def _build_knn_graph(spark: SparkSession, sample: pa.Table) -> np.ndarray:
    """Return the row indices of each sample row's nearest neighbours."""
    numbered = pa.table(
        {"vec_id": np.arange(len(sample)), "embedding": sample["embedding"]}
    )
    degree = min(_GRAPH_DEGREE, len(sample) - 1)

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(
                numbered.take(batch["id"]), numbered, degree
            ).to_batches()

    edges = (
        spark.range(len(sample)).mapInArrow(compute_edges, _CANDIDATE_SCHEMA).toArrow()
    )
    return edges.sort_by("query_id")["vec_id"].to_numpy().reshape(len(sample), degree)


def _tune_probes(
    index: NeighbourIndex, queries: pa.Table, k: int, target_recall: float
) -> NeighbourIndex:
    """Choose the fewest probes that reach ``target_recall`` against brute-force ground truth."""
    ground_truth = _best(
        index.rows.mapInArrow(
            partial(_brute_force_search, queries, k), _CANDIDATE_SCHEMA
        ),
        k,
    )
    ground_truth = (
        index.rows.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "part")
        .toArrow()
    )
    queries = queries.sort_by("vec_id")
    scores = index.router.scores(_to_matrix(queries["embedding"]))
    probe_ranks = np.argsort(np.argsort(-scores, axis=1, kind="stable"), axis=1)
    query_indices = np.searchsorted(
        queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    recalls = np.cumsum(
        np.bincount(probe_ranks[query_indices, ground_truth["part"].to_numpy()])
    ) / len(ground_truth)
    last_rank = min(int(np.searchsorted(recalls, target_recall)), len(recalls) - 1)
    return replace(index, probes=last_rank + 1, recall=float(recalls[last_rank]))


def _brute_force_search(
    queries: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _exact_knn(queries, pa.table(batch), k).to_batches()


def _sizes(df: DataFrame, n_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(n_partitions)])


def _hash_to_chunk(n_chunks: Column) -> Column:
    return F.pmod(F.hash("vec_id"), n_chunks)


def _explode_chunks(n_chunks: Column) -> Column:
    return F.explode(F.when(n_chunks > 0, F.sequence(F.lit(0), n_chunks - 1)))


def _assign_cells(df: DataFrame, query_chunk: Column, row_chunk: Column) -> DataFrame:
    chunk_cols = query_chunk.alias("query_chunk"), row_chunk.alias("row_chunk")
    return df.select("part", "vec_id", "embedding", *chunk_cols)


def _best(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], "score, vec_id", k).select(
        *_RESULT_SCHEMA
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )


def _exact_knn(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's exact ``k`` nearest rows, nearest first, excluding its own id.

    A matrix product selects candidates, with a tolerance for rounding error. Their distances are
    then computed directly.
    """
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    results = [(query_ids[:0], row_ids[:0], np.zeros(0))]
    if len(queries) and len(rows):
        query_vectors = _to_matrix(queries["embedding"])
        row_vectors = _to_matrix(rows["embedding"])
        for query_id, query_vector, candidates in zip(
            query_ids,
            query_vectors,
            _iter_candidates(query_vectors, row_vectors, k + 1),
            strict=True,
        ):
            candidates = candidates[row_ids[candidates] != query_id]
            distances = np.sqrt(
                np.square(row_vectors[candidates] - query_vector).sum(axis=1)
            )
            top_k = np.lexsort((row_ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    row_ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    columns = map(np.concatenate, zip(*results, strict=True))
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _iter_candidates(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """For each query, yield row indices guaranteed to include its ``k`` nearest vectors."""
    squared_norms = np.square(vectors).sum(axis=1)
    kth = min(k, len(vectors)) - 1
    for batch in np.array_split(
        queries, math.ceil(len(queries) * len(vectors) / _DISTANCE_BATCH_SIZE)
    ):
        approx_scores = squared_norms - 2 * batch @ vectors.T
        query_error = 1e-12 * np.square(batch).sum(axis=1)
        row_error = 1e-12 * squared_norms
        cutoff = (
            np.partition(approx_scores + row_error, kth, axis=1)[:, kth]
            + 2 * query_error
        )
        yield from map(np.flatnonzero, approx_scores - row_error <= cutoff[:, None])
