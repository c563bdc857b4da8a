"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

1. Compute signatures in one pass over the texts and deduplicate identical shingle sets.
2. Group sets that share a band into buckets. A small bucket is a single tile, processed by one
   task. Text is joined in for exact comparison only for members that pass the sketch filter.
3. Assign each member of oversized buckets to three random tiles from those buckets. This connects
   a large cluster of near duplicates with work linear in its size.
4. Resolve oversized buckets that still span several components exactly. Prune members with too few
   shingles in other components, such as documents that only share a passage. Compare the rest tile
   by tile, skipping pairs within the largest component.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by their 64-bit
hashes.

Edge cases: a row with no words or a null id matches nothing and is kept. Texts are never truncated.
``doc_id`` identifies a document: repeated rows get the same result, and deduplication keeps one of
them. Empty input gives empty output. Other columns are not read and pass through.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.llm import tiles
from bordereau.llm.minhash import SIGNATURE_SCHEMA, SimilarityConfig
from bordereau.llm.texts import NON_WHITESPACE_WORD, map_texts
from bordereau.operators.components import connected_components
from bordereau.operators.joins import broadcast_if_small
from bordereau.operators.rows import add_columns, summarize
from bordereau.sources.workspace import materialize, temporary_table

TILE_MEMBERS = 256
DEFAULT_SIMILARITY = SimilarityConfig()

# Weight members by shingle count to bound the amount of text in a tile.
_MEMBER_COST = "1 + n_shingles DIV 2000"
_RANDOM_BUCKETS_PER_MEMBER = 3


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` marks
    the document with that id. ``tile_members`` bounds the work per task and does not affect the
    result.
    """
    texts = docs.selectExpr("CAST(doc_id AS BIGINT)", "text")
    signature = map_texts(F.col("text"), config.signatures, SIGNATURE_SCHEMA)
    signatures = texts.select("doc_id", signature.alias("signature")).select(
        "doc_id", "signature.*"
    )
    signatures = materialize(signatures, "signatures")
    shingle_sets = materialize(_distinct_shingle_sets(signatures), "shingle-sets")
    members = materialize(_bucket_members(shingle_sets, tile_members), "bucket-members")
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    texts = texts.join(candidate_ids, "doc_id", "semi").filter(
        F.col("text").rlike(NON_WHITESPACE_WORD)
    )
    with temporary_table(texts.distinct(), "candidate-texts") as candidates:
        components = _cluster_bucket_members(
            members, shingle_sets, candidates, config, tile_members
        )

    set_components = _with_component(shingle_sets, components).select(
        "fingerprint", "component"
    )
    component = "if(doc_id IS NULL, NULL, coalesce(component, doc_id))"
    return signatures.join(set_components, "fingerprint", "left").selectExpr(
        "doc_id",
        "n_shingles",
        f"{component} AS component_id",
        f"doc_id <=> {component} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    clustered = find_near_duplicates(docs, config).filter("doc_id IS NOT NULL")
    doc_flags = summarize(
        clustered, ["doc_id"], kept="bool_or(kept)", repeated="count(*) > 1"
    )
    duplicates = materialize(doc_flags.filter("repeated OR NOT kept"), "duplicates")
    unaffected = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    repeated = docs.join(
        broadcast_if_small(duplicates.filter("kept")), "doc_id", "semi"
    )
    return unaffected.union(repeated.dropDuplicates(["doc_id"])).to(docs.schema)


def _distinct_shingle_sets(signatures: DataFrame) -> DataFrame:
    return summarize(
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL"),
        ["fingerprint", "n_shingles"],
        doc_id="min(doc_id)",
        bands="first(bands)",
        sketch="first(sketch)",
    )


def _bucket_members(shingle_sets: DataFrame, tile_members: int) -> DataFrame:
    """Return the members of each non-singleton LSH bucket, with the bucket's ``n_tiles``.

    Near duplicates collide in most bands, so buckets with identical members are deduplicated,
    keeping the one from the earliest band.
    """
    banded = shingle_sets.selectExpr(
        "doc_id", "n_shingles", "posexplode(bands) AS (band, bucket)"
    )
    buckets = summarize(
        banded,
        ["bucket"],
        band="min(band)",
        size="count(*)",
        roster="bit_xor(xxhash64(doc_id))",
        n_tiles=f"ceil(sum({_MEMBER_COST}) / {tile_members:d})",
    ).filter("size > 1")
    distinct_buckets = summarize(
        buckets, ["roster", "n_tiles"], bucket="min_by(bucket, band)"
    )
    return banded.join(distinct_buckets.drop("roster"), "bucket")


def _cluster_bucket_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    tile_members: int,
) -> DataFrame:
    """Find connected components: a randomized pass finds most edges, an exact pass the rest."""
    edges = _links(
        _assign_random_tiles(members, tile_members), shingle_sets, texts, config
    )
    components = _find_components(edges)
    unresolved = _filter_unresolved_buckets(members.filter("n_tiles > 1"), components)
    if unresolved.isEmpty():
        return components
    candidates = _filter_by_shared_shingles(unresolved, texts, config)
    edges = _links(
        _assign_exhaustive_tiles(candidates, tile_members), shingle_sets, texts, config
    )
    return components if edges.isEmpty() else _find_components(edges.union(components))


def _assign_random_tiles(members: DataFrame, tile_members: int) -> DataFrame:
    """Assign each small bucket to one tile and split oversized buckets into random tiles.

    A member of oversized buckets gets a fixed number of tiles, drawn from its largest buckets.
    These tiles use band 0 so that no pair is skipped as already covered by an earlier band.
    """
    ranked_buckets = summarize(
        members.filter("n_tiles > 1"),
        ["doc_id", "n_shingles"],
        buckets="sort_array(collect_list(struct(n_tiles, bucket)), false).bucket",
    )
    assignments = add_columns(
        ranked_buckets, deal=f"explode(sequence(0, {_RANDOM_BUCKETS_PER_MEMBER - 1}))"
    ).selectExpr(
        "doc_id", "n_shingles", "xxhash64(buckets[deal % size(buckets)], deal) AS pile"
    )
    tile_counts = summarize(
        assignments, ["pile"], n_tiles=f"ceil(sum({_MEMBER_COST}) / {tile_members:d})"
    )
    oversized = assignments.join(materialize(tile_counts, "piles"), "pile").selectExpr(
        "doc_id",
        "n_shingles",
        "0 AS band",
        "xxhash64(pile, pmod(xxhash64(doc_id, pile), n_tiles))",
    )
    small = members.filter("n_tiles = 1").selectExpr(
        "doc_id", "n_shingles", "band", "bucket AS tile"
    )
    return add_columns(
        small.union(oversized), component="doc_id", shareable="n_shingles"
    )


def _filter_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with their ``component``."""
    labelled = _with_component(members, components)
    buckets = summarize(labelled, ["bucket"], mixed="min(component) < max(component)")
    unresolved = materialize(buckets.filter("mixed"), "mixed-buckets")
    return materialize(labelled.join(unresolved, "bucket", "semi"), "unsettled-members")


def _filter_by_shared_shingles(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components to reach the threshold.

    Adds ``shareable``, the number of a member's shingles that also occur in another component.
    """

    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingles, offsets = config.shingle_sets(batch)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )

    shingle_array = map_texts(F.col("text"), compute_shingles, "array<bigint>")
    docs = texts.join(members.select("doc_id", "component").distinct(), "doc_id")
    exploded = docs.select(
        "doc_id", "component", F.explode_outer(shingle_array).alias("shingle")
    )
    cross_component = summarize(
        exploded, ["shingle"], mixed="min(component) < max(component)"
    ).filter("mixed")
    shared = exploded.join(
        materialize(cross_component, "shared-shingles"), "shingle", "semi"
    )
    with_counts = members.join(
        summarize(shared, ["doc_id"], shareable="count(*)"), "doc_id"
    )
    candidates = with_counts.filter(
        config.is_met(F.col("shareable"), F.col("n_shingles"))
    )
    return materialize(candidates, "hopeful-members")


def _assign_exhaustive_tiles(members: DataFrame, tile_members: int) -> DataFrame:
    """Assign tiles that cover every pair in a bucket, except those within its largest component.

    Members outside the largest component fill the bucket's first chunks, and that component fills
    the rest. A tile is a pair of chunks, at least one of them from outside the largest component.
    """
    component_costs = summarize(
        members, ["bucket", "component"], load=f"sum({_MEMBER_COST})"
    )
    plans = summarize(
        component_costs,
        ["bucket"],
        main="max_by(component, load)",
        main_chunks=f"ceil(max(load) / {tile_members:d})",
        outside_chunks=f"ceil((sum(load) - max(load)) / {tile_members:d})",
    )
    chunked = add_columns(
        members.join(
            materialize(plans.filter("outside_chunks > 0"), "tile-plans"), "bucket"
        ),
        chunk="""if(component = main,
            outside_chunks + pmod(xxhash64(doc_id), main_chunks),
            pmod(xxhash64(doc_id), outside_chunks))""",
        other="explode(sequence(0, outside_chunks + if(component = main, 0, main_chunks) - 1))",
    )
    tile = "xxhash64(bucket, least(chunk, other), greatest(chunk, other))"
    return add_columns(chunked.filter("chunk != other"), tile=tile)


def _links(
    assignments: DataFrame,
    shingle_sets: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return enough verified edges to connect all matching pairs within the tiles."""
    members = assignments.select("tile", "band", "doc_id", "component", "shareable")
    with_sketches = _repartition_by_tile(
        members.join(shingle_sets.drop("fingerprint"), "doc_id")
    )
    candidates = with_sketches.mapInArrow(
        partial(tiles.screen, config), with_sketches.schema
    )
    with_texts = _repartition_by_tile(candidates.join(texts, "doc_id"))
    edges = with_texts.mapInArrow(partial(tiles.confirm, config), "a bigint, b bigint")
    return materialize(edges, "links")


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _find_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in ``edges`` with the smallest id in its connected ``component``."""
    labels = connected_components(edges).toDF("doc_id", "label")
    min_ids = materialize(
        summarize(labels, ["label"], component="min(doc_id)"), "smallest-ids"
    )
    return materialize(labels.join(min_ids, "label").drop("label"), "components")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))
