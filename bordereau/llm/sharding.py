"""Size-balanced sharding that co-locates similar documents using a k-d tree over metadata.

Each node is split along its widest dimension at the byte-weighted median, until a leaf is the size
of one shard. All medians of a level are found together by refining histograms over a narrow table
of coordinates, so fitting shuffles no rows and collects just one row per node. The documents
themselves are shuffled once. Only built-in Spark functions are used.

Ties along a dimension are broken by text and then by id. Documents with identical text and metadata
therefore share a shard, unless a split falls in a group too large to keep together in balance.

Edge cases: null text counts as 1 byte, like empty text. Null and non-finite metadata sort before
all other values. Documents are never split, so a very large one may leave adjacent shards empty.
Rows with identical id, text and metadata share a shard and get separate slots. Empty input produces
no rows. Other columns pass through, except ``shard`` and ``slot``, which are overwritten.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from bordereau.llm.frames import shuffle_partitions, unique_column_name
from bordereau.operators.joins import broadcast_if_small
from bordereau.sources.tables import replace_table
from bordereau.sources.workspace import materialize

# The tree is embedded in the query plan as a few numbers per node, so its size must be bounded.
MAX_SHARDS = 1 << 20

# A document's split key along a dimension packs its coordinate, text hash and id hash.
_COORDINATE_BITS = 20
_TEXT_BITS = 21
_ID_BITS = 21
_TIE_BITS = _TEXT_BITS + _ID_BITS

_HISTOGRAM_BINS = 4096
# Median tolerances as fractions of a shard: the default, and one to keep identical texts together.
_CUT_SLACK, _GROUP_SLACK = 0.001, 0.01
# Maximum bytes that one task has to sort, regardless of shard size.
_PART_BYTES = 64 << 20


@dataclass(frozen=True)
class _MedianSearch:
    """State of a node's weighted median search along dimension ``axis``.

    The keys from ``low`` to ``high`` total ``weight`` bytes, of which ``wanted`` should go left.
    """

    axis: int
    low: int
    high: int
    weight: int
    wanted: int

    @property
    def cut(self) -> int:
        """The split threshold: the largest key assigned to the left child."""
        return self.high if 2 * self.wanted >= self.weight else self.low - 1

    def is_over(self, tolerance: float, group_tolerance: float) -> bool:
        """Return whether the search has converged to a single key or is within tolerance."""
        same_text = self.low >> _ID_BITS == self.high >> _ID_BITS
        return self.low == self.high or self.weight <= (
            group_tolerance if same_text else tolerance
        )


def stored_size(text_col: str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length plus a separator."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    target_bytes: float = 256 << 20,
    min_shards: int = 1,
    size: Column | None = None,
    content: str = "text",
) -> DataFrame:
    """Add a ``shard`` number and a 0-based ``slot`` within that shard to each document.

    The shard count is derived from ``target_bytes`` and is at least ``min_shards``.
    Numeric ``dimensions`` are min-max scaled; other types are hashed first.
    To shard a manifest without the texts, pass its ``size`` and a digest column as ``content``.
    """
    if not dimensions or target_bytes < 1:
        raise ValueError("sharding needs a dimension and a positive target size")
    point = _point(
        docs, dimensions, stored_size(content) if size is None else size, content
    )
    points = materialize(docs.select(point.alias("point")), "points")
    stats = _compute_global_stats(points, len(dimensions))
    n_shards = max(1, min_shards, math.ceil(stats.bytes / target_bytes))
    if n_shards > MAX_SHARDS:
        raise ValueError(
            f"{n_shards} shards are more than {MAX_SHARDS}; raise the target size"
        )
    shard_bytes = stats.bytes / n_shards
    tolerances = _CUT_SLACK * shard_bytes, max(
        _GROUP_SLACK * shard_bytes, stats.largest
    )

    point_col = unique_column_name(docs, "point")
    tree = _KDTree(stats.spans, n_shards)
    while tree.can_grow():
        tree.grow(points, *tolerances)
    n_buckets = math.ceil(
        max(shard_bytes / _PART_BYTES, 4 * shuffle_partitions(docs) / n_shards)
    )
    sharded = tree.place(docs.withColumn(point_col, point), point_col)
    return _assign_slots(
        sharded, point_col, tree.place(points, "point"), n_buckets
    ).drop(point_col)


def write_shards(sharded: DataFrame, target: str) -> DataFrame:
    """Write the result of :func:`assign_shards` partitioned by shard and return the stored rows."""
    return replace_table(
        sharded.sortWithinPartitions("shard", "slot"), target, ["shard"]
    )


class _KDTree:
    """A k-d tree built level by level. The root is 1; ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, spans: Sequence[Row], n_shards: int):
        self._spans, self._depth = spans, 0
        self._cuts: dict[int, _MedianSearch] = {}
        self._leaf_shards = {1: range(n_shards)}

    def can_grow(self) -> bool:
        """Return whether any leaf still covers more than one shard."""
        return any(len(shards) > 1 for shards in self._leaf_shards.values())

    def grow(self, points: DataFrame, tolerance: float, group_tolerance: float) -> None:
        """Split every multi-shard leaf in two. An odd shard count splits off the median."""
        keyed = points.select(
            _split_keys("point", self._spans).alias("keys"), "point.size"
        )
        # Use a generator so Spark does not recompute the column for each filter on it.
        node_points = keyed.withColumn(
            "node", F.explode(F.array(self._leaf(F.col("keys"))))
        )
        searches = {
            box.node: _init_median_search(box, len(self._leaf_shards[box.node]))
            for box in _collect_bounding_boxes(node_points, len(self._spans))
            if len(self._leaf_shards[box.node]) > 1
        }
        while active := {
            n: s
            for n, s in searches.items()
            if not s.is_over(tolerance, group_tolerance)
        }:
            searches |= _refine_median_searches(node_points, active)
        self._cuts |= searches
        self._depth += 1
        self._leaf_shards = {
            2 * node + side: half
            for node, shards in self._leaf_shards.items()
            for side, half in enumerate(_bisect_shards(shards))
            if half
        }

    def place(self, df: DataFrame, point_col: str) -> DataFrame:
        """Add the ``shard`` of the leaf that contains each row's point."""
        leaf_to_shard = {node: shards[0] for node, shards in self._leaf_shards.items()}
        leaf = self._leaf(_split_keys(point_col, self._spans))
        return df.withColumn(
            "shard", F.get(_node_lookup_array(leaf_to_shard), leaf).cast("int")
        )

    def _leaf(self, keys: Column) -> Column:
        axes = _node_lookup_array(
            {node: search.axis for node, search in self._cuts.items()}
        )
        thresholds = _node_lookup_array(
            {node: search.cut for node, search in self._cuts.items()}
        )

        def descend(node: Column, _level: Column) -> Column:
            goes_right = F.get(keys, F.get(axes, node).cast("int")) > F.get(
                thresholds, node
            )
            return 2 * node + F.when(goes_right, 1).otherwise(0)

        return F.aggregate(F.array_repeat(F.lit(0), self._depth), F.lit(1), descend)


def _bisect_shards(shards: range) -> tuple[range, range]:
    middle = math.ceil(len(shards) / 2)
    return shards[:middle], shards[middle:]


def _point(
    docs: DataFrame, dimensions: Sequence[str | Column], size: Column, content: str
) -> Column:
    """Build a struct of a document's ``size``, dimension ``values`` and tiebreaker (``tie``)."""
    values = []
    for dimension, field in zip(
        dimensions, docs.select(*dimensions).schema, strict=True
    ):
        value = F.col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(field.dataType, NumericType):
            value = F.when(value.isNotNull(), F.xxhash64(value))
        numeric_value = value.cast("double")
        values.append(F.when(F.abs(numeric_value) < math.inf, numeric_value))
    text_bits = F.shiftrightunsigned(F.xxhash64(content), 64 - _TEXT_BITS)
    id_bits = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)
    tiebreaker = F.shiftleft(text_bits, _ID_BITS) + id_bits
    return F.struct(
        size.alias("size"), F.array(*values).alias("values"), tiebreaker.alias("tie")
    )


def _spans(array_col: str, n_dims: int) -> Column:
    """Aggregate the min (``low``) and max (``high``) at each index of an array column."""
    elements = (F.col(array_col)[axis] for axis in range(n_dims))
    spans = (
        F.struct(F.min(col).alias("low"), F.max(col).alias("high")) for col in elements
    )
    return F.array(*spans).alias("spans")


def _compute_global_stats(points: DataFrame, n_dims: int) -> Row:
    return points.agg(
        F.coalesce(F.sum("point.size"), F.lit(0)).alias("bytes"),
        F.coalesce(F.max("point.size"), F.lit(0)).alias("largest"),
        _spans("point.values", n_dims),
    ).first()


def _split_keys(point_col: str, spans: Sequence[Row]) -> Column:
    keys = []
    for axis, (low, high) in enumerate(spans):
        scale = (
            0.0 if low == high else ((1 << _COORDINATE_BITS) - 2) / (high / 2 - low / 2)
        )
        scaled = (F.col(f"{point_col}.values")[axis] / 2 - (low or 0.0) / 2) * scale
        coordinate = F.coalesce(F.floor(scaled) + 1, F.lit(0))
        keys.append(F.shiftleft(coordinate, _TIE_BITS) + F.col(f"{point_col}.tie"))
    return F.array(*keys)


def _node_lookup_array(values: Mapping[int, int]) -> Column:
    """Build an array indexed by node id, null where missing. Spark constant-folds the JSON."""
    dense = [values.get(node) for node in range(max(values, default=0) + 1)]
    return F.from_json(F.lit(json.dumps(dense)), "array<bigint>")


def _collect_bounding_boxes(node_points: DataFrame, n_dims: int) -> list[Row]:
    weight = F.sum("size").alias("weight")
    return node_points.groupBy("node").agg(weight, _spans("keys", n_dims)).collect()


def _init_median_search(box: Row, n_shards: int) -> _MedianSearch:
    widths = [(span.high >> _TIE_BITS) - (span.low >> _TIE_BITS) for span in box.spans]
    axis = widths.index(max(widths))
    left_bytes = max(1, box.weight * math.ceil(n_shards / 2) // n_shards)
    return _MedianSearch(axis, *box.spans[axis], box.weight, left_bytes)


def _refine_median_searches(
    node_points: DataFrame, searches: Mapping[int, _MedianSearch]
) -> dict[int, _MedianSearch]:
    """Narrow each search to the median's bin in a byte-weighted, equal-width histogram."""

    def lookup_state(field: str) -> Column:
        values = {node: getattr(search, field) for node, search in searches.items()}
        return F.get(_node_lookup_array(values), "node")

    key = F.col("key")
    low = lookup_state("low")
    high = lookup_state("high")
    keyed = node_points.select(
        "node", "size", F.get("keys", lookup_state("axis").cast("int")).alias("key")
    )
    bins = (
        keyed.filter(key.between(low, high))
        .groupBy("node", F.floor((key - low) / (high - low + 1) * _HISTOGRAM_BINS))
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.sum("size").alias("weight"),
        )
    )
    prefix_sum = F.sum("weight").over(
        Window.partitionBy("node").orderBy("low")
    ) - F.col("weight")
    state = F.struct(
        "low", "high", "weight", (lookup_state("wanted") - prefix_sum).alias("wanted")
    )
    medians = bins.select("node", state.alias("bin")).filter(
        "bin.wanted BETWEEN 1 AND bin.weight"
    )
    return {
        node: replace(searches[node], **bin_row.asDict())
        for node, bin_row in medians.collect()
    }


def _assign_slots(
    sharded: DataFrame, point_col: str, points: DataFrame, n_buckets: int
) -> DataFrame:
    """Number each shard's rows in pseudo-random order, using hash buckets to bound each sort."""

    def bucket_id(col_name: str) -> Column:
        return F.col("shard").cast("long") * n_buckets + F.pmod(
            F.xxhash64(f"{col_name}.tie"), n_buckets
        )

    bucket_col = unique_column_name(sharded, "part")
    offset_col = unique_column_name(sharded, "start")
    counts = points.groupBy("shard", bucket_id("point").alias(bucket_col)).count()
    prefix_sum = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - F.col("count")
    offsets = materialize(
        counts.select(bucket_col, prefix_sum.alias(offset_col)), "part-starts"
    )
    row_number = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(F.xxhash64(f"{point_col}.tie"))
    )
    joined = sharded.withColumn(bucket_col, bucket_id(point_col)).join(
        broadcast_if_small(offsets), bucket_col, "left"
    )
    return joined.withColumn("slot", F.col(offset_col) + row_number - 1).drop(
        bucket_col, offset_col
    )
