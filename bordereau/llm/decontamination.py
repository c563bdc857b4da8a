"""Detect and remove benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array
per shard. Every suffix of every benchmark item is binary-searched in every shard, which yields its
exact matches with their lengths and positions. No text is shuffled. The benchmark is sent to the
tasks in size-bounded blocks, with one corpus scan per block.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
qualifies if it is at least ``window`` words long or covers the whole of a shorter item.

Edge cases: null and empty texts have no words, so such documents are clean and such items match
nothing. A text larger than the shard size gets its own shard. Items with the same ID are treated as
one, and a null ID is read as ''. Each corpus row is reported and filtered based on its own text,
even if its ID is null or duplicated. With an empty benchmark, every document is clean.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bordereau.llm.ragged import lengths_to_offsets, batch_slices, run_offsets
from bordereau.llm.suffix_array import SENTINEL, Matches, SuffixArray
from bordereau.llm.texts import ALPHANUMERIC_WORD, Words, map_texts, text_digest
from bordereau.operators.rows import summarize, union_all
from bordereau.sources.workspace import materialize

WINDOW = 10
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 2 << 20

# Number of match occurrences held in memory at once.
_OCCURRENCE_BATCH_SIZE = 1 << 20

_CONTAMINATION_SCHEMA = """struct<
    n_words: bigint, longest_match: bigint, hit_words: array<int>, item_ids: array<string>
>"""
_LONGEST_MATCH_SCHEMA = (
    "item_id string, item_word bigint, length bigint, doc_id bigint, doc_word bigint"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``doc_id`` and benchmark overlap of each row of ``docs``.

    ``n_words`` is the word count, ``hit_words`` lists the zero-based positions of matched words,
    ``longest_match`` is measured in words, and ``item_ids`` lists matched items, sorted as strings.
    """
    block_results = (
        docs.select(
            "doc_id",
            text_digest().alias("digest"),
            F.inline(F.array(_contamination_column(block))),
        )
        for block in _iter_benchmark_blocks(benchmark, window, block_bytes)
    )
    merged_df = reduce(_merge_contamination, block_results).drop("digest")
    return merged_df.withColumn("item_ids", F.sort_array(F.array_distinct("item_ids")))


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` with no qualifying match, preserving all columns."""
    for block_idx, block in enumerate(
        _iter_benchmark_blocks(benchmark, window, block_bytes)
    ):
        if block_idx:
            docs = materialize(docs, "partly-decontaminated")
        docs = docs.filter(_contamination_column(block)["longest_match"] == 0)
    return docs


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the longest corpus match for each benchmark item suffix with a qualifying match.

    Each match spans ``length`` words, starting at position ``item_word`` in ``item_id`` and at
    ``doc_word`` in ``doc_id``. Ties are broken by the lowest document ID, then position.
    """
    texts_df = docs.selectExpr("CAST(doc_id AS BIGINT)", "coalesce(text, '') AS text")
    block_results = [
        texts_df.mapInArrow(
            partial(_longest_matches_per_shard, block), _LONGEST_MATCH_SCHEMA
        )
        for block in _iter_benchmark_blocks(benchmark, window, block_bytes)
    ]
    best_expr = "min(struct(-length AS shortfall, doc_id, doc_word))"
    return summarize(
        union_all(block_results), ["item_id", "item_word"], best=best_expr
    ).selectExpr(
        "item_id",
        "item_word",
        "-best.shortfall AS length",
        "best.doc_id",
        "best.doc_word",
    )


@dataclass(frozen=True)
class _Passages:
    """Texts encoded as one token ID array, each sentinel-terminated, with offsets in ``bounds``."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pa.Array) -> "_Passages":
        """Encode words as token IDs. Out-of-vocabulary words cannot match, so become sentinels."""
        token_ids = (
            pc.index_in(words.values, vocabulary).fill_null(SENTINEL - 1).to_numpy() + 1
        )
        return cls(
            np.insert(token_ids, words.bounds[1:], SENTINEL),
            lengths_to_offsets(words.counts + 1),
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its offset within that text."""
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return text_indices, positions - self.bounds[text_indices]


class _BenchmarkBlock:
    """A block of encoded benchmark items, with the minimum match length for each item."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC_WORD)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.values.unique()
        self.items = _Passages.of(words, self.vocabulary)
        self.least_length = np.minimum(words.counts, window)

    def search(self, texts: pa.Array) -> tuple[_Passages, SuffixArray, Matches]:
        """Build a suffix array over a shard of training texts and find the qualifying matches."""
        shard = _Passages.of(Words.of(texts, ALPHANUMERIC_WORD), self.vocabulary)
        index = SuffixArray(shard.symbols)
        matches = index.search(self.items.symbols)
        item_indices, _ = self.items.locate(matches.start)
        return (
            shard,
            index,
            matches.select(matches.length >= self.least_length[item_indices]),
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    if window < 1:
        raise ValueError("a window is at least one word long")
    items_df = benchmark.selectExpr(
        "coalesce(CAST(item_id AS STRING), '') AS item_id", "coalesce(text, '') AS text"
    )
    total_bytes = items_df.selectExpr(
        "sum(octet_length(item_id) + octet_length(text))"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_idx in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        )
        yield _BenchmarkBlock(block_df.distinct().toArrow(), window)


def _contamination_column(block: _BenchmarkBlock) -> Column:
    return map_texts(
        F.col("text"), partial(_scan_shard, block), _CONTAMINATION_SCHEMA, SHARD_BYTES
    )


def _merge_contamination(found: DataFrame, more: DataFrame) -> DataFrame:
    """Merge in another block's results, materializing only one row per contaminated text."""
    matched_df = more.filter("longest_match > 0").selectExpr(
        "digest", "struct(longest_match, hit_words, item_ids) AS more"
    )
    merged_cols = {
        "longest_match": F.greatest("longest_match", "more.longest_match")
    } | {
        name: F.sort_array(F.coalesce(F.array_union(name, f"more.{name}"), name))
        for name in ("hit_words", "item_ids")
    }
    joined_df = found.join(
        materialize(matched_df.distinct(), "quoting-texts"), "digest", "left"
    )
    return joined_df.withColumns(merged_cols).select(*found.columns)


def _scan_shard(block: _BenchmarkBlock, texts: pa.Array) -> pa.Array:
    shard, index, matches = block.search(texts)

    max_lengths = np.zeros(len(shard.symbols), np.int64)
    for positions, lengths in _iter_occurrences(index, matches, matches.length):
        np.maximum.at(max_lengths, positions, lengths)
    all_positions = np.arange(len(max_lengths))
    hits = np.flatnonzero(
        np.maximum.accumulate(all_positions + max_lengths) > all_positions
    )
    hit_docs, hit_words = shard.locate(hits)

    pair_keys = np.zeros(0, np.int64)
    for positions, item_indices in _iter_occurrences(
        index, matches, block.items.locate(matches.start)[0]
    ):
        pair_keys = np.union1d(
            pair_keys, shard.locate(positions)[0] * len(block.item_ids) + item_indices
        )
    matched_docs, matched_items = np.divmod(pair_keys, len(block.item_ids))

    def group_by_document(doc_indices: np.ndarray, values: pa.Array) -> pa.Array:
        offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    fields = {
        "n_words": np.diff(shard.bounds) - 1,
        "longest_match": np.maximum.reduceat(max_lengths, shard.bounds[:-1]),
        "hit_words": group_by_document(hit_docs, pa.array(hit_words, pa.int32())),
        "item_ids": group_by_document(matched_docs, block.item_ids.take(matched_items)),
    }
    return pa.record_batch(fields).to_struct_array()


def _iter_occurrences(
    index: SuffixArray, matches: Matches, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of match positions and labels, deduplicated by suffix range and label."""
    _, unique_indices = np.unique(
        [matches.low, matches.high, labels], axis=1, return_index=True
    )
    matches = matches.select(unique_indices)
    labels = labels[unique_indices]
    counts = matches.high - matches.low
    for batch in batch_slices(counts, _OCCURRENCE_BATCH_SIZE):
        yield index.positions(matches.select(batch)), np.repeat(
            labels[batch], counts[batch]
        )


def _longest_matches_per_shard(
    block: _BenchmarkBlock, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_slice in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), SHARD_BYTES
        ):
            docs = batch[shard_slice].sort_by("doc_id")
            shard, index, matches = block.search(docs["text"])
            matches = matches.select(np.argsort(matches.start, kind="stable"))
            longest = matches.select(run_offsets(matches.start)[1:] - 1)
            ranges = zip(longest.low, longest.high, strict=True)
            min_positions = np.array(
                [index.order[low:high].min() for low, high in ranges], np.int64
            )
            item_indices, item_offsets = block.items.locate(longest.start)
            doc_indices, doc_offsets = shard.locate(min_positions)
            yield pa.record_batch(
                {
                    "item_id": block.item_ids.take(item_indices),
                    "item_word": item_offsets,
                    "length": longest.length,
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "doc_word": doc_offsets,
                }
            )
