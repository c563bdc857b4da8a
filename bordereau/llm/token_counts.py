"""Exact byte-pair encoding (BPE) token counts, computed with vectorized merges.

The pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges the
lowest-ranked pair of every sequence at once; when a sequence has no mergeable pair left, its length
is recorded and it is removed from the array. Normalization and pre-tokenization follow the
tokenizer file and run once per distinct word in a batch. No shuffle is required.

Edge cases: null or empty text has 0 tokens. Long texts are not truncated. A special token in the
text counts as one token, and no special tokens are added. Rows are counted independently.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from bordereau.llm.ragged import lengths_to_offsets, batch_slices, sums
from bordereau.llm.texts import to_binary_array, map_texts, utf8_bytes

# Large slices have fewer distinct words per byte, while small merge arrays fit in the CPU cache.
_SLICE_BYTES = 16 << 20
_MERGE_BYTES = 256 << 10

_NO_MERGE = np.iinfo(np.int32).max

# Possible leading bytes of a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def token_count(text: Column, tokenizer_file: str | Path) -> Column:
    """The number of tokens in each text, for a byte-level BPE in the ``tokenizers`` JSON format.

    The file is read where the job is submitted; its tables travel with the tasks.
    """
    counter = TokenCounter.from_json(Path(tokenizer_file).read_text(encoding="utf-8"))
    return map_texts(text, counter.count, "bigint", _SLICE_BYTES)


@dataclass(frozen=True)
class MergeTable:
    """BPE merges in rank order: ``pairs`` holds packed id pairs, ``results`` the merged ids."""

    pairs: pd.Index
    results: np.ndarray

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the length of each non-empty sequence after applying all merges."""
        final_lengths = np.zeros(len(lengths), np.int64)
        seq_ids = np.arange(len(lengths))
        symbols = symbols.astype(np.int64)
        is_last = np.zeros(len(symbols), bool)
        is_last[lengths_to_offsets(lengths)[1:] - 1] = True
        ranks = self._ranks(symbols, is_last, np.arange(len(symbols)))
        while len(seq_ids):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            active = min_ranks != _NO_MERGE
            final_lengths[seq_ids[~active]] = lengths[~active]

            pair_idx = np.flatnonzero(
                ranks == np.repeat(np.where(active, min_ranks, -1), lengths)
            )
            pair_idx = _drop_overlapping_pairs(pair_idx)
            symbols[pair_idx], is_last[pair_idx] = (
                self.results[ranks[pair_idx]],
                is_last[pair_idx + 1],
            )
            ranks[pair_idx] = -1
            keep_mask = np.repeat(active, lengths)
            keep_mask[pair_idx + 1] = False

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            is_last = is_last[keep_idx]
            seq_ids = seq_ids[active]
            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
            merged_idx = np.flatnonzero(ranks < 0)
            changed_idx = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
            ranks[changed_idx] = self._ranks(symbols, is_last, changed_idx)
        return final_lengths

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index."""
        next_symbols = symbols.take(indices + 1, mode="clip")
        ranks = self.pairs.get_indexer(symbols[indices] << 32 | next_symbols)
        return np.where((ranks < 0) | is_last[indices], _NO_MERGE, ranks).astype(
            np.int32
        )


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in runs of overlapping pairs such as ``aaaa``."""
    order = np.arange(len(indices))
    run_start = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) != 1, order, 0)
    )
    return indices[(order - run_start) % 2 == 0]


@dataclass(frozen=True)
class TokenCounter:
    """The tokenizer components needed to count tokens.

    ``byte_ids`` maps each byte-level character to its id: row 0 within a word, row 1 at its end.
    """

    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    special_tokens: re.Pattern
    byte_ids: np.ndarray
    merges: MergeTable

    @classmethod
    def from_json(cls, tokenizer_json: str) -> "TokenCounter":
        """Load a tokenizer from JSON. Its pre-tokens must not span a space that precedes a word."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        alphabet = ByteLevel.alphabet()
        vocab = model["vocab"]
        suffixes = ["", model.get("end_of_word_suffix") or ""]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported))
            or set(alphabet) - set(vocab)
        ):
            raise ValueError("only plain byte-level BPE tokenizers can be counted")

        byte_ids = np.zeros((2, max(map(ord, alphabet)) + 1), np.int64)
        for character in alphabet:
            byte_ids[:, ord(character)] = [
                vocab[character + suffix] for suffix in suffixes
            ]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = MergeTable(
            pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
            ),
            np.array([vocab[left + right] for left, right in pairs], np.int64),
        )
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        special_tokens = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        tokenizer = Tokenizer.from_str(tokenizer_json)
        return cls(
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            special_tokens,
            byte_ids,
            merges,
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        words, offsets = _split_on_spaces(texts)
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_string())
        counts = np.zeros(len(distinct), np.int32)
        for chunk in batch_slices(np.diff(utf8_bytes(distinct)[1]), _MERGE_BYTES):
            counts[chunk] = self._count_words(
                distinct[chunk].to_numpy(zero_copy_only=False)
            )
        return pa.array(sums(counts[encoded.indices.to_numpy()], offsets))

    def _count_words(self, words: np.ndarray) -> np.ndarray:
        normalize = self.normalizer.normalize_str if self.normalizer else str
        pre_tokenize = self.pre_tokenizer.pre_tokenize_str
        pre_tokens, offsets, n_special = [], [0], []
        for word in words:
            plain_parts = self.special_tokens.split(word)
            for part in plain_parts:
                pre_tokens += [
                    pre_token for pre_token, _ in pre_tokenize(normalize(part))
                ]
            offsets.append(len(pre_tokens))
            n_special.append(len(plain_parts) - 1)

        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        symbols = self.byte_ids[0, code_points]
        last_idx = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_idx] = self.byte_ids[1, code_points[last_idx]]
        return (
            sums(self.merges.surviving_symbols(symbols, lengths), np.array(offsets))
            + n_special
        )


def _split_on_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space followed by a visible character; return words and text offsets."""
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.append(data == ord(" "), False)
    spaces = np.flatnonzero(is_boundary)
    is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data.take(spaces + 1, mode="clip")]
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )
