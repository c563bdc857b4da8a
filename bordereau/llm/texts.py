"""Helpers for running numpy code over a text column in batches of bounded byte size."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from bordereau.llm.ragged import lengths_to_offsets, batch_slices

SLICE_BYTES = 1 << 20

# Matches a run of any characters except ASCII whitespace.
NON_WHITESPACE_WORD = r"[^\x20\x09-\x0D]+"
# Matches a run of lowercase ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to whole texts in batches of about ``batch_bytes``. Nulls are passed as ''."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in _iter_text_batches(texts, batch_bytes)]
        )

    return apply_in_batches(F.coalesce(text.cast("string"), F.lit("")))


def text_digest() -> Column:
    """Return a 128-bit digest of ``text`` for use as a join key. Null is hashed as empty text."""
    return F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def _iter_text_batches(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    for batch_slice in batch_slices(pc.binary_length(texts).to_numpy(), batch_bytes):
        yield texts[batch_slice]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text ``i`` has the words ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, pattern: str) -> "Words":
        """Lowercase A-Z and tokenize into runs of the bytes that ``pattern`` matches."""
        data, text_offsets = utf8_bytes(texts)
        lowered = np.insert(data, text_offsets[1:], ord(" ")).tobytes().lower()
        word_regex = re.compile(pattern.encode())
        lookup_table = bytes(
            bool(word_regex.match(bytes([byte]))) for byte in range(256)
        )
        in_word = np.frombuffer(lowered.translate(lookup_table), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        values = to_binary_array(
            np.frombuffer(lowered, np.uint8)[in_word], lengths_to_offsets(ends - starts)
        )
        return cls(
            values, np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        encoded = self.values.dictionary_encode()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]
