"""Shingle sets, MinHash LSH bands and odd sketches for near-duplicate detection.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which every MinHash sample flips
one bit. Samples that two sets share cancel in the XOR of their sketches, so its population count
depends only on the samples that differ. A few bytes therefore give a precise estimate when
similarity is high.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from bordereau.llm.ragged import lengths_to_offsets, concat_ranges, sums
from bordereau.llm.texts import NON_WHITESPACE_WORD, Words

SIGNATURE_SCHEMA = """struct<
    n_shingles: bigint, fingerprint: binary, bands: array<bigint>, sketch: array<bigint>
>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``threshold``. A pair exactly at the threshold shares no band with probability
    ``(1 - threshold ** band_samples) ** bands``, three in a million by default, and is rejected by
    the sketch filter with probability at most ``sketch_miss``. Both false negative rates drop
    quickly above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_samples: int = 5
    sketch_bits: int = 512
    sketch_miss: float = 1e-6

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.band_samples, self.sketch_bits
        if min(sizes) < 1 or self.sketch_bits % 64 or not 0 < self.threshold <= 1:
            raise ValueError(f"sizes or threshold out of range: {self}")

    @property
    def samples(self) -> int:
        """The number of MinHash samples per text."""
        return self.bands * self.band_samples

    def is_met(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check ``intersection / union >= threshold`` using exact integer arithmetic."""
        threshold = Fraction(str(self.threshold)).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, plus the set offsets.

        A text shorter than ``shingle_words`` yields one shingle. A text with no words yields none.
        """
        words = Words.of(texts, NON_WHITESPACE_WORD)
        hashes = words.hashes()
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        ends = np.repeat(words.bounds[1:], counts)
        shingles = hashes[starts]
        for step in range(1, self.shingle_words):
            extended = _mix64(shingles) + hashes.take(starts + step, mode="clip")
            shingles = np.where(starts + step < ends, extended, shingles)

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(sums(is_first, offsets))

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute a ``SIGNATURE_SCHEMA`` struct for each text.

        It holds the shingle set's size, 128-bit fingerprint, band keys and odd sketch.
        """
        shingles, offsets = self.shingle_sets(texts)
        samples = self._min_hashes(shingles, offsets)
        bands = samples.reshape(len(texts), self.bands, self.band_samples).sum(axis=2)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        fields = {
            "n_shingles": np.diff(offsets),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "bands": _matrix_to_list_array(bands),
            "sketch": _matrix_to_list_array(self._odd_sketches(samples)),
        }
        return pa.record_batch(fields).to_struct_array()

    def estimate(self, differing_bits: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(
            1 - 2 * differing_bits / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            0, 1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias)
        )

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity that passes the sketch filter.

        A pair at the threshold falls below this cutoff with probability at most ``sketch_miss``.
        The number of differing samples is binomial, and each flips two random bits of the XOR.
        """
        fraction_set = np.arange(self.sketch_bits + 1) / self.sketch_bits
        conditional_pmf = (fraction_set == 0).astype(float)
        hamming_pmf = np.zeros_like(conditional_pmf)
        mismatch_pmf = np.ones(1)
        for _ in range(self.samples):
            mismatch_pmf = np.convolve(
                mismatch_pmf, [self.threshold, 1 - self.threshold]
            )
        for probability in mismatch_pmf:
            hamming_pmf += probability * conditional_pmf
            for _ in range(2):
                p_set = conditional_pmf * (1 - fraction_set)
                p_clear = conditional_pmf * fraction_set
                conditional_pmf = np.roll(p_set, 1) + np.roll(p_clear, -1)
        return float(
            self.estimate(np.searchsorted(np.cumsum(hamming_pmf), 1 - self.sketch_miss))
        )

    def _min_hashes(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of MinHash samples per set, rehashing each with its sample number."""
        sample_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = _mix64(sample_ids).astype(np.uint32) | 1
        values = _mix64(shingles).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((self.samples, len(offsets) - 1), np.uint64)
        permuted = np.empty_like(values)
        for sample, multiplier in zip(min_hashes, multipliers, strict=True):
            np.multiply(values, multiplier, out=permuted)
            sample[non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
        return _mix64(np.ascontiguousarray(min_hashes.T) + (sample_ids << 32))

    def _odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        bits = (samples % self.sketch_bits).astype(np.int64)
        bits += self.sketch_bits * np.arange(len(samples))[:, None]
        flips = np.bincount(bits.ravel(), minlength=len(samples) * self.sketch_bits)
        return np.packbits(flips % 2 == 1).view(np.uint64).reshape(len(samples), -1)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))
