"""Text shingling, MinHash signatures and LSH band buckets."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_count,
    lit,
    shiftrightunsigned,
)

# Bits of each MinHash value stored in a signature (Li and König, "b-Bit Minwise Hashing", 2010).
_BITS_PER_HASH = 4
_HASHES_PER_LONG = 64 // _BITS_PER_HASH
_LOW_BIT_MASK = 0x1111111111111111

# Probability that the signature filter rejects a pair exactly at the similarity threshold.
_FALSE_NEGATIVE_RATE = 1e-6

_SHINGLES_PER_BATCH = 256
_SHINGLES_PER_MATMUL = 4096
_SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("signature", pa.list_(pa.int64())),
        ("buckets", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    A text's shingle set contains its distinct runs of ``shingle_words`` words, as 64-bit hashes. Words
    are split on ASCII whitespace, and only A to Z are lowercased. A shorter text yields one shingle, and
    a null or blank text yields none. Two sets are near-duplicates if their Jaccard similarity is at
    least ``min_percent`` percent.

    A pair with similarity s shares no bucket with probability ``(1 - s ** rows_per_band) ** bands``.
    With the defaults, that is about 2e-6 at the threshold and 5e-9 at s = 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    rows_per_band: int = 5
    seed: int = 1

    def shingles(self, text: Column) -> Column:
        """Return a text's shingle set as a sorted array of longs."""

        @arrow_udf("array<long>")
        def shingles_udf(texts: pa.Array) -> pa.Array:
            shingle_sets = [
                self._shingle_set(text.as_py()).view(np.int64) for text in texts
            ]
            return pa.array(shingle_sets, pa.list_(pa.int64()))

        return shingles_udf(text.cast("binary"))

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's size, 128-bit ``digest``, ``signature`` and LSH ``buckets``."""

        @arrow_udf(
            "n_shingles long, digest binary, signature array<long>, buckets array<long>"
        )
        def sketch_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._sketch(self._shingle_set(text.as_py())) for text in texts],
                _SKETCH_TYPE,
            )

        return sketch_udf(text.cast("binary"))

    def disagreements(self, left: Column, right: Column) -> Column:
        """Count the MinHash values that differ between two signatures."""
        n_mismatches = lit(0)
        for index in range(self._signature_longs):
            diff_bits = left[index].bitwiseXOR(right[index])
            for shift in (1, 2):
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, shift))
            n_mismatches += bit_count(diff_bits.bitwiseAND(_LOW_BIT_MASK))
        return n_mismatches

    @cached_property
    def most_disagreements(self) -> int:
        """Maximum signature mismatches allowed for near-duplicates: an upper quantile of the binomial distribution."""
        n = self._n_hashes
        p = (1 - self.min_percent / 100) * (1 - 2**-_BITS_PER_HASH)
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            (
                k
                for k, probability in enumerate(cdf)
                if probability >= 1 - _FALSE_NEGATIVE_RATE
            ),
            n,
        )

    def similar(self, left: Column, right: Column) -> Column:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = F.size(array_intersect(left, right)).cast("long")
        return self._enough(
            intersection_size, F.size(left).cast("long") + F.size(right)
        )

    def agreeing_in_block(
        self, left_signatures: pa.Array, right_signatures: pa.Array
    ) -> np.ndarray:
        """Return a boolean matrix marking the signature pairs within the mismatch limit."""
        sides = left_signatures, right_signatures
        left, right = (
            side.flatten().to_numpy().view(np.uint64).reshape(len(side), -1)
            for side in sides
        )
        n_mismatches = np.zeros((len(left), len(right)), np.int32)
        for left_bits, right_bits in zip(left.T, right.T):
            diff_bits = left_bits[:, None] ^ right_bits
            for shift in (1, 2):
                diff_bits |= diff_bits >> shift
            n_mismatches += np.bitwise_count(diff_bits & _LOW_BIT_MASK)
        return n_mismatches <= self.most_disagreements

    def similar_in_block(self, left_sets: pa.Array, right_sets: pa.Array) -> np.ndarray:
        """Return a boolean matrix marking the shingle set pairs whose exact Jaccard similarity meets the threshold.

        Intersection sizes are the product of the two sides' incidence matrices over their common shingles.
        """
        common_shingles = np.intersect1d(left_sets.flatten(), right_sets.flatten())
        intersection_sizes = np.zeros((len(left_sets), len(right_sets)))
        for start in range(0, len(common_shingles), _SHINGLES_PER_MATMUL):
            batch = pa.array(common_shingles[start : start + _SHINGLES_PER_MATMUL])
            intersection_sizes += (
                _build_incidence_matrix(left_sets, batch)
                @ _build_incidence_matrix(right_sets, batch).T
            )
        set_sizes = [
            side.value_lengths().to_numpy().astype(np.int64)
            for side in (left_sets, right_sets)
        ]
        return self._enough(intersection_sizes, np.add.outer(*set_sizes))

    def _enough(self, intersection_size, summed_sizes):
        return (
            100 + self.min_percent
        ) * intersection_size >= self.min_percent * summed_sizes

    @property
    def _n_hashes(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def _signature_longs(self) -> int:
        return math.ceil(self._n_hashes / _HASHES_PER_LONG)

    @cached_property
    def _coefficients(self) -> list[np.ndarray]:
        """Random odd 64-bit coefficients: one per word of a shingle, then three per hash function."""
        rng = np.random.default_rng(self.seed)
        sizes = (self.shingle_words, *[self._n_hashes] * 3)
        return [rng.integers(2**64, size=size, dtype=np.uint64) | 1 for size in sizes]

    def _shingle_set(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return hashes
        shingles = np.sort(np.correlate(hashes, self._coefficients[0][: len(words)]))
        return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]

    def _sketch(self, shingles: np.ndarray) -> tuple:
        _, multipliers, offsets, band_multipliers = self._coefficients
        min_hashes = np.full(self._n_hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            hashes = shingles[start : start + _SHINGLES_PER_BATCH, None] * multipliers
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        buckets = (min_hashes * band_multipliers).reshape(self.bands, -1).sum(axis=1)
        b_bit_hashes = np.zeros(self._signature_longs * _HASHES_PER_LONG, np.uint8)
        # Use the middle bits: a minimum's high bits are mostly zero and its low bits are poorly mixed.
        b_bit_hashes[: self._n_hashes] = (min_hashes >> 28) % 2**_BITS_PER_HASH
        signature = b_bit_hashes[::2] << _BITS_PER_HASH | b_bit_hashes[1::2]
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        return len(shingles), digest, signature.view(np.int64), buckets.view(np.int64)


def _build_incidence_matrix(shingle_sets: pa.Array, shingles: pa.Array) -> np.ndarray:
    col_indices = pc.index_in(shingle_sets.flatten(), shingles)
    row_indices = np.repeat(np.arange(len(shingle_sets)), shingle_sets.value_lengths())[
        np.asarray(col_indices.is_valid())
    ]
    matrix = np.zeros((len(shingle_sets), len(shingles)), np.float32)
    matrix[row_indices, col_indices.drop_null().to_numpy()] = 1
    return matrix
