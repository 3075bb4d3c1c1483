"""MinHash signatures of shingle sets, their LSH band keys, and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples that match
between two sets cancel out when the sketches are XORed, so the Hamming distance reflects only the
mismatches. This makes the estimate most precise for near-duplicate sets, where it matters most.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from quayline.llm.arrays import Ragged, Words, mix64, generate_seeds, to_utf8_bytes

SKETCH_BITS = 512


@dataclass(frozen=True)
class MinHasher:
    """MinHash LSH for finding pairs with a Jaccard similarity of at least `threshold` on `shingle_words`-word shingles.

    For a pair exactly at the threshold, banding and the sketch filter each have a false negative rate of
    about `miss_rate` or less. The rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 192
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies `miss_rate`, which minimizes false positives."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.samples // rows)
            for rows in range(1, self.samples + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_rate),
            default=1,
        )

    @property
    def most_differing_bits(self) -> int:
        """The largest plausible Hamming distance between the sketches of a pair at the threshold."""
        mismatches, tail_prob = self.samples, 0.0
        while mismatches:
            matches = self.samples - mismatches
            tail_prob += (
                math.comb(self.samples, mismatches)
                * (1 - self.threshold) ** mismatches
                * self.threshold**matches
            )
            if tail_prob > self.miss_rate:
                break
            mismatches -= 1
        # Each mismatch flips a bit in both sketches. Allow for flips that cancel out, and for the variance in their number.
        expected_bits = SKETCH_BITS / 2 * -math.expm1(-4 * mismatches / SKETCH_BITS)
        return math.ceil(expected_bits + math.sqrt(expected_bits))

    def links(self, intersection_size, size_a, size_b):
        """Check whether the Jaccard similarity meets the threshold, using exact arithmetic on numbers or columns."""
        ratio = Fraction(str(self.threshold)).limit_denominator(10**6)
        return (
            intersection_size * ratio.denominator
            >= (size_a + size_b - intersection_size) * ratio.numerator
        )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingle hashes of each text, after lowercasing A-Z."""
        return (
            Words(to_utf8_bytes(texts, lower=True))
            .shingles(self.shingle_words)
            .distinct()
        )

    def sample(self, shingle_sets: Ragged) -> np.ndarray:
        """Return one signature per set, with each sample salted by its position. Signatures of empty sets are meaningless."""
        non_empty = shingle_sets.sizes > 0
        starts = shingle_sets.bounds[:-1][non_empty]
        low_bits = shingle_sets.values.astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(low_bits)
        min_hashes = np.zeros((self.samples, len(non_empty)), np.uint64)
        for row, multiplier in zip(
            min_hashes, generate_seeds(self.samples).astype(np.uint32) | np.uint32(1)
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(low_bits, multiplier, out=permuted), starts
            )
        return mix64(min_hashes.T + generate_seeds(self.samples))

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH band keys per signature."""
        rows = self.band_rows
        return (
            signatures[:, : self.samples // rows * rows]
            .reshape(len(signatures), -1, rows)
            .sum(axis=2)
        )


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return one sketch per signature: the parity of the number of samples mapped to each bit, packed into 64-bit words."""
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)) & 1
    )
    return np.packbits(parities).view(np.uint64).reshape(len(signatures), -1)


def hamming_distances(sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Return the number of differing bits in each pair of sketches."""
    return np.bitwise_count(sketches ^ other_sketches).sum(axis=-1)


def estimate_similarity(distances: np.ndarray, num_samples: int) -> np.ndarray:
    """Estimate Jaccard similarity from sketch Hamming distances. Returns 0 for a saturated sketch."""
    return np.maximum(
        1
        + SKETCH_BITS
        / (4 * num_samples)
        * np.log(np.maximum(1 - 2 * distances / SKETCH_BITS, 1e-9)),
        0,
    )
