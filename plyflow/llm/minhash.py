"""MinHash signatures of word shingles, and their sequential Bayesian comparison (Satuluri and Parthasarathy, 2012)."""

import math
from collections.abc import Sequence

import numpy as np

from plyflow.llm.units import Words, run_hashes, mix64
from plyflow.llm.workers import lengths_to_offsets


def shingle_set(text: bytes, length: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``length``-word shingles, ASCII-lowercased. A shorter, non-empty text yields one shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(length, len(words))))))


class MinHash:
    """A MinHash scheme with a false negative rate of about ``miss_probability`` at the similarity ``threshold``.

    Half of the error budget goes to LSH banding, which determines the number of bands, and half to pruning. More
    similar pairs have a much lower false negative rate. A signature stores one byte per minimum hash.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-6,
        band_rows: int = 6,
        batch_hashes: int = 32,
    ):
        if not (
            0 < threshold <= 1
            and 0 < miss_probability < 1
            and min(shingle_words, band_rows, batch_hashes) >= 1
        ):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1, and sizes be positive"
            )
        self.shingle_words = shingle_words
        self.threshold = threshold
        self.band_rows = band_rows
        band_miss_probability = max(1 - threshold**band_rows, miss_probability / 2)
        self.bands = math.ceil(
            math.log(miss_probability / 2) / math.log(band_miss_probability)
        )
        self.hashes = self.bands * band_rows
        ends = [*range(batch_hashes, self.hashes, batch_hashes), self.hashes]
        self.least_matches = {
            end: _min_matches(end, threshold, miss_probability / 2 / len(ends))
            for end in ends
        }

    def sign(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and signature. Texts without shingles get an all-zero signature."""
        words = Words([text.lower() for text in texts])
        word_hashes = words.codes()
        shingle_sets = [
            _deduplicate(
                run_hashes(word_hashes[start:end], min(self.shingle_words, end - start))
            )
            for start, end in zip(
                words.offsets[:-1].tolist(), words.offsets[1:].tolist()
            )
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingle_hashes = mix64(np.concatenate(shingle_sets)).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(shingle_hashes)
        minima = np.empty((self.hashes, len(starts)), np.uint32)
        for row, (factor, shift) in zip(
            minima, mix64(np.arange(self.hashes)).view(np.uint32).reshape(-1, 2) | 1
        ):
            np.multiply(shingle_hashes, factor, out=permuted)
            permuted += shift
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.zeros((len(texts), self.hashes), np.uint8)
        signatures[sizes > 0] = mix64(minima.T).astype(np.uint8)
        return sizes, signatures

    def share_band(self, signatures: np.ndarray) -> np.ndarray:
        """Return a square boolean matrix marking the signature pairs that collide in at least one LSH band."""
        bands = signatures.reshape(len(signatures), self.bands, self.band_rows)
        band_keys = bands @ mix64(np.arange(self.band_rows))
        return (band_keys[:, None] == band_keys[None]).any(axis=2)

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the candidate pairs that may still reach the threshold after every hash batch, most similar first."""
        matches, start = np.zeros(len(pairs), np.int64), 0
        for end, min_matches in self.least_matches.items():
            batch = signatures[:, start:end]
            matches += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return pairs[np.argsort(-matches, kind="stable")]


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _min_matches(num_hashes: int, threshold: float, min_posterior: float) -> int:
    """Return the minimum number of matching hashes for which P(similarity >= ``threshold``) reaches ``min_posterior``.

    Under a uniform prior, m matches in n give the similarity a Beta(m + 1, n - m + 1) posterior. Its mass above t is
    the Binomial(n + 1, t) CDF at m. Accidental byte collisions can only increase m.
    """
    if threshold == 1:
        return num_hashes
    posterior, trials = 0.0, num_hashes + 1
    for matches in range(num_hashes):
        log_comb = math.log(math.comb(trials, matches))
        posterior += math.exp(
            log_comb
            + matches * math.log(threshold)
            + (trials - matches) * math.log1p(-threshold)
        )
        if posterior >= min_posterior:
            return matches
    return num_hashes
