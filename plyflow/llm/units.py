"""Flat byte and word arrays for batches of texts, and 64-bit n-gram hashing over those units."""

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

from plyflow.llm.workers import lengths_to_offsets

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_MULTIPLIERS = mix64(np.arange(64)) | np.uint64(3)


def doubling_steps(length: int, width: int = 1) -> Iterator[int]:
    """Yield the prefix-doubling shifts that grow a window from ``width`` to ``length`` units."""
    while width < length:
        step = min(width, length - width)
        yield step
        width += step


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` codes."""
    hashes = codes.astype(np.uint64, copy=False)
    for multiplier, step in zip(_MULTIPLIERS, doubling_steps(length)):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    return hashes


def sliding_int64_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a zero-copy view that reads the eight bytes at each offset as one integer."""
    return np.ndarray(len(data) - 7, dtype, data, strides=(1,))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


class Units:
    """Concatenated texts, where text ``i`` spans units ``offsets[i]`` to ``offsets[i + 1]`` (exclusive)."""

    data: bytes
    offsets: np.ndarray

    def codes(self) -> np.ndarray:
        """Return an integer code for each unit. Equal units have equal codes."""
        raise NotImplementedError

    def cut(self, start: int, end: int) -> bytes:
        """Return the text of the units in ``[start, end)``."""
        raise NotImplementedError

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each per-text value once for every unit in that text."""
        return np.repeat(values, np.diff(self.offsets))

    def begins_run(self, length: int) -> np.ndarray:
        """Return a mask of the positions that start a run of ``length`` units within a single text."""
        return np.arange(self.offsets[-1]) <= self.spread(self.offsets[1:] - length)


class Bytes(Units):
    def __init__(self, texts: Sequence[bytes]):
        self.data = b"".join(texts)
        self.offsets = lengths_to_offsets([len(text) for text in texts])

    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def cut(self, start: int, end: int) -> bytes:
        return self.data[start:end]


class Words(Units):
    """Texts tokenized on ASCII whitespace (space and 0x09 to 0x0D), matching ``bytes.split``."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([*texts, b" " * 8])
        values = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends = find_true_runs(
            (values != 0x20) & ((values < 0x09) | (values > 0x0D))
        )
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def codes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        hashes = mix64(self.prefixes(8) + lengths.astype(np.uint64) * _MULTIPLIERS[0])
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[active] = mix64(
                hashes[active]
                ^ self._read(self.starts[active] + offset, lengths[active] - offset)
            )
            active = active[lengths[active] > offset + 8]
        hashes[active] = np.array(
            [xxhash.xxh3_64_intdigest(self.cut(i, i + 1)) for i in active], np.uint64
        )
        return hashes

    def prefixes(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes (at most eight) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, length))

    def cut(self, start: int, end: int) -> bytes:
        return self.data[self.starts[start] : self.ends[end - 1]]

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            sliding_int64_view(self.data, "<u8")[starts]
            & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
