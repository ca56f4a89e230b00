"""Vectorized word operations on batches of text, using flat arrays to avoid per-word Python overhead."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

# Odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class WordBuffer:
    """A buffer of concatenated UTF-8 texts in which every word is followed by one space.

    Word ``i`` is ``data[offsets[i] : offsets[i + 1] - 1]``. Text ``t`` has ``counts[t]`` words
    starting at index ``first[t]``, and ``text_of[i]`` is the index of the text containing word ``i``.
    """

    def __init__(self, delimited_texts: Sequence[bytes]):
        self.data = b"".join(delimited_texts)
        self.offsets = np.append(
            0, np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord(" ")) + 1
        )
        text_bounds = np.searchsorted(
            self.offsets, np.cumsum([0, *map(len, delimited_texts)])
        )
        self.first = text_bounds[:-1]
        self.counts = np.diff(text_bounds)
        self.text_of = np.repeat(np.arange(len(delimited_texts)), self.counts)
        self._eight_bytes_at = np.ndarray(
            len(self.data) + 8, "<u8", self.data + bytes(16), strides=(1,)
        )

    @classmethod
    def split(cls, texts: Iterable[bytes]) -> WordBuffer:
        """Build a buffer by splitting each text on ASCII whitespace."""
        return cls([b" ".join([*text.split(), b""]) for text in texts])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each word index range ``[start, end)``, including the trailing space."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.offsets[starts].tolist(), self.offsets[ends].tolist(), strict=True
            )
        ]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that lies within a single text."""
        n_windows = max(len(self.text_of) - window_size + 1, 0)
        return np.flatnonzero(
            self.text_of[:n_windows] == self.text_of[window_size - 1 :]
        )

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most 8) of each word, packed into an integer."""
        return (
            self._eight_bytes_at[self.offsets[:-1]]
            & _LOW_BYTE_MASKS[np.minimum(np.diff(self.offsets) - 1, n_bytes)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words of up to 16 bytes are read as two integers."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets) - 1
        hashes = mix_bits(self.beginnings(8)) + lengths.view(np.uint64)
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] ^= self._eight_bytes_at[
            starts[over_8_bytes] + lengths[over_8_bytes] - 8
        ]
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        hashes[over_16_bytes] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.between(over_16_bytes, over_16_bytes + 1)),
            np.uint64,
        )
        return mix_bits(hashes)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a multiply-xorshift mix to uint64 values to diffuse input differences across all bits."""
    mixed = values * np.uint64(_MIX_MULTIPLIER)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window by recursively combining half-window hashes."""
    if window_size == 1:
        return hashes
    half_size = window_size // 2
    half_hashes = rolling_hashes(hashes, half_size)
    combined = (
        half_hashes[:-half_size] * np.uint64(pow(_GOLDEN_RATIO_64, half_size, 2**64))
        + half_hashes[half_size:]
    )
    return (
        combined[:-1] * np.uint64(_GOLDEN_RATIO_64) + hashes[window_size - 1 :]
        if window_size % 2
        else combined
    )


def rolling_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
