"""Wavelet matrix: a sequence of small integers as bit-planes that answer
access, rank (occurrences before a position) and select (place of the n-th
occurrence) without being unpacked."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class BitPlane:
    """Bits packed into 64-bit words, with the number of ones before each word."""

    def __init__(self, words: np.ndarray, length: int):
        self.words, self.length = words, length
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
        self.ones = int(self.before[-1])
        self.zeros = length - self.ones

    @classmethod
    def pack(cls, bits: np.ndarray) -> BitPlane:
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        return cls(np.packbits(padded, bitorder="little").view(np.uint64), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), bitorder="little", count=self.length).astype(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & _ONE == 1

    def rank1(self, at: np.ndarray) -> np.ndarray:
        """Ones in front of each position (0 to length)."""
        word = at >> 6
        below = (_ONE << (at & 63).astype(np.uint64)) - _ONE
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def rank(self, ones: np.ndarray, at: np.ndarray) -> np.ndarray:
        r = self.rank1(at)
        return np.where(ones, r + self.zeros, at - r)

    def select(self, one: bool, nth: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self.bits() == one)[nth]


class WaveletMatrix:
    def __init__(self, planes: list[BitPlane], length: int):
        self.planes, self.length = planes, length

    @classmethod
    def build(cls, symbols: np.ndarray, width: int | None = None) -> WaveletMatrix:
        """``width``: bits of a symbol; as many as the largest needs by default."""
        width = width or max(1, int(symbols.max(initial=0)).bit_length())
        planes, rest = [], symbols
        for level in reversed(range(width)):
            bits = (rest >> rest.dtype.type(level)) & rest.dtype.type(1) != 0
            planes.append(BitPlane.pack(bits))
            rest = np.concatenate((rest.take(np.flatnonzero(~bits)), rest.take(np.flatnonzero(bits))))
        return cls(planes, len(symbols))

    def to_bytes(self) -> bytes:
        return b"".join(p.words.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes, length: int) -> WaveletMatrix:
        size = length // 64 + 1
        words = np.frombuffer(data, np.uint64)
        return cls([BitPlane(words[k : k + size], length) for k in range(0, len(words), size)], length)

    def all(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane to the first."""
        out = np.zeros(self.length, np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            back = np.empty_like(out)
            back[np.flatnonzero(~bits)] = out[: plane.zeros]
            back[np.flatnonzero(bits)] = out[plane.zeros :] | np.uint32(1 << level)
            out = back
        return out

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols at the positions, and where each ends up below the last plane."""
        symbol = np.zeros(len(at), np.int64)
        for plane in self.planes:
            ones = plane.get(at)
            symbol = symbol * 2 + ones
            at = plane.rank(ones, at)
        return symbol, at

    def descend(self, symbols: np.ndarray, *positions: np.ndarray) -> list[np.ndarray]:
        """Follow each symbol's bits from the positions; differences of the results are occurrence counts."""
        found = list(positions)
        for level, plane in enumerate(self.planes):
            ones = (symbols >> (len(self.planes) - 1 - level)) & 1 == 1
            found = [plane.rank(ones, p) for p in found]
        return found

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in front of the position beside it."""
        low, high = self.descend(symbols, np.zeros_like(at), at)
        return high - low

    def select(self, symbol: int, nth: np.ndarray) -> np.ndarray:
        """Positions of the nth (from 0) occurrences of one symbol."""
        at = self.descend(np.array([symbol]), np.array([0]))[0][0] + nth
        for level, plane in enumerate(reversed(self.planes)):
            one = bool(symbol >> level & 1)
            at = plane.select(one, at - plane.zeros if one else at)
        return at

    def positions(self, symbol: int) -> np.ndarray:
        """All positions of one symbol, ascending."""
        if symbol >> len(self.planes):
            return np.empty(0, np.int64)
        return self.select(symbol, np.arange(self.rank(np.array([symbol]), np.array([self.length]))[0]))
