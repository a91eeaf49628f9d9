"""Context-tree weighting over bytes, with counts that are learned beforehand.

A byte is eight binary choices; each choice, told by the bits before it, has a
tree of contexts: the 0, 1, ... ``DEPTH`` bytes in front. Every node estimates
its bit by Krichevsky-Trofimov, and weighs its own estimate against those of
longer contexts by how well each explains the training bytes.

A *gram* is a byte with the ``DEPTH`` bytes before it as one integer, the byte
itself lowest and its nearest neighbour next. A *node* of depth d has the bits
so far (after a leading 1) lowest and its d context bytes above.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 5
LOG_HALF = np.log(0.5)


class Level(NamedTuple):
    """The nodes of one depth, ascending, with their counts of ones and zeros."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray  # log probability of the node's training bits under all its subtrees
    stop: np.ndarray  # posterior weight of the node's own estimate against longer contexts


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up by 8."""
    low = np.zeros_like(x)
    for k in range(8):
        low += np.log(x + k)
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - low


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _grouped(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return [keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)]


def deepest(grams: np.ndarray, counts: np.ndarray) -> Level:
    """Nodes of full depth from grams with their counts."""
    grams, counts = grams[counts > 0], counts[counts > 0].astype(np.float64)
    symbol, context = grams & 255, grams >> 8
    nodes = np.concatenate([context << 8 | (symbol | 256) >> (8 - k) for k in range(8)])
    bit = np.concatenate([symbol >> (7 - k) & 1 for k in range(8)])
    counts = np.tile(counts, 8)
    nodes, zeros, ones = _grouped(nodes, counts * (1 - bit), counts * bit)
    return Level(nodes, zeros, ones, _log_kt(zeros, ones), np.ones(len(nodes)))


def shorter(below: Level, depth: int) -> Level:
    """Nodes of ``depth`` from those one byte deeper."""
    nodes, zeros, ones, branches = _grouped(below.nodes & ((1 << 8 * (depth + 1)) - 1), below.zeros, below.ones, below.weighted)
    own = _log_kt(zeros, ones) + LOG_HALF
    weighted = np.logaddexp(own, branches + LOG_HALF)
    return Level(nodes, zeros, ones, weighted, np.exp(own - weighted))


def levels(deep: Level, depth: int, least: int) -> list[Level]:
    """Levels from ``least`` to ``depth``, given the one of ``depth``."""
    out = [deep]
    for d in range(depth - 1, least - 1, -1):
        out.insert(0, shorter(out[0], d))
    return out


def log10_probability(grams: np.ndarray, tree: list[Level]) -> np.ndarray:
    """Of each gram's byte after its context; contexts never seen in training leave the choice to the longest one seen."""
    total = np.zeros(len(grams))
    symbol, context = grams & 255, grams >> 8
    for k in range(8):
        prefix, bit = (symbol | 256) >> (8 - k), symbol >> (7 - k) & 1
        chance, rest, last = np.zeros(len(grams)), np.ones(len(grams)), np.full(len(grams), 0.5)
        for depth, level in enumerate(tree):
            if not len(level.nodes):
                break
            node = (context & ((1 << 8 * depth) - 1)) << 8 | prefix
            at = np.minimum(np.searchsorted(level.nodes, node), len(level.nodes) - 1)
            seen = level.nodes[at] == node
            zeros, ones = level.zeros[at], level.ones[at]
            own = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
            last = np.where(seen, own, last)
            part = np.where(seen, rest * level.stop[at], 0)
            chance += part * last
            rest = rest - part
        total += np.log10(chance + rest * last)
    return total


def grams_of(data: np.ndarray, starts: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """The gram at each byte; bytes before a text's start count as 0."""
    out = data.astype(np.int64)
    near = np.zeros(len(data), bool)
    for k in range(1, depth + 1):
        near[starts[starts + k - 1 < len(data)] + k - 1] = True
        before = np.zeros(len(data), np.int64)
        before[k:] = data[:-k] if k < len(data) else data[:0]
        out |= np.where(near, 0, before) << 8 * k
    return out
