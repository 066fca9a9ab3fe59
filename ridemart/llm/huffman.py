"""Canonical, length-limited Huffman codes over token ids, coded and decoded in whole arrays.

Ids are coded in blocks of fixed length. The bit offset of every block is kept,
so blocks are decoded independently: all at once, one id of each per step, by a
table over the next bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 512


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Code lengths of at most ``limit`` bits with the least total size for positive counts (package-merge)."""
    if len(counts) == 1:
        return np.ones(1, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    items, singles = weights, [np.ones(len(weights), bool)]
    for _ in range(limit - 1):
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        together = np.concatenate([weights, packages])
        by_weight = np.argsort(together, kind="stable")
        items = together[by_weight]
        singles.append(by_weight < len(weights))
    lengths, take = np.zeros(len(weights), np.int64), 2 * len(weights) - 2
    for single in reversed(singles):
        own = int(single[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    placed = np.empty_like(lengths)
    placed[order] = lengths
    return placed


@dataclass(frozen=True)
class Code:
    """The ids that occur, ascending, with their code lengths; canonical codes follow from these."""

    ids: np.ndarray
    lengths: np.ndarray

    @property
    def order(self) -> np.ndarray:
        return np.lexsort((self.ids, self.lengths))

    @property
    def limit(self) -> int:
        return int(self.lengths.max())


def encoding_table(code: Code) -> tuple[np.ndarray, np.ndarray]:
    """Code word and length by id."""
    lengths = code.lengths[code.order]
    steps = np.left_shift(1, code.limit - lengths)  # each word's share of the code space
    words = (np.cumsum(steps) - steps) >> (code.limit - lengths)
    word_of, length_of = np.zeros(code.ids.max() + 1, np.uint64), np.zeros(code.ids.max() + 1, np.int64)
    word_of[code.ids[code.order]], length_of[code.ids[code.order]] = words, lengths
    return word_of, length_of


def decoding_table(code: Code) -> np.ndarray:
    """By the next ``limit`` bits: the id, shifted by 6 bits, and the length of its code."""
    lengths = code.lengths[code.order]
    table = np.repeat(code.ids[code.order].astype(np.int64) << 6 | lengths, np.left_shift(1, code.limit - lengths))
    return np.concatenate([table, np.repeat(table[-1:], (1 << code.limit) - len(table))])


def encode(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
    """The bit stream of the ids and the bit offset of every block."""
    if not len(ids):
        return b"", np.empty(0, np.int64)
    words, lengths = table[0][ids], table[1][ids]
    ends = np.cumsum(lengths)
    offsets = ends - lengths
    lanes = offsets >> 5  # codes are shorter than a lane of 32 bits, so one begins in every lane
    placed = words << (64 - (offsets & 31) - lengths).astype(np.uint64)
    firsts = np.flatnonzero(np.concatenate([[True], lanes[1:] != lanes[:-1]]))
    stream = np.zeros(lanes[-1] + 2, np.uint64)
    stream[lanes[firsts]] += np.add.reduceat(placed >> np.uint64(32), firsts)
    stream[lanes[firsts] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), firsts)
    return stream.astype(">u4").tobytes(), offsets[::BLOCK]


def decode(stream: bytes, offsets: np.ndarray, size: int, table: np.ndarray) -> np.ndarray:
    """The ``size`` ids of a bit stream."""
    if not size:
        return np.empty(0, np.int64)
    lanes = np.frombuffer(stream, ">u4").astype(np.uint64)
    lanes = np.append(lanes, np.zeros(BLOCK + 2, np.uint64))  # the last block may read on past its end
    pairs = lanes[:-1] << np.uint64(32) | lanes[1:]
    limit = len(table).bit_length() - 1
    at, ids = offsets.astype(np.int64), np.empty((BLOCK, len(offsets)), np.int64)
    for step in range(min(BLOCK, size)):
        window = pairs[np.minimum(at >> 5, len(pairs) - 1)] >> (64 - limit - (at & 31)).astype(np.uint64)
        found = table[(window & np.uint64(len(table) - 1)).astype(np.int64)]
        ids[step] = found >> 6
        at = at + (found & 63)
    return ids.T.reshape(-1)[:size]
