"""SimHash fingerprints of word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42


def words_of(text: str) -> list[bytes]:
    """The text's words between ASCII white space, A-Z lower-cased, as UTF-8."""
    return text.encode().lower().split()


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """XXH64 of every ``length`` words in a row, joined by spaces; of all words where there are fewer."""
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width, digest = min(length, len(words)), xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    return np.array([digest(joined[start:end], SEED) for start, end in spans], np.uint64)


def bits_of(hashes: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each hash, highest bit first."""
    return np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)


def majority(counts: np.ndarray, total) -> np.ndarray:
    """Fingerprints whose bits are set in over half of ``total`` hashes, from counts in the last axis."""
    return np.packbits(2 * counts > total, axis=-1).view(">u8")[..., 0].astype(np.uint64)


def fingerprint(hashes: np.ndarray, block: int = 65_536) -> int:
    """The SimHash of shingle hashes, repeats included; 0 without any."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), block):
        counts += bits_of(hashes[at:at + block]).sum(axis=0, dtype=np.int64)
    return int(majority(counts, len(hashes)))
