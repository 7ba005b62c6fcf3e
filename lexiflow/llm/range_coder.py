"""Range asymmetric numeral system over interleaved lanes.

Token i of a block belongs to lane i mod ``LANES``; all lanes take a step at
once. A block can be decoded alone, and from each of its checkpoints on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 1024
CHECKPOINT_ROWS = 128
_LOW = np.uint64(1 << 31)  # states stay in [2^31, 2^63)
_WORD = np.uint64(32)


@dataclass
class Frequencies:
    """Shares of 2^``bits`` for each token that occurs."""

    shares: np.ndarray
    bits: int

    def __post_init__(self):
        self.shares = self.shares.astype(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(self.shares)])[:-1].astype(np.uint64)
        self.token_at = np.repeat(np.arange(len(self.shares), dtype=np.int32), self.shares.astype(np.int64))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Frequencies:
        """Scale counts so that they sum to a power of two and none that
        occurs becomes 0."""
        used = counts > 0
        bits = max(20, int(used.sum()).bit_length() + 2)
        whole = 1 << bits
        shares = np.where(used, np.maximum(1, np.floor(counts / max(1, counts.sum()) * whole)), 0).astype(np.int64)
        excess = int(shares.sum()) - whole
        for i in np.argsort(-shares, kind="stable"):  # settle the rounding on the commonest
            if excess == 0 or shares[i] == 0:
                break
            step = min(excess, int(shares[i]) // 2) if excess > 0 else excess
            shares[i] -= step
            excess -= step
        return cls(shares, bits)


def encode(tokens: np.ndarray, table: Frequencies) -> tuple[bytes, bytes]:
    """The coded words of a block and its checkpoints.

    A checkpoint holds the number of words before it and the lanes' states;
    the first stands at the start of the block."""
    shift, room = np.uint64(table.bits), np.uint64(63 - table.bits)
    states = np.full(LANES, _LOW, np.uint64)
    chunks, marks, written = [], [], 0
    rows = -(-len(tokens) // LANES)
    for row in range(rows - 1, -1, -1):
        now = tokens[row * LANES : (row + 1) * LANES]
        share, before, x = table.shares[now], table.before[now], states[: len(now)]
        full = x >= share << room
        chunks.append(x[full].astype(np.uint32))
        written += len(chunks[-1])
        x = np.where(full, x >> _WORD, x)
        whole = x // share
        states[: len(now)] = (whole << shift) + (x - whole * share) + before
        if row % CHECKPOINT_ROWS == 0:
            marks.append((written, states.copy()))
    marks = [np.append(np.uint64(written - after), s) for after, s in reversed(marks)]
    words = np.concatenate(chunks[::-1]) if chunks else np.zeros(0, np.uint32)
    return words.astype("<u4").tobytes(), b"".join(m.astype("<u8").tobytes() for m in marks)


def decode(words: bytes, checkpoints: bytes, count: int, table: Frequencies, first_mark: int = 0) -> np.ndarray:
    """The tokens of a block of ``count``, from checkpoint ``first_mark`` on."""
    if count == 0:
        return np.zeros(0, np.int32)
    stream = np.frombuffer(words, "<u4")
    mark = np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)[first_mark]
    at, states = int(mark[0]), mark[1:].astype(np.uint64)
    shift, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    start = first_mark * CHECKPOINT_ROWS * LANES
    out = np.empty(count - start, np.int32)
    for first in range(0, len(out), LANES):
        x = states[: min(LANES, len(out) - first)]
        slot = x & mask
        token = table.token_at[slot]
        x = table.shares[token] * (x >> shift) + slot - table.before[token]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | stream[at : at + len(low)]
        at += len(low)
        states[: len(x)] = x
        out[first : first + len(x)] = token
    return out
