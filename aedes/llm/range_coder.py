"""Adaptive context-mixing range coder for token ids.

A block of ids is cut into lanes that are coded in lockstep with NumPy and
share one model, which starts empty in every block.  The model predicts the
next id three ways: from the two ids before it (order 2), from the one before
it (order 1) and from the counts of all ids so far (order 0).  How much of the
range each order gets is learned per level of trust in the two predictions.
"""

from __future__ import annotations

import numpy as np

ORDER_BITS = 12      # resolution of the shares of the three orders
PAIR_BITS = 16       # slots for contexts of two ids
MAX_LANES = 4096
IDS_PER_LANE = 256

U32, U64 = np.uint64(32), np.uint64
LOW_WORD = U64(0xFFFFFFFF)
SMALL_RANGE = U64(1 << 32)


class Model:
    """Predictions of order 0 to 2 over ids below ``vocabulary``, updated with every coded step.

    A prediction is kept as ``id * 4 + trust``, so one look-up gives both.
    """

    def __init__(self, vocabulary: int, lanes: int, decoding: bool) -> None:
        self.vocabulary, self.decoding = vocabulary, decoding
        self.count_bits = max(12, vocabulary.bit_length() + 2)
        if self.count_bits + ORDER_BITS > 31:
            raise ValueError(f"vocabulary of {vocabulary} ids is too large for this coder")
        self.after_one = np.zeros(vocabulary, np.int32)
        self.after_two = np.zeros(1 << PAIR_BITS, np.int32)
        self.counts = np.zeros(vocabulary, np.int64)
        self.wins = np.ones(32 * 3)
        self.last, self.pair = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.recent, self.waiting, self.seen = [], 0, 0
        self.refit()

    def refit(self) -> None:
        """Recompute the order-0 intervals; each refit waits for half as many ids again."""
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.vocabulary)
            self.seen += self.waiting
        self.recent, self.waiting = [], 0
        room = (1 << self.count_bits) - self.vocabulary
        self.width = 1 + (self.counts * (room / max(1, self.seen))).astype(np.int64)
        self.start = (np.cumsum(self.width) - self.width).astype(np.int32)
        self.width = self.width.astype(np.int32)
        if self.decoding:
            ids = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.width)
            self.id_at = np.full(1 << self.count_bits, self.vocabulary - 1, np.int32)
            self.id_at[: len(ids)] = ids[: len(self.id_at)]

    def predict(self) -> None:
        """Both predictions, and the parts of the range for order 2, order 1 and order 0, in that order."""
        self.two, self.one = self.after_two.take(self.pair), self.after_one.take(self.last)
        self.guess_two, self.guess_one = self.two >> 2, self.one >> 2
        self.state = ((self.two & 3) << 3) + ((self.one & 3) << 1) + (self.guess_two == self.guess_one)
        wins = self.wins.reshape(32, 3)
        share = 1 + (wins * (((1 << ORDER_BITS) - 3) / wins.sum(1, keepdims=True))).astype(np.int32)
        self.from_one = (share[:, 0] << self.count_bits).take(self.state)
        self.from_zero = ((share[:, 0] + share[:, 1]) << self.count_bits).take(self.state)
        self.rest = ((1 << ORDER_BITS) - share[:, 0] - share[:, 1]).take(self.state)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id in a range of 2**(ORDER_BITS + count_bits)."""
        start = self.from_zero + self.rest * self.start.take(ids)
        width = self.rest * self.width.take(ids)
        self.right_two, self.right_one = ids == self.guess_two, ids == self.guess_one
        np.copyto(start, self.from_one, where=self.right_one)
        np.copyto(width, self.from_zero - self.from_one, where=self.right_one)
        np.copyto(start, 0, where=self.right_two)
        np.copyto(width, self.from_one, where=self.right_two)
        return start.astype(np.uint64), width.astype(np.uint64)

    def lookup(self, value: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the values."""
        slot = np.maximum(value - self.from_zero, 0) / self.rest  # exact enough: both are below 2**31
        ids = self.id_at.take(slot.astype(np.int64), mode="clip").astype(np.int64)
        np.copyto(ids, self.guess_one, where=value < self.from_zero)
        np.copyto(ids, self.guess_two, where=value < self.from_one)
        return ids

    def learn(self, ids: np.ndarray) -> None:
        order = np.where(self.right_two, 0, 2 - self.right_one)
        self.wins += np.bincount(self.state * 3 + order, minlength=96)
        fresh = (ids << 2).astype(np.int32)
        for table, at, old, right in ((self.after_two, self.pair, self.two, self.right_two),
                                      (self.after_one, self.last, self.one, self.right_one)):
            table[at] = np.where(right, np.minimum(old + 1, old | 3), fresh)
        self.pair = (self.last * 40503 + ids) & ((1 << PAIR_BITS) - 1)
        self.last = ids
        self.recent.append(ids)
        self.waiting += len(ids)
        if self.waiting >= max(4096, self.seen // 2):
            self.refit()


def _lanes(n: int) -> tuple[int, int]:
    lanes = min(MAX_LANES, max(1, n // IDS_PER_LANE))
    return lanes, -(-n // lanes)


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code a block of ids below ``vocabulary``; an empty block gives no bytes."""
    if not len(ids):
        return b""
    lanes, steps = _lanes(len(ids))
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = ids
    columns = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = Model(vocabulary, lanes, decoding=False)
    shift = U64(model.count_bits + ORDER_BITS)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    words, owners = [], []
    for now in columns:
        model.predict()
        start, width = model.interval(now)
        size >>= shift
        low += size * start
        size *= width
        out = np.flatnonzero(size < SMALL_RANGE)
        if len(out):
            a, s = low[out], size[out]
            split = (a >> U32) != ((a + s - U64(1)) >> U32)
            s = np.where(split, SMALL_RANGE - (a & LOW_WORD), s)
            words.append((a >> U32).astype("<u4"))
            owners.append(out.astype(np.uint16))
            low[out], size[out] = a << U32, s << U32
        model.learn(now)
    every = np.arange(lanes, dtype=np.uint16)
    words += [(low >> U32).astype("<u4"), (low & LOW_WORD).astype("<u4")]
    owners += [every, every]
    return _reading_order(np.concatenate(words), np.concatenate(owners), lanes).tobytes()


def _reading_order(words: np.ndarray, owners: np.ndarray, lanes: int) -> np.ndarray:
    """Reorder words from when lanes write them to when they are read: two at the start, then one per word written."""
    by_lane = np.argsort(owners, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=lanes))])[:-1]
    events = owners[: len(owners) - 2 * lanes]
    turn = np.empty(len(owners), np.int64)
    turn[by_lane] = np.arange(len(owners)) - np.repeat(first, np.bincount(owners, minlength=lanes))
    at = by_lane[first[events] + turn[: len(events)] + 2]
    return np.concatenate([words[by_lane[first]], words[by_lane[first + 1]], words[at]])


def decode(data: bytes, n: int, vocabulary: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` was given."""
    if not n:
        return np.empty(0, np.int32)
    lanes, steps = _lanes(n)
    words = np.frombuffer(data, "<u4").astype(np.uint64)
    model = Model(vocabulary, lanes, decoding=True)
    shift = U64(model.count_bits + ORDER_BITS)
    top = np.int64((1 << int(shift)) - 1)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    code = (words[:lanes] << U32) | words[lanes : 2 * lanes]
    at = 2 * lanes
    columns = np.empty((steps, lanes), np.int32)
    for t in range(steps):
        model.predict()
        size >>= shift
        now = model.lookup(np.minimum(((code - low) // size).astype(np.int64), top))
        start, width = model.interval(now)
        low += size * start
        size *= width
        out = np.flatnonzero(size < SMALL_RANGE)
        if len(out):
            a, s = low[out], size[out]
            split = (a >> U32) != ((a + s - U64(1)) >> U32)
            s = np.where(split, SMALL_RANGE - (a & LOW_WORD), s)
            low[out], size[out] = a << U32, s << U32
            code[out] = (code[out] << U32) | words[at : at + len(out)]
            at += len(out)
        model.learn(now)
        columns[t] = now
    return columns.T.reshape(-1)[:n]
