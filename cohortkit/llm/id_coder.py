"""An adaptive range coder for token ids, run on many blocks at a time.

An id that followed the same two ids before is predicted, and a right
prediction is one class of a code interval. The other classes are the smallest
ids and ranges of larger ones, told apart by the bits that follow. The shares
of the classes adapt to what was seen after a similar id, where a prediction
was as sure as it is now. Frequent ids should be small numbers.

All blocks take their steps together, as numpy arrays with a place for each,
and learn from each other: short blocks share the cost of Python among many
ids, and none starts without statistics of its own. They are decoded together
too. All arithmetic is on integers: every machine gets the same result.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512  # ids in a block
LANES = 8192  # blocks that take their steps and learn together
MAX_ID = (1 << 18) - 1

_PLACES = (1 << 17) - 1  # for predictions; the ids before choose one
_SHARE = 12  # bits of the shares in a code interval
_PAUSE = 32  # steps between two looks at the statistics; fewer at first
# Class 0 is a right prediction; ids below 64 have their own, and each larger power of two has four.
_BITS = np.repeat([0, *range(4, 16)], [65, *[4] * 12])
_CLASSES = len(_BITS)
_CLASS = np.repeat(np.arange(1, _CLASSES), 1 << _BITS[1:])
_FIRST = np.append(0, np.cumsum(1 << _BITS[1:]) - (1 << _BITS[1:]))
# Ids from 32 on are similar if they have equal magnitudes; four contexts for each kind of last id.
_SIMILAR = np.repeat(np.arange(45) * 4, [1] * 32 + [1 << i for i in range(5, 18)])
_CONTEXTS = 180
_BITS = _BITS.astype(np.uint64)
_DIGIT, _POINT, _SHIFT = np.uint64(32), np.uint64(30), np.uint64(_SHARE)
_MASK, _LEAST, _WHOLE = (np.uint64(x) for x in ((1 << 30) - 1, 1 << 30, 1 << 62))
# How much surer a prediction gets, by how sure it was, first for wrong ones, then for right ones.
_SURER = np.array([0, 0, -1, -1, 1, 1, 1, 0])


class _Model:
    """The statistics that ``n`` blocks share."""

    def __init__(self, n: int):
        self.last, self.before = np.zeros((2, n), np.int64)
        # A prediction is an id and, in its two lowest bits, how sure it is; 0 is nothing.
        self.predictions = np.zeros(_PLACES + 1, np.int32)
        self.counts = np.zeros((_CONTEXTS, _CLASSES), np.int64)
        self.seen, self.pause = [], 1
        self.share_out()

    def share_out(self) -> None:
        """Give each class its share of the code interval, by how often it was seen."""
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=self.counts.size).reshape(self.counts.shape)
            self.seen = []
        ends = np.cumsum(self.counts, axis=1)
        ends = ends * ((1 << _SHARE) - _CLASSES) // np.maximum(ends[:, -1:], 1) + np.arange(1, _CLASSES + 1)
        ends[:, -1] = 1 << _SHARE
        shares = np.diff(ends, axis=1, prepend=0)
        self.starts, self.shares = (ends - shares).astype(np.uint64).ravel(), shares.astype(np.uint64).ravel()

    def points(self) -> np.ndarray:
        """The class at each point of each context's code interval."""
        return np.repeat(np.tile(np.arange(_CLASSES, dtype=np.uint8), _CONTEXTS), self.shares.astype(np.int64))

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The contexts of the first ``n`` blocks, and the ids predicted for them."""
        last = self.last[:n]
        self.place = (last * 40503 + self.before[:n]) & _PLACES
        self.found = self.predictions[self.place].astype(np.int64)
        self.sure = self.found & 3
        return _SIMILAR[last] + self.sure, self.found >> 2

    def learn(self, ids: np.ndarray, cells: np.ndarray, right: np.ndarray) -> bool:
        """Take in the next ids; tells whether the shares have changed."""
        kept = right | (self.sure > 1)  # a sure prediction survives a miss
        self.predictions[self.place] = np.where(
            kept, self.found + _SURER[self.sure + (right.view(np.int8) << 2)], (ids << 2) + 1)
        self.before[:len(ids)] = self.last[:len(ids)]
        self.last[:len(ids)] = ids
        self.seen.append(cells)
        if len(self.seen) < self.pause:
            return False
        self.pause = min(2 * self.pause, _PAUSE)
        self.share_out()
        return True


def _sizes(count: int) -> np.ndarray:
    sizes = np.full(-(-count // BLOCK), BLOCK)
    sizes[-1] = count - (len(sizes) - 1) * BLOCK
    return sizes


def _encode(ids: np.ndarray) -> list[bytes]:
    sizes = _sizes(len(ids))
    n, steps = len(sizes), int(sizes[0])
    columns = np.zeros(n * BLOCK, np.int32)
    columns[:len(ids)] = ids
    columns = np.ascontiguousarray(columns.reshape(n, BLOCK).T[:steps])
    model = _Model(n)
    low, width, at = np.zeros(n, np.uint64), np.full(n, _WHOLE), np.arange(n)
    digits = np.zeros((steps + 1) * n, np.uint64)  # one an id at most, and one to end with

    def put(some: np.ndarray) -> None:
        rest, place = low[some], at[some]
        digits[place] = rest >> _POINT  # its 33rd bit is a carry
        low[some] = (rest & _MASK) << _DIGIT
        width[some] <<= _DIGIT
        at[some] = place + n

    for step in range(steps):
        live = n if step < sizes[-1] else n - 1
        own = columns[step, :live].astype(np.int64)
        contexts, predicted = model.predict(live)
        right = own == predicted
        classes = _CLASS[own] * ~right
        cells = contexts * _CLASSES + classes
        part = width[:live] >> _SHIFT
        low[:live] += part * model.starts[cells]
        part *= model.shares[cells]
        part >>= _BITS[classes]
        low[:live] += part * ((own - _FIRST[classes]) * ~right).view(np.uint64)
        width[:live] = part
        put(np.flatnonzero(part < _LEAST))
        model.learn(own, cells, right)
    low += _MASK  # one digit is enough to tell a number in the interval
    put(np.arange(n))
    digits = digits.reshape(-1, n)
    for row in range(int(at.max()) // n - 1, 0, -1):
        digits[row - 1] += digits[row] >> _DIGIT
    spread = np.ascontiguousarray(digits.T.astype(">u4"))
    return [row[:size].tobytes() for row, size in zip(spread, (at // n).tolist(), strict=True)]


def _decode(blocks: list[bytes], count: int) -> np.ndarray:
    sizes, n = _sizes(count), len(blocks)
    longest = max(map(len, blocks)) + 8
    digits = np.frombuffer(b"".join(block.ljust(longest, b"\0") for block in blocks), ">u4").astype(np.uint64)
    at = np.arange(n) * (longest // 4) + 2
    # The distance from the interval's lower end has 62 bits: a digit and 30 bits of the next one.
    value = (digits[at - 2] << _POINT) + (digits[at - 1] >> np.uint64(2))
    rest = digits[at - 1] & np.uint64(3)
    model, width = _Model(n), np.full(n, _WHOLE)
    table = model.points()
    columns = np.zeros((int(sizes[0]), n), np.int32)
    for step in range(int(sizes[0])):
        live = n if step < sizes[-1] else n - 1
        contexts, predicted = model.predict(live)
        part, left = width[:live] >> _SHIFT, value[:live]
        classes = table[(contexts << _SHARE) + np.minimum((left // part).view(np.int64), (1 << _SHARE) - 1)]
        cells = contexts * _CLASSES + classes
        left -= part * model.starts[cells]
        part *= model.shares[cells]
        part >>= _BITS[classes]
        told = left // part
        left -= part * told
        width[:live] = part
        some = np.flatnonzero(part < _LEAST)
        place = at[some]
        digit, rests = digits[place], rest[some]
        value[some] = (value[some] << _DIGIT) + (rests << _POINT) + (digit >> np.uint64(2))
        rest[some] = digit & np.uint64(3)
        width[some] <<= _DIGIT
        at[some] = place + 1
        own = np.where(classes == 0, predicted, _FIRST[classes] + told.view(np.int64))
        columns[step, :live] = own
        if model.learn(own, cells, own == predicted):
            table = model.points()
    return columns.T.ravel()[:count]


def encode_ids(ids: np.ndarray) -> list[bytes]:
    """The code of each block of ``BLOCK`` ids, the last one shorter; ids lie in 0 to ``MAX_ID``."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) <= MAX_ID:
        raise ValueError(f"ids must lie between 0 and {MAX_ID}")
    some = LANES * BLOCK
    return [block for lo in range(0, len(ids), some) for block in _encode(ids[lo:lo + some])]


def decode_ids(blocks: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids behind ``blocks``."""
    found = [np.zeros(0, np.int32)]
    for lo in range(0, len(blocks), LANES):
        some = blocks[lo:lo + LANES]
        found.append(_decode(some, min(count - lo * BLOCK, len(some) * BLOCK)))
    return np.concatenate(found)
