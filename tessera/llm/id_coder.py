"""An adaptive range coder for token ids that works on many blocks in step.

Each id is predicted three ways: by the id last seen after the previous two ids
(order 2), by the one last seen after the previous id (order 1), and by how often
each id occurs in the frame (order 0). A block learns, for every pair of
confidences in the two guesses, how often they come true, and mixes the three
predictions by these rates into one interval of the code. Blocks start afresh and
share only the order-0 table, so each can be decoded alone. All blocks of a frame
advance by one id at a time, as columns of numpy arrays.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np

BLOCK_IDS = 4096
_TOTAL_BITS, _SLOTS = 24, 11
_RATE = 5
_TRUE = 62000 >> _RATE
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
_PART = np.uint64(_TOTAL_BITS)
#: Ids of each block that the encoder prepares at a time.
_AHEAD = 128


class _Model:
    """What each of ``n`` blocks has learned so far. Row 0 of a pair is of order 2, row 1 of order 1."""

    def __init__(self, n: int):
        self.guesses = np.zeros(2 * n << _SLOTS, np.int32)  # id * 8 + confidence, by context
        self.own_guesses = np.arange(2 * n).reshape(2, n) << _SLOTS
        confident = np.arange(128) // 2
        # Both rates in one number: that of order 1 in the upper 16 bits.
        self.rates = np.tile((1000 + 6000 * (confident // 8) + (500 + 3000 * (confident % 8) << 16)).astype(np.uint32), n)
        self.own_rates = np.arange(n) << 7

    def places(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Where the guesses after these ids stand; the second last axis is the order."""
        one = last * 0x9E3779B1
        at = np.empty((*last.shape[:-1], 2, last.shape[-1]), np.int64)
        at[..., 1, :] = one
        np.add(one, before * 0x85EBCA6B, out=at[..., 0, :])
        at >>= 9
        at &= (1 << _SLOTS) - 1
        at += self.own_guesses[:, :last.shape[-1]]
        return at

    def contexts(self, seen: np.ndarray, guessed: np.ndarray) -> np.ndarray:
        """Where the rates of such guesses stand."""
        sure = seen & 7
        of = (sure[..., 0, :] << 4) + (sure[..., 1, :] << 1) + (guessed[..., 0, :] == guessed[..., 1, :])
        return of + self.own_rates[:of.shape[-1]]

    def learn(self, at: np.ndarray, seen: np.ndarray, right: np.ndarray, ids: np.ndarray) -> None:
        """A right guess gains confidence; a wrong one loses half of it, and gives way when none is left."""
        sure = seen & 7
        new = seen - ((sure + 1) >> 1)
        fresh = np.empty_like(seen)
        fresh[:] = ids << 3
        np.putmask(new, sure == 0, fresh)
        fresh |= 7
        np.putmask(new, right, np.minimum(seen + 1, fresh))
        self.guesses[at] = new

    def count(self, context: np.ndarray, rates: np.ndarray, came_true: np.ndarray) -> None:
        """``came_true`` has ``_TRUE`` in the half of the guess that did."""
        self.rates[context] = rates - ((rates >> _RATE) & 0x07FF07FF) + came_true


def _shares(rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of the interval that the two guesses get."""
    return ((rates & 0xFFFF) + 1) << _TOTAL_BITS - 17, ((rates >> 16) + 1) << _TOTAL_BITS - 17


def order0_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to sum to a power of two with none below 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << max(16, len(symbols).bit_length() + 1)
    if total > 1 << _TOTAL_BITS - 4:
        raise ValueError("a frame may hold 524,287 different ids at most")
    share = 1 + counts * (total - len(symbols)) // max(1, counts.sum())
    if len(share):
        share[counts.argmax()] += total - share.sum()
    return symbols.astype(np.uint32), share.astype(np.uint32)


def encode_blocks(ids: np.ndarray, symbols: np.ndarray, share: np.ndarray) -> tuple[list[bytes], list[int]]:
    """Code and checksum of every block of ``BLOCK_IDS`` ids."""
    n = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros((2, n * BLOCK_IDS), np.int32)
    padded[0, :len(ids)], padded[1, :len(ids)] = ids, np.searchsorted(symbols, ids)
    ids_by_step, place = (np.ascontiguousarray(x.reshape(n, BLOCK_IDS).T) for x in padded)
    rows = np.concatenate([np.zeros((2, n), np.int32), ids_by_step])  # each block takes two ids of 0 to stand before it
    bits = int(share.sum()).bit_length() - 1
    below = (np.cumsum(share, dtype=np.int64) - share).astype(np.uint32)
    model = _Model(n)
    span = np.full(n, (1 << 64) - 1, np.uint64)
    digits = np.zeros((n, BLOCK_IDS + 3), np.uint64)  # sums of 32-bit digits; carries are settled at the end
    flat, width = digits.reshape(-1), digits.shape[1]
    at = np.arange(n, dtype=np.int64) * width
    whole = (len(ids) - 1) % BLOCK_IDS + 1  # the last block may be shorter
    steps = sorted({*range(0, BLOCK_IDS, _AHEAD), whole, BLOCK_IDS}) if n > 1 else [*range(0, whole, _AHEAD), whole] if n else []
    for first, end in pairwise(steps):
        m = n if first < whole else n - 1
        x = rows[first + 2:end + 2, :m]
        guesses = model.places(rows[first + 1:end + 1, :m].astype(np.int64), rows[first:end, :m].astype(np.int64))
        seen = np.empty(guesses.shape, np.int32)
        for now, where, new in zip(seen, guesses, x, strict=True):
            model.guesses.take(where, out=now, mode="clip")
            model.learn(where, now, now >> 3 == new, new)
        guessed = seen >> 3
        is2, is1 = guessed[:, 0] == x, guessed[:, 1] == x
        is1 &= ~is2
        came_true = is2 * np.uint32(_TRUE) + is1 * np.uint32(_TRUE << 16)
        rates = np.empty(x.shape, np.uint32)
        for now, where, new in zip(rates, model.contexts(seen, guessed), came_true, strict=True):
            model.rates.take(where, out=now, mode="clip")
            model.count(where, now, new)
        a, b = _shares(rates)
        unit = ((1 << _TOTAL_BITS) - a - b) >> bits
        of = place[first:end, :m]
        start = np.where(is2, 0, np.where(is1, a, a + b + below[of] * unit)).astype(np.uint64)
        size = np.where(is2, a, np.where(is1, b, share[of] * unit)).astype(np.uint64)
        part, short, left = np.empty(x.shape, np.uint64), np.empty(x.shape, bool), span[:m]
        for now, full, new in zip(part, short, size, strict=True):
            np.right_shift(left, _PART, out=now)
            np.multiply(now, new, out=left)
            np.less_equal(left, _LOW, out=full)
            np.putmask(left, full, left << _WORD)
        part *= start
        moved = np.cumsum(short, axis=0)
        where = (at[:m] + moved - short).reshape(-1)
        np.add.at(flat, where, (part >> _WORD).reshape(-1))
        np.add.at(flat, where + 1, (part & _LOW).reshape(-1))
        at[:m] += moved[-1]
    for i in range(width - 1, 0, -1):
        digits[:, i - 1] += digits[:, i] >> _WORD
        digits[:, i] &= _LOW
    used = at - np.arange(n) * width + 2
    blocks = [digits[i, :used[i]].astype(">u4").tobytes() for i in range(n)]
    return blocks, [zlib.crc32(b) for b in blocks]


def decode_blocks(blocks: list[bytes], checksums: list[int], n_ids: int, symbols: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The ids of consecutive full blocks, of which the last may be shorter."""
    for i, (block, checksum) in enumerate(zip(blocks, checksums, strict=True)):
        if zlib.crc32(block) != checksum:
            raise ValueError(f"block {i} is damaged: its checksum doesn't match")
    n = len(blocks)
    width = max((len(b) // 4 for b in blocks), default=0) + 3
    digits = np.zeros((n, width), np.uint64)
    for i, b in enumerate(blocks):
        digits[i, :len(b) // 4] = np.frombuffer(b, ">u4")
    flat, at = digits.reshape(-1), np.arange(n, dtype=np.int64) * width + 2
    bits = int(share.sum()).bit_length() - 1
    below = (np.cumsum(share, dtype=np.int64) - share).astype(np.uint32)
    owner = np.repeat(np.arange(len(share)), share)
    symbols, share = symbols.astype(np.int32), share.astype(np.uint32)
    model = _Model(n)
    span = np.full(n, (1 << 64) - 1, np.uint64)
    value = (digits[:, 0] << _WORD) | digits[:, 1] if n else span
    out = np.zeros((BLOCK_IDS, n), np.int32)
    last = before = np.zeros(n, np.int64)
    for step in range(min(BLOCK_IDS, n_ids)):
        if step == (n_ids - 1) % BLOCK_IDS + 1:  # the last block may be shorter
            n -= 1
            span, value, at, last, before = (x[:n] for x in (span, value, at, last, before))
        guesses = model.places(last, before)
        seen = model.guesses.take(guesses, mode="clip")
        guessed = seen >> 3
        context = model.contexts(seen, guessed)
        rates = model.rates.take(context, mode="clip")
        a, b = _shares(rates)
        both = a + b
        unit = ((1 << _TOTAL_BITS) - both) >> bits
        span >>= _PART
        slot = (value // span).astype(np.uint32)
        is2, is1 = slot < a, slot < both
        is1 ^= is2
        p = owner.take((slot - both) // unit, mode="clip")  # of no use where a guess is right
        x, start, size = symbols.take(p), below.take(p), share.take(p)
        start *= unit
        start += both
        size *= unit
        for right, guess, begin, length in ((is1, guessed[1], a, b), (is2, guessed[0], 0, a)):
            np.putmask(x, right, guess)
            np.putmask(start, right, begin)
            np.putmask(size, right, length)
        model.learn(guesses, seen, guessed == x, x)
        model.count(context, rates, is2 * np.uint32(_TRUE) + is1 * np.uint32(_TRUE << 16))
        value -= span * start
        span *= size
        short = np.flatnonzero(span <= _LOW)
        value[short] = (value[short] << _WORD) | flat[at[short]]
        span[short] <<= _WORD
        at[short] += 1
        out[step, :n] = x
        last, before = x.astype(np.int64), last
    return out.T.reshape(-1)[:n_ids].astype(np.uint32)
