"""XXH64 of many slices of one buffer at once, in NumPy."""

from __future__ import annotations

import numpy as np

#: The five primes of XXH64.
P1, P2, P3, P4, P5 = (
    np.uint64(11400714785074694791),
    np.uint64(14029467366897019727),
    np.uint64(1609587929392839161),
    np.uint64(9650029242287828579),
    np.uint64(2870177450012600261),
)
#: Slices hashed together; their working arrays then stay in the CPU cache.
TOGETHER = 1 << 15


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _mix(lane: np.ndarray, state: np.ndarray | np.uint64) -> np.ndarray:
    return _turn(state + lane * P2, 31) * P1


def hash_slices(buffer: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of ``buffer[start:start + length]`` for each start and length."""
    padded = buffer + bytes(40)
    views = {
        size: np.ndarray((len(padded) - 7,), dtype=f"<u{size}", buffer=padded, strides=(1,)) for size in (1, 4, 8)
    }
    result = np.empty(len(starts), np.uint64)
    with np.errstate(over="ignore"):
        for at in range(0, len(starts), TOGETHER):
            part = slice(at, at + TOGETHER)
            result[part] = _hash(views, starts[part], lengths[part], np.uint64(seed))
    return result


def _hash(views: dict[int, np.ndarray], at: np.ndarray, lengths: np.ndarray, seed: np.uint64) -> np.ndarray:
    state = np.full(len(at), seed + P5)
    long = np.flatnonzero(lengths >= 32)
    if len(long):
        state[long] = _stripes(views[8], at[long], lengths[long] // 32, seed)
    state += lengths.astype(np.uint64)
    at, rest = at + lengths // 32 * 32, lengths % 32
    for _ in range(3):
        state = np.where(rest >= 8, _turn(state ^ _mix(views[8][at], np.uint64(0)), 27) * P1 + P4, state)
        at, rest = np.where(rest >= 8, at + 8, at), np.where(rest >= 8, rest - 8, rest)
    state = np.where(rest >= 4, _turn(state ^ views[4][at].astype(np.uint64) * P1, 23) * P2 + P3, state)
    at, rest = np.where(rest >= 4, at + 4, at), np.where(rest >= 4, rest - 4, rest)
    for i in range(3):
        state = np.where(rest > i, _turn(state ^ views[1][at + i].astype(np.uint64) * P5, 11) * P1, state)
    state = (state ^ state >> np.uint64(33)) * P2
    state = (state ^ state >> np.uint64(29)) * P3
    return state ^ state >> np.uint64(32)


def _stripes(words: np.ndarray, at: np.ndarray, stripes: np.ndarray, seed: np.uint64) -> np.ndarray:
    """State after the whole 32-byte stripes of slices that have at least one."""
    sums = [np.full(len(at), s) for s in (seed + P1 + P2, seed + P2, seed, seed - P1)]
    going, done = np.arange(len(at)), 0
    while len(going):
        for lane, total in enumerate(sums):
            total[going] = _mix(words[at[going] + 32 * done + 8 * lane], total[going])
        done += 1
        going = going[stripes[going] > done]
    state = _turn(sums[0], 1) + _turn(sums[1], 7) + _turn(sums[2], 12) + _turn(sums[3], 18)
    for total in sums:
        state = (state ^ _mix(total, np.uint64(0))) * P1 + P4
    return state
