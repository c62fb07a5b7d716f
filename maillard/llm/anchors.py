"""Places in a byte string that are chosen by the bytes around them, so that equal passages have them alike."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[0] = 1
    return np.cumprod(found, dtype=np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ h >> np.uint64(29)) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ h >> np.uint64(32)


def _sliding(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours, from running ones in blocks of that width."""
    blocks = np.concatenate([x, np.full(-len(x) % width, x[-1])]).reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return best(back[:n], ahead[width - 1 : width - 1 + n])


class Anchors:
    """Chooses, in every ``length`` bytes, the part of ``part`` bytes with the least hash."""

    def __init__(self, length: int, part: int):
        self.length, self.part, self.width = length, part, length - part + 1
        size = _BLOCK + 4 * length + 1
        self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the chosen parts, their hashes, and hashes of all bytes that a string holding them can have."""
        found = [self._block(text, start) for start in range(0, len(text), _BLOCK)] if len(text) >= self.length else []
        found = [f for f in found if f is not None]
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3

    def _block(self, text: np.ndarray, start: int) -> tuple[np.ndarray, ...] | None:
        first = max(0, start - 2 * self.length)
        b = text[first : start + _BLOCK + 2 * self.length]
        if len(b) < self.length:
            return None
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((b.astype(np.uint64) + np.uint64(1)) * self.up[: len(b)], dtype=np.uint64)])
        between = lambda lo, hi: _mixed((sums[hi] - sums[lo]) * self.down[lo])
        at = np.arange(len(b) - self.part + 1)
        h = between(at, at + self.part)
        least = _sliding(h, self.width, np.minimum)
        edge = np.zeros(self.width - 1, np.uint64)
        chosen = np.flatnonzero(h == _sliding(np.concatenate([edge, least, edge]), self.width, np.maximum))
        chosen = chosen[(chosen + first >= start) & (chosen + first < start + _BLOCK)]
        lo, hi = np.maximum(chosen - self.width + 1, 0), np.minimum(chosen + self.length, len(b))
        around = between(lo, hi) ^ _mixed((chosen - lo).astype(np.uint64) * np.uint64(4096) + (hi - lo).astype(np.uint64))
        return chosen + first, h[chosen].view(np.int64), around.view(np.int64)
