"""Counting short phrases in a trie of hash containers, spilled as sorted runs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa

LONGEST = 4
# Word numbers of a task fit in 21 bits, so three of them make one key.
BITS = 21
MASK = (1 << BITS) - 1
LOW = (1 << 32) - 1
NOTHING, END = 0, 1

_PUNCTUATION = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
_ZSTD = pa.Codec("zstd")


class Words(defaultdict):
    """Numbers of the words met so far; 0 stands for no word, 1 for the end of a piece."""

    def __init__(self):
        super().__init__()
        self.default_factory = self.__len__
        self[b""], self[b"\n"] = NOTHING, END

    def numbers(self, text: str) -> np.ndarray:
        """The words of a text, A-Z in lower case, with an end after each piece."""
        marked = text.encode("utf-8").lower().translate(_PUNCTUATION).replace(b"\n", b" \n ") + b" \n"
        found = np.fromiter(map(self.__getitem__, marked.split(b" ")), np.int64)
        return found[found != NOTHING]


class PhraseTrie:
    """Counts of word windows: each word with up to three that follow it in its piece.

    The trie is shallow. Below a first word hangs a container, a hash table of the windows'
    other words. A container that grows too large bursts into one for each second word.
    """

    def __init__(self, burst: int = 50_000):
        self.burst, self.subtrees, self.entries = burst, {}, 0

    def add(self, numbers: np.ndarray) -> None:
        """Count the windows of a sequence of word numbers with ends."""
        ahead = np.concatenate([numbers, np.full(LONGEST, END)])
        columns = [ahead[k : k + len(numbers)] for k in range(LONGEST)]
        for k in range(1, LONGEST):
            columns[k] = np.where((columns[k] == END) | (columns[k - 1] == NOTHING), NOTHING, columns[k])
        rest = columns[1] << 2 * BITS | columns[2] << BITS | columns[3]
        used = np.flatnonzero((columns[0] != END) & (columns[1] != NOTHING))
        used = used[np.argsort(columns[0][used], kind="stable")]
        first, rest = columns[0][used], rest[used]
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        keys = rest.tolist()
        for word, begin, end in zip(first[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            self._count(word, keys[begin:end])

    def _count(self, word: int, keys: list[int]) -> None:
        below = self.subtrees.get(word)
        if below is None:
            below = self.subtrees[word] = Counter()
        if isinstance(below, Counter):
            self.entries -= len(below)
            below.update(keys)
            self.entries += len(below)
            if len(below) > self.burst:
                parts = self.subtrees[word] = defaultdict(Counter)
                for key, n in below.items():
                    parts[key >> 2 * BITS][key] = n
            return
        by_second = defaultdict(list)
        for key in keys:
            by_second[key >> 2 * BITS].append(key)
        for second, some in by_second.items():
            container = below[second]
            self.entries -= len(container)
            container.update(some)
            self.entries += len(container)

    def take(self, keep: int) -> np.ndarray:
        """Remove whole subtrees, the largest first, until ``keep`` entries are left; their windows
        as rows of four word numbers and a count."""
        sizes = {w: len(below) if isinstance(below, Counter) else sum(map(len, below.values())) for w, below in self.subtrees.items()}
        containers, first = [], []
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.entries <= keep:
                break
            below = self.subtrees.pop(word)
            containers += [below] if isinstance(below, Counter) else below.values()
            first += [word] * (len(containers) - len(first))
            self.entries -= sizes[word]
        lengths = np.fromiter(map(len, containers), np.int64, len(containers))
        keys, counts = (np.fromiter(chain.from_iterable(each), np.int64, lengths.sum()) for each in (containers, (c.values() for c in containers)))
        return np.stack([np.repeat(np.array(first, np.int64), lengths), keys >> 2 * BITS, keys >> BITS & MASK, keys & MASK, counts], axis=1)


def sorted_runs(windows: np.ndarray, words: list[bytes], parts: int) -> Iterator[tuple[int, bytes]]:
    """Cut windows by their first two words into (part, run): the run's own words, then its windows in order."""
    if not len(windows):
        return
    prints = np.fromiter(map(crc32, words), np.int64, len(words))
    part = (prints[windows[:, 0]] * 31 + prints[windows[:, 1]]) % parts
    windows = windows[np.lexsort((windows[:, 3], windows[:, 2], windows[:, 1], windows[:, 0], part))]
    cuts = np.flatnonzero(np.diff(np.sort(part))) + 1
    for rows, number in zip(np.split(windows, cuts), np.unique(part).tolist()):
        used, numbered = np.unique(np.append(rows[:, :LONGEST], NOTHING), return_inverse=True)
        names = b"\n".join(words[k] for k in used.tolist())
        table = np.column_stack([numbered[:-1].reshape(-1, LONGEST), rows[:, LONGEST]]).T.astype("<u4" if rows[:, LONGEST].max() < 2**32 else "<u8")
        head = np.array([len(names), len(rows), table.itemsize], "<i8").tobytes()
        plain = head + names + table.tobytes()
        yield number, len(plain).to_bytes(8, "little") + _ZSTD.compress(plain, asbytes=True)


def merged_counts(runs: list[bytes], least: int) -> Iterator[tuple[str, int, int]]:
    """Merge the runs of one part; (phrase, words, count) of every phrase of two to four words with ``least`` places."""
    words, firsts, lasts, counts = Words(), [], [], []
    for run in runs:
        plain = _ZSTD.decompress(run[8:], int.from_bytes(run[:8], "little"), asbytes=True)
        size, rows, width = np.frombuffer(plain, "<i8", 3).tolist()
        own = np.fromiter(map(words.__getitem__, plain[24 : 24 + size].split(b"\n")), np.int64)
        table = np.frombuffer(plain, f"<u{width}", offset=24 + size).reshape(LONGEST + 1, rows)
        # Two words make one number, so that a part takes little memory and is sorted by two columns.
        firsts.append(own[table[0]] << 32 | own[table[1]])
        lasts.append(own[table[2]] << 32 | own[table[3]])
        counts.append(table[LONGEST].copy())
    first, last = np.concatenate(firsts), np.concatenate(lasts)
    firsts.clear(), lasts.clear()
    order = np.lexsort((last, first))
    first, last = first[order], last[order]
    times = np.concatenate(counts)[order].astype(np.int64)
    counts.clear()
    del order
    names = list(words)
    changed = np.diff(first, prepend=-1) != 0
    for length in range(2, LONGEST + 1):
        if length > 2:
            part = last >> 32 * (LONGEST - length)
            changed[1:] |= part[1:] != part[:-1]
        starts = np.flatnonzero(changed)
        found = np.add.reduceat(times, starts)
        numbers = [first[starts] >> 32, first[starts] & LOW, last[starts] >> 32, last[starts] & LOW][:length]
        often = (found >= least) & (numbers[-1] != NOTHING)
        for *phrase, count in zip(*(n[often].tolist() for n in numbers), found[often].tolist()):
            yield b" ".join(names[k] for k in phrase).decode("utf-8"), length, count
