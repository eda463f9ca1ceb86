"""A run-length index of a text: its Burrows-Wheeler transform in runs, with
suffix positions at run ends, and matching statistics streamed against it."""

from __future__ import annotations

import numpy as np


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(new) - 1
    return order, rank, int(new.sum())


class RunIndex:
    """Index of several byte strings, each followed by a separator of its own.

    Suffixes are sorted by prefix doubling. A run of equal letters in the
    transform is kept as its start, its letter, the suffix positions at both
    ends and the place its first row maps to; repetitive texts have few runs.
    Between two runs of a letter lies a threshold, where the common prefix is
    shortest: above it the upper run continues a match best, below it the lower.
    """

    def __init__(self, parts: list[bytes]):
        sizes = np.array([len(p) + 1 for p in parts])
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        text = np.frombuffer(b"\0".join([*parts, b""]), np.uint8).astype(np.int64)
        text[self.starts[1:] - 1] = 256 + np.arange(len(parts))
        self.text, n = text, len(text)
        levels, step = [(1, text)], 1
        order, rank, different = _ranked(text)
        while different < n:
            after = np.zeros(n, np.int64)
            after[: n - step] = rank[step:] + 1 if step < n else 0
            order, rank, different = _ranked(rank * (n + 1) + after)
            step *= 2
            levels.append((step, rank.astype(np.int32)))
        # Common prefixes of neighbouring suffixes, from the ranks of each length.
        common = np.zeros(n, np.int64)
        upper, lower = order[:-1].copy(), order[1:].copy()
        for size, known in reversed(levels):
            same = (np.maximum(upper, lower) < n) & (known[np.minimum(upper, n - 1)] == known[np.minimum(lower, n - 1)])
            common[1:] += size * same
            upper += size * same
            lower += size * same
        self.common, self.order = common, order
        letters = text[order - 1]
        head = np.ones(n, bool)
        head[1:] = letters[1:] != letters[:-1]
        self.run = np.flatnonzero(head)
        self.letter = letters[self.run]
        ends = np.append(self.run[1:], n) - 1
        self.first, self.last, self.end = order[self.run], order[ends], ends
        by_letter = np.argsort(self.letter, kind="stable")
        length = (ends - self.run + 1)[by_letter]
        self.target = np.empty(len(self.run), np.int64)
        self.target[by_letter] = np.cumsum(length) - length
        # The run of each row, looked up at every letter read, and how far the
        # rows of a run move when they are mapped.
        self.run_of = np.repeat(np.arange(len(self.run), dtype=np.int32), ends - self.run + 1)
        self.shift = self.target - self.run
        # Runs by letter and place, to find the nearest run of a letter.
        self.by_letter, self.size = by_letter, n
        self.keys = self.letter[by_letter] * n + self.run[by_letter]
        self.threshold = np.zeros(len(self.run), np.int64)
        place = common * n + np.arange(n)
        for letter in np.unique(self.letter[self.letter < 256]):
            own = np.flatnonzero(self.letter == letter)
            if len(own) > 1:
                cuts = np.stack([ends[own[:-1]] + 1, self.run[own[1:]] + 1], 1).ravel()
                cuts[-1] = min(cuts[-1], n)
                lows = np.minimum.reduceat(np.append(place, np.iinfo(np.int64).max), cuts)[::2]
                self.threshold[own[1:]] = lows % n

    def pointers(self, texts: list[bytes]) -> list[np.ndarray]:
        """For every place in each text, a place in the index where the
        longest match with what follows begins. All texts are read at once,
        from their ends."""
        rank_of = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in rank_of])
        grid = np.zeros((int(lengths[0]), len(texts)), np.int64)
        for column, i in enumerate(rank_of):
            grid[: lengths[column], column] = np.frombuffer(texts[i], np.uint8)[::-1]
        found = np.zeros(grid.shape, np.int32)
        row, at = np.zeros(len(texts), np.int64), np.full(len(texts), self.order[0])
        active = np.searchsorted(-lengths, -np.arange(len(grid)), side="left")
        for step in range(len(grid)):
            width = active[step]
            row, at, letter = row[:width], at[:width], grid[step, :width]
            run = self.run_of[row]
            other = np.flatnonzero(self.letter[run] != letter)
            if len(other):
                wanted, here = letter[other], row[other]
                below = np.searchsorted(self.keys, wanted * self.size + here)
                lower = self.by_letter[np.minimum(below, len(self.keys) - 1)]
                upper = self.by_letter[np.maximum(below - 1, 0)]
                has_lower, has_upper = self.letter[lower] == wanted, (self.letter[upper] == wanted) & (below > 0)
                has_lower &= below < len(self.keys)
                up = has_upper & (~has_lower | (here < self.threshold[lower]))
                chosen = np.where(up, upper, lower)
                some = up | has_lower
                row[other] = np.where(some, np.where(up, self.end[chosen], self.run[chosen]), 0)
                at[other] = np.where(some, np.where(up, self.last[chosen], self.first[chosen]), self.order[0])
                run[other] = np.where(some, chosen, 0)
                lost = other[~some]
            row = row + self.shift[run]
            at = at - 1
            if len(other) and len(lost):
                row[lost], at[lost] = 0, self.order[0]
            found[step, :width] = at
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(texts)
        for column, i in enumerate(rank_of):
            out[i] = found[: lengths[column], column][::-1]
        return out
