"""Byte-pair merging of many short sequences at once, held as one ragged numpy array."""

from __future__ import annotations

import numpy as np

#: Rank of neighbours that no merge joins.
NEVER = np.iinfo(np.int64).max


class RaggedMerger:
    """Applies a merge table to batches of symbol sequences.

    ``left``, ``right``, ``rank`` and ``merged`` describe the merges by symbol number;
    lower ranks go first, and of equal ranks the leftmost.
    """

    def __init__(self, left, right, rank, merged, n_symbols: int):
        key = np.asarray(left, np.int64) * n_symbols + np.asarray(right, np.int64)
        order = np.argsort(key, kind="stable")
        self.n_symbols, self.key = n_symbols, key[order]
        self.rank, self.merged = np.asarray(rank, np.int64)[order], np.asarray(merged, np.int64)[order]
        # A merge whose result can join a neighbour at no worse a rank must finish before the
        # next occurrence is touched; all other merges apply to a whole sequence at once.
        best = np.full(n_symbols, NEVER)
        np.minimum.at(best, np.asarray(left, np.int64), np.asarray(rank, np.int64))
        np.minimum.at(best, np.asarray(right, np.int64), np.asarray(rank, np.int64))
        self.single = best[self.merged] <= self.rank

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of the merge table for each pair, or -1. Negative symbols are unknown and never merge."""
        if not len(self.key):
            return np.full(len(left), -1)
        key = left * self.n_symbols + right
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where((self.key[at] == key) & (left >= 0) & (right >= 0), at, -1)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every sequence to its end; returns the surviving symbols and each sequence's number of them.

        ``symbols`` holds the sequences one after the other, none of them empty.
        """
        sym = np.asarray(symbols, np.int64).copy()
        lengths = np.asarray(lengths, np.int64)
        done_of, done_sym = [], []
        seq = np.repeat(np.arange(len(lengths)), lengths)
        pair = np.full(len(sym), -1)
        if len(sym) > 1:
            pair[:-1] = np.where(seq[:-1] == seq[1:], self._find(sym[:-1], sym[1:]), -1)
        while len(sym):
            rank = np.where(pair >= 0, self.rank[pair] if len(self.rank) else NEVER, NEVER)
            starts = np.flatnonzero(np.r_[True, seq[1:] != seq[:-1]])
            sizes = np.diff(np.r_[starts, len(seq)])
            lowest = np.minimum.reduceat(rank, starts)
            over = np.repeat(lowest == NEVER, sizes)
            if over.any():
                done_of.append(seq[over])
                done_sym.append(sym[over])
                go = ~over
                sym, seq, pair, rank = sym[go], seq[go], pair[go], rank[go]
                sizes, lowest = sizes[lowest != NEVER], lowest[lowest != NEVER]
                if not len(sym):
                    break
            hit = rank == np.repeat(lowest, sizes)
            at = np.flatnonzero(hit)
            # Of overlapping occurrences every second one counts, from the left.
            fresh = np.r_[True, np.diff(at) != 1]
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            keep = (np.arange(len(at)) - first) % 2 == 0
            leftmost = np.r_[True, seq[at[1:]] != seq[at[:-1]]]
            at = at[keep & (leftmost | ~self.single[pair[at]])]
            sym[at] = self.merged[pair[at]]
            stay = np.ones(len(sym), bool)
            stay[at + 1] = False
            moved = np.cumsum(stay) - 1
            sym, seq, pair = sym[stay], seq[stay], pair[stay]
            at = moved[at]
            changed = np.zeros(len(sym), bool)
            changed[at] = changed[at[at > 0] - 1] = True
            touched = np.flatnonzero(changed)
            pair[touched] = -1
            inner = touched[touched < len(sym) - 1]
            inner = inner[seq[inner] == seq[inner + 1]]
            pair[inner] = self._find(sym[inner], sym[inner + 1])
        if not done_of:
            return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
        of, out = np.concatenate(done_of), np.concatenate(done_sym)
        return out[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(lengths))
