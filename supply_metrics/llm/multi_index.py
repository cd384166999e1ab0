"""An inverted multi-index: exact search by inner product that looks at the best cells first.

Each half of the dimensions has a codebook of its own; a pair of codewords names a cell.
No row of a cell can score higher than both half-scores of its codewords plus what
their radii allow, so a search that visits cells by falling bounds can stop for certain.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

CELL_ROWS = 64         # rows in a cell on average
SAMPLE_ROWS = 4096     # rows that a codebook is fitted to; every row is indexed
FITTING_ROUNDS = 5
MOST_WORDS = 128
VISIT_ROWS = 512       # rows that are scored at once


def nearest(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The number of the nearest codeword of each row."""
    squares = (book * book).sum(axis=1) / 2
    return np.concatenate([(squares - rows[i:i + 10_000] @ book.T).argmin(axis=1) for i in range(0, len(rows), 10_000)])


def codebook(rows: np.ndarray, words: int) -> np.ndarray:
    """``words`` means of a sample of ``rows``."""
    random = np.random.default_rng(0)
    sample = rows[random.permutation(len(rows))[:SAMPLE_ROWS]]
    book = sample[:words].copy()
    for _ in range(FITTING_ROUNDS):
        word = nearest(sample, book)
        sizes = np.bincount(word, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, word, sample)
        book[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return book


class MultiIndex:
    def __init__(self, vectors: np.ndarray):
        words = int(np.clip(np.sqrt(len(vectors) / CELL_ROWS), 1, MOST_WORDS))
        self.middle = vectors.shape[1] // 2
        self.books, self.radii, cell = [], [], np.zeros(len(vectors), int)
        for half in (vectors[:, :self.middle], vectors[:, self.middle:]):
            book = codebook(half, words)
            word = nearest(half, book)
            radius = np.zeros(len(book))
            np.maximum.at(radius, word, np.sqrt(((half - book[word]) ** 2).sum(axis=1)))
            self.books.append(book)
            self.radii.append(radius)
            cell = cell * len(book) + word
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(len(self.books[0]) * len(self.books[1]) + 1))
        self.vectors = vectors[self.order]
        self.slack = 1e-9 * np.sqrt((vectors * vectors).sum(axis=1).max())  # for rounding

    def search(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows and their scores, cell after cell, with the highest score that a row not yet seen can have."""
        bounds, by_bound = [], []
        for half, book, radius in zip((query[:self.middle], query[self.middle:]), self.books, self.radii):
            bound = book @ half + radius * np.sqrt(half @ half)
            by_bound.append(np.argsort(-bound))
            bounds.append(bound[by_bound[-1]].tolist())
        slack = self.slack * np.sqrt(query @ query)
        first, second, width = *bounds, len(bounds[1])
        heap, found, n = [(-first[0] - second[0], 0, 0)], [], 0
        while heap:
            _, i, j = heappop(heap)
            # Each pair of ranks is entered once: by the pair to its left, or from above in the first column.
            if j + 1 < width:
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = by_bound[0][i] * width + by_bound[1][j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if start < end:
                found.append((start, end))
                n += end - start
            if found and (n >= VISIT_ROWS or not heap):
                scores = np.concatenate([self.vectors[a:b] @ query for a, b in found])
                rows = np.concatenate([self.order[a:b] for a, b in found])
                yield rows, scores, slack - heap[0][0] if heap else -np.inf
                found, n = [], 0
