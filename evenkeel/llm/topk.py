"""The highest scores of a tile of a score matrix, with ties settled by id."""

from __future__ import annotations

import numpy as np

LEAST = np.iinfo(np.int64).min


def first_of(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each group's ``k`` highest scores, highest first; equal scores by smaller id."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def highest(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` highest allowed integer scores.

    All columns that tie with the last one are compared by id before any is dropped.
    """
    if not scores.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    scores = np.where(allowed, scores, LEAST)
    last = max(0, scores.shape[1] - k)
    row, column = np.nonzero((scores >= np.partition(scores, last, axis=1)[:, last, None]) & allowed)
    kept = first_of(row, scores[row, column], ids[column], k)
    return row[kept], column[kept]
