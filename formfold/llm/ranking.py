"""Keeping the best few candidates of many queries at once, ties included."""

from __future__ import annotations

import numpy as np

NONE = -1


def empty_lists(queries: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and candidates of ``queries`` lists of ``k`` places, all free."""
    return np.full((queries, k), -np.inf), np.full((queries, k), NONE)


def keep_best(scores: np.ndarray, found: np.ndarray, at: np.ndarray, new_scores: np.ndarray, new: np.ndarray) -> None:
    """Puts candidates into the lists ``at`` which they belong, in place.

    Each list keeps its highest scores, highest first; of equal scores those of
    the smaller candidate numbers. Candidates are new to their list.
    """
    lists, inverse = np.unique(at, return_inverse=True)
    k = scores.shape[1]
    place = np.concatenate([np.repeat(np.arange(len(lists)), k), inverse.ravel()])
    score = np.concatenate([scores[lists].ravel(), new_scores])
    candidate = np.concatenate([found[lists].ravel(), new])
    order = np.lexsort((candidate, -score, place))
    place, score, candidate = place[order], score[order], candidate[order]
    rank = np.arange(len(place)) - np.searchsorted(place, np.arange(len(lists)))[place]
    best = rank < k
    scores[lists[place[best]], rank[best]] = score[best]
    found[lists[place[best]], rank[best]] = candidate[best]
