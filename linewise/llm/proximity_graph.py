"""A directed graph for nearest-neighbour search, pruned so that edges point in different directions.

Points are directions, vectors of length 1, so the nearest one has the largest inner product.
Points join the graph in batches that double.  A beam search proposes neighbours for each;
from near to far, one is kept unless a kept neighbour is closer to it, by a factor, than
the point itself.  Each edge is also offered in reverse.  All searches of a batch advance
together, one numpy step for all of them.
"""

from __future__ import annotations

import numpy as np

DEGREE = 40
#: How much closer a kept neighbour has to be to a candidate to drop it.
RELAXED = 1.2
BUILD_BEAM = 80
_BATCH = 1024
_EXPANDED = 4  # beam entries that one step expands


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best points found for each query, best first, and their inner products; -1 where there are fewer.

    ``edges`` has the neighbours of each point, -1 where there are fewer; searches begin at point 0.
    """
    count, rows = len(queries), np.arange(len(queries))[:, None]
    found = np.full((count, beam), -1)
    score = np.full((count, beam), -np.inf, np.float32)
    waiting = np.zeros((count, beam), bool)
    seen = np.zeros((count, len(edges) + 1), bool)  # the last column is for missing neighbours
    seen[:, [0, -1]] = True
    found[:, 0], score[:, 0], waiting[:, 0] = 0, queries @ points[0], True
    active = np.arange(count)
    while len(active):
        own = rows[: len(active)]
        open_score = np.where(waiting[active], score[active], -np.inf)
        pick = np.argpartition(-open_score, _EXPANDED - 1, axis=1)[:, :_EXPANDED] if beam > _EXPANDED else np.argsort(-open_score, axis=1)
        from_ = np.where(waiting[active[:, None], pick], found[active[:, None], pick], -1)
        waiting[active[:, None], pick] = False
        near = np.where(from_[:, :, None] >= 0, edges[from_], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near]] = -1
        seen[active[:, None], near] = True
        value = np.matmul(points[near], queries[active][:, :, None])[:, :, 0]
        value[near < 0] = -np.inf
        all_score = np.concatenate([score[active], value], axis=1)
        best = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
        score[active] = all_score[own, best]
        found[active] = np.concatenate([found[active], near], axis=1)[own, best]
        waiting[active] = np.concatenate([waiting[active], near >= 0], axis=1)[own, best]
        active = active[waiting[active].any(axis=1)]
    order = np.argsort(-score, axis=1, kind="stable")
    return found[rows, order], score[rows, order]


def _pruned(points: np.ndarray, at: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Of each point's candidates (-1: none) at most ``degree`` that lie in different directions."""
    vectors = points[near]
    own = 1 - np.matmul(vectors, points[at][:, :, None])[:, :, 0]  # half the squared distance
    own[near < 0] = np.inf
    order = np.argsort(own, axis=1, kind="stable")
    rows = np.arange(len(at))[:, None]
    near, own, vectors = near[rows, order], own[rows, order], vectors[rows, order]
    between = 1 - np.matmul(vectors, vectors.transpose(0, 2, 1))
    left = np.isfinite(own)
    kept = np.full((len(at), degree), -1)
    rows = rows[:, 0]
    for k in range(degree):
        pick = left.argmax(axis=1)
        some = left[rows, pick]
        if not some.any():
            break
        kept[some, k] = near[rows, pick][some]
        left &= RELAXED**2 * between[rows, pick] > own
        left[rows, pick] = False
    return kept


def build(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> np.ndarray:
    """Neighbours of each point, -1 where there are fewer.  The order of points should be random."""
    n = len(points)
    edges = np.full((n, degree), -1)
    done = min(n, 1)
    while done < n:
        new = np.arange(done, min(n, done + min(done, _BATCH)))
        proposed, _ = beam_search(points[:done], edges[:done], points[new], beam)
        edges[new] = _pruned(points, new, proposed, degree)
        target, source = edges[new].ravel(), np.repeat(new, degree)
        target, source = target[target >= 0], source[target >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        at, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        for low in range(0, int(count.max()), degree):  # at most ``degree`` offers at a time
            chosen = (place >= low) & (place < low + degree)
            some = np.unique(target[chosen])
            offers = np.full((len(some), degree), -1)
            offers[np.searchsorted(some, target[chosen]), place[chosen] - low] = source[chosen]
            both = np.concatenate([edges[some], offers], axis=1)
            full = (both >= 0).sum(axis=1) > degree
            both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
            edges[some[~full]] = both[~full, :degree]
            if full.any():
                edges[some[full]] = _pruned(points, some[full], both[full], degree)
        done = new[-1] + 1
    return edges
