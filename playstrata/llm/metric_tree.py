"""One M-tree (Ciaccia, Patella and Zezula, 1997), as a task builds and searches it.

Inner products are no metric. One more coordinate lifts all points onto a sphere, on which the
nearest point to a query is the one with the highest inner product (Bachrach et al., 2014).
Distances serve only to rule points out; results are ranked by the products themselves.
"""

from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np

from playstrata.llm.arrays import run_starts

_SPLITS_PER_LEVEL = 4

# Queries whose bounds for a page differ by less than this share of the sphere visit it together.
_BOUND_STEP = 0.25

# Far more than rounding can take from a distance, so that no tie is ever ruled out.
_TOLERANCE = 1e-5

_INT64_LIMITS = np.iinfo(np.int64)


class Page(NamedTuple):
    """A node. Its entries are stored points in a leaf, and routing points otherwise.

    ``targets`` holds a stored point's id, or the number of the page below a routing point. All
    points down there lie within its entry of ``radii``. ``parent_distances`` are measured to the
    routing point of this page. The root is the last page.
    """

    is_leaf: bool
    targets: np.ndarray
    points: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


def build_tree(
    ids: np.ndarray, points: np.ndarray, page_size: int
) -> tuple[list[Page], float]:
    """Bulk-load the points. Returns the pages and the radius of the sphere they are lifted to."""
    squares = np.square(points, dtype=np.float64).sum(axis=1)
    lifted = np.column_stack([points, np.sqrt(squares.max() - squares)])
    pages: list[Page] = []

    def distances(members: np.ndarray, to: np.ndarray) -> np.ndarray:
        return np.linalg.norm(lifted[members] - to, axis=1)

    def halves(members: np.ndarray) -> list[np.ndarray]:
        """Split at the median between two far points, which balances even equal points."""
        if len(members) <= page_size:
            return [members]
        one = lifted[members[distances(members, lifted[members[0]]).argmax()]]
        other = lifted[members[distances(members, one).argmax()]]
        return np.array_split(members[np.argsort(lifted[members] @ (one - other))], 2)

    def store(members: np.ndarray) -> tuple[int, int, float]:
        """Store a subtree; return its page number, routing point and covering radius."""
        router = members[distances(members, lifted[members].mean(axis=0)).argmin()]
        is_leaf = len(members) <= page_size
        if is_leaf:
            targets = ids[members]
            entries = members
            radii = np.zeros(len(members))
        else:
            parts = [members]
            for _ in range(_SPLITS_PER_LEVEL):
                parts = [half for part in parts for half in halves(part)]
            targets, entries, radii = map(np.array, zip(*map(store, parts)))
        to_router = distances(entries, lifted[router])
        pages.append(Page(is_leaf, targets, points[entries], to_router, radii))
        return len(pages) - 1, router, distances(members, lifted[router]).max()

    top, router, radius = store(np.arange(len(ids)))
    pages.append(
        Page(False, np.array([top]), points[[router]], np.zeros(1), np.array([radius]))
    )
    return pages, float(np.sqrt(squares.max()))


class BestFirstSearch:
    """A best-first search of one tree for the ``k`` highest inner products of many queries.

    The queue holds visits of a page by a group of queries, the least lower bound first. A query
    takes no part in a visit once its k-th best point is nearer than that bound. ``products`` counts
    the inner products that had to be computed.
    """

    def __init__(
        self,
        pages: list[Page],
        sphere: float,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
    ) -> None:
        self._pages = pages
        self._sphere = sphere
        self._query_ids = ids
        self._queries = queries
        self._norms = np.linalg.norm(queries.astype(np.float64), axis=1)
        self._reach = np.full(len(ids), np.inf)
        self._filled = np.zeros(len(ids), np.int64)
        self._scores = np.zeros((len(ids), k), queries.dtype)
        self._ids = np.zeros((len(ids), k), np.int64)
        self._queue: list[tuple] = []
        self._ticket = count()
        self.products = 0

    def run(self, skip_own_id: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The query id, point id and score of every result. Ties go to the smaller id."""
        everyone = np.arange(len(self._queries))
        nought = np.zeros(len(self._queries))
        self._enqueue(len(self._pages) - 1, everyone, nought, nought)
        while self._queue:
            _, _, number, visitors, bounds, to_router = heappop(self._queue)
            waiting = bounds <= self._reach[visitors]
            if waiting.any():
                self._visit(
                    self._pages[number],
                    visitors[waiting],
                    to_router[waiting],
                    skip_own_id,
                )
        rows, places = self._held(everyone)
        return (
            self._query_ids[rows],
            self._ids[rows, places],
            self._scores[rows, places],
        )

    def _visit(
        self, page: Page, visitors: np.ndarray, to_router: np.ndarray, skip_own_id: bool
    ) -> None:
        # By the triangle inequality, the stored distances give these bounds without any product.
        least = np.abs(to_router[:, None] - page.parent_distances) - page.radii
        wanted = least <= self._reach[visitors, None]
        visitors = visitors[wanted.any(axis=1)]
        entries = np.flatnonzero(wanted.any(axis=0))
        scores = self._products(visitors, page.points[entries])
        targets = page.targets[entries]
        if page.is_leaf:
            self._offer(visitors, targets, scores, skip_own_id)
            return
        for target, radius, column in zip(
            targets, page.radii[entries], scores.T, strict=True
        ):
            distances = self._distances(visitors, column)
            self._enqueue(
                target, visitors, np.maximum(distances - radius, 0), distances
            )

    def _enqueue(
        self, page: int, visitors: np.ndarray, bounds: np.ndarray, to_router: np.ndarray
    ) -> None:
        steps = bounds // (_BOUND_STEP * self._sphere or 1)
        for step in np.unique(steps):
            group = steps == step
            visit = (page, visitors[group], bounds[group], to_router[group])
            heappush(self._queue, (bounds[group].min(), next(self._ticket), *visit))

    def _products(self, visitors: np.ndarray, points: np.ndarray) -> np.ndarray:
        queries = self._queries[visitors]
        products = queries.astype(np.float64) @ points.T.astype(np.float64)
        self.products += products.size
        if (
            queries.dtype.kind == "f"
            or self._norms[visitors].max(initial=0) * self._sphere < 2**52
        ):
            return products.astype(queries.dtype)
        exact = queries.astype(object) @ points.T.astype(object)
        return exact.clip(-_INT64_LIMITS.max, _INT64_LIMITS.max).astype(np.int64)

    def _distances(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """From queries, scaled to the sphere, to the points they have these products with."""
        norms = self._norms[rows]
        scaled = scores * self._sphere / np.where(norms > 0, norms, 1)
        return np.sqrt(np.maximum(self._sphere**2 * (1 + (norms > 0)) - 2 * scaled, 0))

    def _held(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row and place of every result that these queries hold so far."""
        which, places = np.nonzero(
            np.arange(self._ids.shape[1]) < self._filled[rows, None]
        )
        return rows[which], places

    def _offer(
        self,
        visitors: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        skip_own_id: bool,
    ) -> None:
        k = self._ids.shape[1]
        worst = self._scores[visitors, -1:]
        worst_id = self._ids[visitors, -1:]
        better = (scores > worst) | (scores == worst) & (ids < worst_id)
        better |= self._filled[visitors, None] < k
        if skip_own_id:
            better &= ids != self._query_ids[visitors, None]
        which, entries = np.nonzero(better)
        changed = np.unique(visitors[which])
        held = self._held(changed)
        rows = np.concatenate([held[0], visitors[which]])
        ids = np.concatenate([self._ids[held], ids[entries]])
        scores = np.concatenate([self._scores[held], scores[which, entries]])
        order = np.lexsort((ids, -scores, rows))
        firsts = run_starts(rows[order])
        offered = np.diff(firsts, append=len(rows))
        places = np.arange(len(rows)) - firsts.repeat(offered)
        kept = order[places < k]
        places = places[places < k]
        self._ids[rows[kept], places], self._scores[rows[kept], places] = (
            ids[kept],
            scores[kept],
        )
        self._filled[changed] = np.minimum(offered, k)
        full = changed[offered >= k]
        self._reach[full] = self._distances(full, self._scores[full, -1])
        self._reach[full] += _TOLERANCE * self._sphere
