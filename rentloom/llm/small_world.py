"""A hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes arrive in random order, and each layer contains a prefix of the layer below it. Node 0 is
therefore the entry point, and each layer is a flat array with a fixed number of neighbours per
node. Searches run in lockstep and nodes are inserted in batches (Manohar et al., 2024), so both
can be vectorized with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rentloom.llm import arrays

NO_NODE = -1

# A batch inserts at most one node per this many existing nodes, because nodes in the same batch
# cannot find each other.
_NODES_PER_INSERT = 8

# Limits the array sizes in batched search and neighbour selection.
_CELLS_PER_BATCH = 1 << 21

# Number of vector components gathered at once, small enough to fit in a core's cache.
_COMPONENTS_PER_BATCH = 1 << 16

# Each beam entry is packed into one integer for cheap sorting. From high bits to low: distance,
# node id, and a flag that is set until the node's neighbours have been visited.
_EMPTY_SLOT = np.int64(2**63 - 2)


class SmallWorldGraph:
    """An HNSW graph over distinct vectors, rescaled to roughly unit scale and searched in float32.

    ``neighbours`` concatenates all ``layers``, base first. The base layer has twice the degree.
    """

    def __init__(
        self, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        shapes = [(len(vectors), 2 * degree)]
        while (n_nodes := shapes[-1][0] // degree) > 1:
            shapes.append((n_nodes, degree))
        ends = np.prod(shapes, axis=1).cumsum()
        self.neighbours = (
            np.full(ends[-1], NO_NODE, np.int32) if neighbours is None else neighbours
        )
        self.layers = list(
            map(np.reshape, np.split(self.neighbours, ends[:-1]), shapes)
        )
        self._exponent = int(np.median(np.frexp(np.abs(vectors).max(axis=1))[1]))
        self._points = self._scaled(vectors)

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> SmallWorldGraph:
        graph, n_inserted = cls(vectors, degree), 1
        while n_inserted < len(vectors):
            n_new = min(
                max(n_inserted // _NODES_PER_INSERT, 1), len(vectors) - n_inserted
            )
            graph._insert(np.arange(n_inserted, n_inserted + n_new), degree, beam)
            n_inserted += n_new

        # Pruning can remove all of a node's incoming edges. A ring keeps every node reachable.
        base = graph.layers[0]
        successors = np.roll(np.arange(len(vectors)), -1)
        needs_ring_edge = (base != successors[:, None]).all(axis=1)
        base[needs_ring_edge, -1] = successors[needs_ring_edge]
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, or all nodes if fewer exist."""
        scaled = self._scaled(queries)
        nearest = np.zeros((len(queries), 1), dtype=np.int32)
        for layer in self.layers[:0:-1]:
            nearest = self._walk(layer, scaled, nearest, 1)
        return self._walk(self.layers[0], scaled, nearest, min(beam, len(self._points)))

    def _scaled(self, vectors: np.ndarray) -> np.ndarray:
        scaled = np.ldexp(vectors.astype(np.float64), -self._exponent)
        return scaled.clip(-1e15, 1e15).astype(np.float32)

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        entry_points = np.zeros((len(nodes), 1), dtype=np.int32)
        for layer in reversed(self.layers):
            # A prefix of the batch belongs to this layer. The rest only need the next entry point.
            n_members = np.searchsorted(nodes, len(layer))
            members = nodes[:n_members]
            non_members = nodes[n_members:]
            candidates = self._walk(
                layer, self._points[members], entry_points[:n_members], beam
            )
            nearest = self._walk(
                layer, self._points[non_members], entry_points[n_members:], 1
            )
            entry_points = np.concatenate([candidates[:, :1], nearest])
            if n_members:
                layer[members, :degree] = self._select(members, candidates, degree)
                self._link_back(layer, members, degree)

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray, degree: int) -> None:
        """Add reverse edges to the new nodes and prune any neighbour list that overflows."""
        sources = np.repeat(nodes, degree)
        targets = layer[nodes, :degree].ravel()
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == NO_NODE) :
        ]
        sources, targets = sources[order], targets[order]
        while len(targets):
            starts, counts = arrays.runs(targets)
            rows = targets[starts]
            rank = arrays.concat_ranges(np.zeros_like(counts), counts)
            in_batch = rank < degree
            new_edges = np.full((len(rows), degree), NO_NODE, dtype=np.int32)
            new_edges[np.searchsorted(rows, targets[in_batch]), rank[in_batch]] = (
                sources[in_batch]
            )
            merged = -np.sort(-np.hstack([layer[rows], new_edges]), axis=1)

            width = layer.shape[1]
            overflows = merged[:, width] != NO_NODE
            layer[rows] = merged[:, :width]
            layer[rows[overflows]] = self._select(
                rows[overflows], merged[overflows], width
            )
            sources = sources[~in_batch]
            targets = targets[~in_batch]

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, width: int
    ) -> np.ndarray:
        """Select ``width`` neighbours per node by distance, ranking pruned candidates last.

        A candidate is pruned if it is closer to an already selected neighbour than to the node.
        """
        selected = np.empty((len(nodes), width), dtype=np.int32)
        for batch in _batch_slices(len(nodes), candidates.shape[1] ** 2):
            ids = candidates[batch]
            distances, prune_mask = self._shadows(nodes[batch], ids)
            rows = np.arange(len(ids))
            is_pruned = ids == NO_NODE
            distances[is_pruned] = np.inf
            for cols in np.argsort(distances, axis=1, kind="stable").T:
                active = np.flatnonzero(~is_pruned[rows, cols])
                is_pruned[active] |= prune_mask[active, cols[active]]
            selected[batch] = ids[
                rows[:, None], np.lexsort((distances, is_pruned))[:, :width]
            ]
        return selected

    def _shadows(
        self, nodes: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's squared distance to its node, and a pairwise pruning mask.

        Entry ``[n, i, j]`` is true if candidate ``j`` is closer to candidate ``i`` than to node
        ``n``. A candidate never prunes itself.
        """
        cols = np.arange(candidates.shape[1])
        distances = np.empty(candidates.shape, dtype=np.float32)
        prune_mask = np.empty((*candidates.shape, len(cols)), dtype=bool)
        for batch in _batch_slices(
            len(nodes), len(cols) * self._points.shape[1], _COMPONENTS_PER_BATCH
        ):
            diffs = self._points.take(candidates[batch], axis=0)
            diffs -= self._points[nodes[batch], None]
            # Copy, as NumPy uses a slower symmetric routine for a transposed view of the same array.
            products = diffs @ diffs.transpose(0, 2, 1).copy()
            distances[batch] = np.diagonal(products, axis1=1, axis2=2)
            np.greater(products, distances[batch, :, None] / 2, out=prune_mask[batch])
        prune_mask[:, cols, cols] = False
        return distances, prune_mask

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Beam search one layer for the ``width`` nearest nodes, padding with ``NO_NODE``."""
        nearest = np.empty((len(queries), width), dtype=np.int32)
        cells_per_query = max(len(layer) // 2, 32 * (width + layer.shape[1]))
        for batch in _batch_slices(len(queries), cells_per_query):
            beams = self._beams(layer, queries[batch], entry_points[batch], width)
            nearest[batch] = beams.astype(np.int32) >> 1
        return nearest

    def _beams(
        self, layer: np.ndarray, queries: np.ndarray, frontier: np.ndarray, width: int
    ) -> np.ndarray:
        beams = np.full((len(queries), width), _EMPTY_SLOT)
        active = np.arange(len(queries))
        # Each query has a sentinel slot for ``NO_NODE`` ahead of its per-node flags.
        is_unseen = np.ones((len(queries), len(layer) + 1), dtype=bool)
        is_unseen[:, 0] = False
        is_unseen, best = is_unseen.ravel(), beams
        while len(active):
            slots = (frontier + (active * (len(layer) + 1) + 1)[:, None]).ravel()
            unseen = np.flatnonzero(is_unseen.take(slots))
            is_unseen[slots.take(unseen)] = False
            nodes = frontier.take(unseen)
            distances = self._distances(
                nodes, queries, active.take(unseen // frontier.shape[1])
            )
            entries = np.full(frontier.size, _EMPTY_SLOT)
            entries[unseen] = (
                distances.view(np.int32).astype(np.int64) << 32 | 2 * nodes + 1
            )

            best = np.hstack([best[:, :width], entries.reshape(frontier.shape)])
            best.sort(axis=1)
            is_unexpanded = (best.astype(np.uint8) & 1).view(bool)
            rows = np.arange(len(best))
            nearest = is_unexpanded.argmax(axis=1)
            is_active = is_unexpanded[rows, nearest] & (nearest < width)
            if not is_active.all():
                beams[active[~is_active]] = best[~is_active, :width]
                active = active[is_active]
                best = best[is_active]
                nearest = nearest[is_active]
            to_expand = rows[: len(best)], nearest
            best[to_expand] -= 1
            frontier = layer.take(best[to_expand].astype(np.int32) >> 1, axis=0)
        return beams

    def _distances(
        self, nodes: np.ndarray, queries: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each node to its query in ``queries[query_idx]``."""
        distances = np.empty(len(nodes), dtype=np.float32)
        for batch in _batch_slices(len(nodes), queries.shape[1], _COMPONENTS_PER_BATCH):
            diffs = self._points.take(nodes[batch], axis=0)
            diffs -= queries.take(query_idx[batch], axis=0)
            np.einsum("ij,ij->i", diffs, diffs, out=distances[batch])
        return distances


def _batch_slices(
    n_rows: int, cells_per_row: int, max_cells: int = _CELLS_PER_BATCH
) -> Iterator[slice]:
    batch_size = max(max_cells // cells_per_row, 1)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))
