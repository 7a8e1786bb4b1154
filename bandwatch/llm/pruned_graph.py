"""Per-shard proximity graph, built with robust pruning and queried with beam search.

This is the Vamana graph of Subramanya et al. ("DiskANN", NeurIPS 2019). Inserts and queries are
batched so that every step is vectorized.
"""

from dataclasses import dataclass

import numpy as np

from bandwatch.llm.arrays import concat_ranges, runs

NO_NODE = -1

_BATCH_SIZE = 256
_COMPONENT_BATCH_SIZE = 2**15
_EXPANSIONS_PER_STEP = 4
_WAYPOINT_STEPS = 4
_N_RANDOM_ENTRY_POINTS = 15

# A beam slot is a packed int64. From high to low bits: distance, node id, expanded flag.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphParams:
    """Graph build parameters.

    Each node keeps up to ``degree`` edges, selected from a beam search of width ``build_beam``.
    An edge is pruned if a selected neighbor is ``relaxation`` times closer to its target.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


@dataclass
class Graph:
    """Points, their adjacency lists padded with ``NO_NODE``, and the search entry points."""

    points: np.ndarray
    neighbors: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` candidates per query, nearest first and padded with ``NO_NODE``."""
        return self._walk(queries, beam_width)[0]

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run beam search to completion. Return the beams and the nodes expanded at each step."""
        # The last column is a sentinel for NO_NODE, which always counts as visited.
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, NO_NODE] = True
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        active, search_path = np.arange(len(queries)), []
        candidates = np.tile(self.entries, (len(queries), 1, 1))
        while len(active):
            rows, nodes = _visit_new_nodes(visited, active, candidates)
            distances = self._distances(queries, active[rows], nodes)
            packed_slots = distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
            merged = _merge_into_beams(beams[active], rows, packed_slots)

            is_unexpanded = merged & 1 == 0
            rank = is_unexpanded.cumsum(axis=1)
            rows, columns = (is_unexpanded & (rank <= _EXPANSIONS_PER_STEP)).nonzero()
            merged[rows, columns] |= 1
            beams[active] = merged
            expanded = np.full((len(queries), _EXPANSIONS_PER_STEP), NO_NODE)
            expanded[active[rows], rank[rows, columns] - 1] = _unpack_node_ids(
                merged[rows, columns]
            )
            search_path.append(expanded)
            active = active[is_unexpanded.any(axis=1)]
            candidates = self.neighbors[expanded[active]]
            candidates[expanded[active] == NO_NODE] = NO_NODE
        return _unpack_node_ids(beams), search_path

    def _distances(
        self, queries: np.ndarray, query_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances of (query, node) pairs, in batches that fit the CPU cache."""
        distances = np.empty(len(nodes), np.float32)
        batch_size = max(_COMPONENT_BATCH_SIZE // queries.shape[1], 1)
        for start in range(0, len(nodes), batch_size):
            batch = slice(start, start + batch_size)
            deltas = self.points.take(nodes[batch], 0)
            deltas -= queries.take(query_indices[batch], 0)
            distances[batch] = _squared_norms(deltas)
        return distances

    def _insert(self, nodes: np.ndarray, params: GraphParams) -> None:
        """Connect each node to its pruned search results and add the reverse edges."""
        nearest, search_path = self._walk(self.points[nodes], params.build_beam)
        candidates = np.hstack(
            [nearest, *search_path[:_WAYPOINT_STEPS], self.neighbors[nodes]]
        )
        self._prune(nodes, candidates, params)

        sources = np.repeat(nodes, self.neighbors.shape[1])
        targets = self.neighbors[nodes].ravel()
        has_reverse_edge = (self.neighbors[targets] == sources[:, None]).any(axis=1)
        (new_edges,) = ((targets != NO_NODE) & ~has_reverse_edge).nonzero()
        new_edges = new_edges[targets[new_edges].argsort(kind="stable")]
        run_starts, counts = runs(targets[new_edges])
        unique_targets = targets[new_edges[run_starts]]
        capacity = self.neighbors.shape[1]
        adjacency = np.full(
            (len(unique_targets), capacity + counts.max(initial=1)), NO_NODE, np.int32
        )
        adjacency[:, :capacity] = self.neighbors[unique_targets]
        degrees = (adjacency != NO_NODE).sum(axis=1)
        adjacency[
            np.repeat(np.arange(len(unique_targets)), counts),
            concat_ranges(degrees, counts),
        ] = sources[new_edges]
        self.neighbors[unique_targets] = adjacency[:, :capacity]
        overflows = adjacency[:, capacity] != NO_NODE
        self._prune(unique_targets[overflows], adjacency[overflows], params)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
    ) -> None:
        for start in range(0, len(nodes), _BATCH_SIZE // 4):
            batch = slice(start, start + _BATCH_SIZE // 4)
            selected = robust_prune(
                self.points, nodes[batch], candidates[batch], params
            )
            self.neighbors[nodes[batch]] = NO_NODE
            self.neighbors[nodes[batch], : params.degree] = selected

    def _enter_unreached_parts(self) -> None:
        """Add entry points until every node is reachable from at least one."""
        reached = np.append(np.zeros(len(self.points), bool), True)
        frontier = self.entries
        while not reached.all():
            if not len(frontier):
                frontier = np.array([reached.argmin()])
                self.entries = np.append(self.entries, frontier)
            reached[frontier] = True
            frontier = np.unique(self.neighbors[frontier])
            frontier = frontier[~reached[frontier]]


def build_graph(points: np.ndarray, params: GraphParams) -> Graph:
    """Build a graph of float32 points: insert them in growing batches, then reinsert them all."""
    order = np.random.default_rng(0).permutation(len(points))
    medoid = _squared_norms(points - points.mean(axis=0)).argmin()
    # Adjacency lists may grow to twice the degree, to avoid pruning on every reverse edge.
    neighbors = np.full((len(points), 2 * params.degree), NO_NODE, np.int32)
    graph = Graph(points, neighbors, np.array([medoid]))
    start = 0
    while start < len(points):
        end = start + min(start // 2 + 1, _BATCH_SIZE)
        graph._insert(order[start:end], params)
        start = end
    graph.entries = np.unique(np.append(order[:_N_RANDOM_ENTRY_POINTS], medoid))
    for start in range(0, len(points), _BATCH_SIZE):
        graph._insert(order[start : start + _BATCH_SIZE], params)

    (overfull_nodes,) = (neighbors[:, params.degree] != NO_NODE).nonzero()
    graph._prune(overfull_nodes, neighbors[overfull_nodes], params)
    graph.neighbors = neighbors[:, : params.degree]
    graph._enter_unreached_parts()
    return graph


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select each node's neighbors, nearest first, skipping candidates occluded by a selected one.

    Edges allowed only by the relaxation factor come last, so a dense cluster cannot fill every slot.
    """
    candidates = np.sort(candidates, axis=1)
    is_redundant = candidates == nodes[:, None]
    is_redundant[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    candidates = np.sort(np.where(is_redundant, NO_NODE, candidates), axis=1)
    candidates = candidates[:, -max((candidates != NO_NODE).sum(axis=1).max(), 1) :]
    deltas = points[candidates] - points[nodes, None]
    dot_products = deltas @ deltas.transpose(0, 2, 1)
    sq_dists = _squared_norms(deltas)

    rows = np.arange(len(nodes))
    is_remaining = candidates != NO_NODE
    sq_dists_to_selected = np.full(sq_dists.shape, np.inf, np.float32)
    selected = np.full((len(nodes), params.degree), NO_NODE, np.int32)
    for slot in range(params.degree):
        is_unoccluded = is_remaining & (sq_dists_to_selected > sq_dists)
        is_eligible = np.where(
            is_unoccluded.any(axis=1, keepdims=True), is_unoccluded, is_remaining
        )
        nearest = np.where(is_eligible, sq_dists, np.inf).argmin(axis=1)
        selected[:, slot] = np.where(
            is_remaining[rows, nearest], candidates[rows, nearest], NO_NODE
        )
        sq_dists_to_nearest = (
            sq_dists + sq_dists[rows, nearest, None] - 2 * dot_products[rows, nearest]
        )
        np.minimum(sq_dists_to_selected, sq_dists_to_nearest, out=sq_dists_to_selected)
        is_remaining &= sq_dists_to_selected * params.relaxation**2 > sq_dists
        is_remaining[rows, nearest] = False
    return selected


def _visit_new_nodes(
    visited: np.ndarray, query_indices: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mark each query's candidates as ``visited`` and return the rows and node ids of the new ones.

    Nodes must be distinct within each candidate list.
    """
    flat_indices = candidates + query_indices[:, None, None] * visited.shape[1]
    flat_visited = visited.reshape(-1)
    is_new = np.empty(candidates.shape, bool)
    # NO_NODE indexes the previous row's sentinel column, which is also marked as visited.
    for list_index in range(candidates.shape[1]):
        is_new[:, list_index] = ~flat_visited.take(flat_indices[:, list_index])
        flat_visited[flat_indices[:, list_index]] = True
    new_indices = np.flatnonzero(is_new)
    return new_indices // candidates[0].size, candidates.take(new_indices)


def _merge_into_beams(
    beams: np.ndarray, rows: np.ndarray, packed_slots: np.ndarray
) -> np.ndarray:
    """Merge ``packed_slots`` into sorted, fixed-width beams. ``rows`` must be in ascending order."""
    (closer_indices,) = (packed_slots < beams[rows, -1]).nonzero()
    counts = np.bincount(rows[closer_indices], minlength=len(beams))
    candidates = np.full((len(beams), counts.max()), _EMPTY_SLOT)
    candidates[rows[closer_indices], concat_ranges(0, counts)] = packed_slots[
        closer_indices
    ]
    return np.sort(np.hstack([beams, candidates]), axis=1)[:, : beams.shape[1]]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _unpack_node_ids(packed_slots: np.ndarray) -> np.ndarray:
    return np.where(
        packed_slots == _EMPTY_SLOT, NO_NODE, (packed_slots & 0xFFFFFFFF) >> 1
    )
