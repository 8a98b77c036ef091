"""Directed proximity graph for greedy maximum inner product search (Vamana; Subramanya et al., 2019).

Points are inserted in batches. For each point, the nodes expanded by a greedy search become candidate neighbours,
robust pruning selects those in diverse directions, and reverse edges are added. All searches in a batch run in
lockstep, so each step takes only a few vectorized operations.
"""

from dataclasses import dataclass

import numpy as np

from loadwright.llm.arrays import concat_ranges, run_start_mask

NO_POINT = -1

_SEARCH_BATCH_SIZE = 256
_ENTRY_POINTS = 64


@dataclass(frozen=True)
class GraphSettings:
    """Graph parameters: the out-degree limit (``degree``) and beam widths (``build_beam`` and ``search_beam``).

    An edge is pruned if a selected neighbour is ``relaxation`` times closer to its target. Values above 1 retain
    long-range edges.
    """

    degree: int = 32
    build_beam: int = 48
    search_beam: int = 112
    relaxation: float = 1.2


def build_graph(
    vectors: np.ndarray, settings: GraphSettings = GraphSettings()
) -> np.ndarray:
    """Build the adjacency lists, one row per vector, padded with ``NO_POINT``.

    The vectors should be in random order. Each also gets an edge to the next one, so that every point is reachable.
    """
    num_points, degree = len(vectors), settings.degree
    vectors = vectors / np.abs(vectors).max()
    edges = np.full((num_points, degree + 1), NO_POINT, np.int32)
    edges[:-1, degree] = np.arange(1, num_points)
    num_inserted = 1
    while num_inserted < num_points:
        points = np.arange(
            num_inserted,
            min(num_points, 2 * num_inserted, num_inserted + _SEARCH_BATCH_SIZE),
        )
        num_inserted += len(points)
        edges[num_inserted - 1, degree] = NO_POINT
        _, candidates = _search_batch(
            vectors[:num_inserted], edges, vectors[points], settings.build_beam
        )
        edges[num_inserted - 1, degree] = (
            num_inserted if num_inserted < num_points else NO_POINT
        )
        edges[points, :degree] = robust_prune(vectors, points, candidates, settings)
        _add_reverse_edges(vectors, edges[:, :degree], points, settings)
    return edges


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top ``beam_width`` points found for each query, best first, padded with ``NO_POINT``."""
    starts = range(0, len(queries), _SEARCH_BATCH_SIZE)
    return np.concatenate(
        [
            _search_batch(
                vectors, edges, queries[i : i + _SEARCH_BATCH_SIZE], beam_width
            )[0]
            for i in starts
        ]
    )


def robust_prune(
    vectors: np.ndarray,
    points: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per point, dropping candidates occluded by an already selected neighbour.

    A strict pass runs first, and a relaxed pass fills the remaining slots. Otherwise points in a dense cluster would
    end up with only intra-cluster edges.
    """
    rows = np.arange(len(points))
    offsets = (vectors[candidates] - vectors[points, None]).astype(np.float32)
    inner_products = offsets @ offsets.transpose(0, 2, 1).copy()
    sq_distances = np.einsum("pcc->pc", inner_products)
    available = (candidates != NO_POINT) & (candidates != points[:, None])
    min_sq_distances = np.full(candidates.shape, np.inf, np.float32)
    neighbours = np.full((len(points), settings.degree), NO_POINT, np.int32)
    degrees = np.zeros(len(points), np.int64)
    for factor in (1, settings.relaxation**2):
        while True:
            eligible = (
                available
                & (factor * min_sq_distances > sq_distances)
                & (degrees < settings.degree)[:, None]
            )
            nearest = np.where(eligible, sq_distances, np.inf).argmin(axis=1)
            active = rows[eligible[rows, nearest]]
            if not len(active):
                break
            nearest = nearest[active]
            neighbours[active, degrees[active]] = selected = candidates[active, nearest]
            degrees[active] += 1
            available[active] &= candidates[active] != selected[:, None]
            sq_distances_to_selected = (
                sq_distances[active]
                + sq_distances[active, nearest, None]
                - 2 * inner_products[active, nearest]
            )
            min_sq_distances[active] = np.minimum(
                min_sq_distances[active], sq_distances_to_selected
            )
    return neighbours


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, points: np.ndarray, settings: GraphSettings
) -> None:
    """Add reverse edges to the new points in place, and prune adjacency lists that exceed the degree limit."""
    targets = edges[points].ravel()
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets == NO_POINT) :]
    sources = np.repeat(points, settings.degree)[order]
    targets = targets[order]
    starts = np.flatnonzero(run_start_mask(targets))
    counts = np.diff(starts, append=len(targets))
    # Batch targets with similar numbers of new edges to minimize padding.
    count_order = np.argsort(counts, kind="stable")
    for i in range(0, len(count_order), _SEARCH_BATCH_SIZE):
        batch = count_order[i : i + _SEARCH_BATCH_SIZE]
        batch_targets = targets[starts[batch]]
        new_edges = np.full((len(batch), counts[batch].max()), NO_POINT, np.int32)
        new_edges[np.arange(new_edges.shape[1]) < counts[batch, None]] = sources[
            concat_ranges(starts[batch], counts[batch])
        ]
        merged_edges = -np.sort(-np.hstack([edges[batch_targets], new_edges]), axis=1)
        needs_pruning = merged_edges[:, settings.degree] != NO_POINT
        edges[batch_targets] = merged_edges[:, : settings.degree]
        edges[batch_targets[needs_pruning]] = robust_prune(
            vectors, batch_targets[needs_pruning], merged_edges[needs_pruning], settings
        )


def _search_batch(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam and the points expanded during its search."""
    rows = np.arange(len(queries))[:, None]
    # The extra column marks the NO_POINT sentinel (index -1) as already seen.
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, NO_POINT] = True
    beam = np.full((len(queries), beam_width), NO_POINT, np.int32)
    scores = np.full(beam.shape, -np.inf)
    is_unexpanded = np.zeros(beam.shape, bool)
    entry_points = np.arange(
        0, len(vectors), max(1, len(vectors) // _ENTRY_POINTS), dtype=np.int32
    )
    candidates = np.tile(entry_points, (len(queries), 1))
    search_path = []
    while True:
        is_new = ~seen[rows, candidates]
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        seen[rows, candidates] = True
        inner_products = np.where(
            is_new,
            np.einsum("qcd,qd->qc", vectors.take(candidates, axis=0), queries),
            -np.inf,
        )
        scores = np.hstack([scores, inner_products])
        order = (
            np.argsort(-scores, axis=1, kind="stable")[:, :beam_width]
            + rows * scores.shape[1]
        )
        beam = np.hstack([beam, np.where(is_new, candidates, NO_POINT)]).take(order)
        scores = scores.take(order)
        is_unexpanded = np.hstack([is_unexpanded, is_new]).take(order)

        next_idx = is_unexpanded.argmax(axis=1)[:, None]
        expanded = np.where(
            is_unexpanded[rows, next_idx], beam[rows, next_idx], NO_POINT
        )
        if not is_unexpanded.any():
            return beam, np.hstack([*search_path, expanded])
        is_unexpanded[rows, next_idx] = False
        search_path.append(expanded)
        candidates = np.sort(
            np.where(expanded == NO_POINT, NO_POINT, edges[expanded[:, 0]]), axis=1
        )
