"""Single-machine reference implementations for validating the Spark graph algorithms."""

from collections.abc import Hashable, Iterable

import numpy as np


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    components = {node: {node} for node in nodes}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return {
        frozenset(members)
        for members in {id(c): c for c in components.values()}.values()
    }


def least_squares_offsets(edges: list[tuple], penalty: float) -> list[tuple]:
    """Fit ridge regression to edges ``(a, b, difference)``; return ``(node, degree, offset)`` rows."""
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    design_matrix = np.array(
        [[(node == a) - (node == b) for node in nodes] for a, b, _ in edges]
    )
    normal_matrix = design_matrix.T @ design_matrix + penalty * np.eye(len(nodes))
    offsets = np.linalg.solve(
        normal_matrix, design_matrix.T @ [diff for _, _, diff in edges]
    )
    return list(
        zip(
            nodes,
            np.abs(design_matrix).sum(axis=0).tolist(),
            offsets.tolist(),
            strict=True,
        )
    )
