"""Single-machine reference implementations of the distributed algorithms."""

from collections.abc import Iterable, Sequence

import numpy as np

from paperlake.enrichment.sql import LATEST_VECTORS
from tests.comparison import run_sql
from tests.rows import l2_normalize


def find_connected_components(
    groups: Iterable[Sequence[str]],
) -> list[tuple[str, str, int]]:
    """Merge overlapping groups and return sorted (member, minimum member of component, component size) tuples."""
    component_by_member: dict[str, set[str]] = {}
    for group in filter(None, groups):
        overlapping = [
            component_by_member.setdefault(member, {member}) for member in group
        ]
        largest = max(overlapping, key=len)
        for member in set().union(
            *(other for other in overlapping if other is not largest)
        ):
            largest.add(member)
            component_by_member[member] = largest
    unique_components = {
        id(component): component for component in component_by_member.values()
    }
    min_members = {key: min(component) for key, component in unique_components.items()}
    return sorted(
        (member, min_members[id(component)], len(component))
        for member, component in component_by_member.items()
    )


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-np.round(scores, 9), axis=1, kind="stable")[:, :k]


def load_unit_vectors(export_dir: str) -> tuple[list[str], np.ndarray]:
    table = run_sql(LATEST_VECTORS, export_dir).sort_by("paper_id")
    return table["paper_id"].to_pylist(), l2_normalize(
        np.array(table["embedding"].to_pylist())
    )
