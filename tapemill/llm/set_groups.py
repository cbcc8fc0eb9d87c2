"""Per-task Jaccard join logic: compare a group of shingle sets with a bounded batch of probe sets (``visitors``)."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tapemill.llm.batches import find_sorted, sorted_distinct

_MATRIX_COLUMNS = 2048
_NODE = pa.struct({"doc_id": pa.int64(), "digest": pa.binary()})

PROBES_SCHEMA = pa.schema(
    {"node": _NODE, "n_shingles": pa.int64(), "family": pa.int64(), "part": pa.int64()}
)
MATCHES_SCHEMA = pa.schema({"node": _NODE, "other": _NODE, "links": pa.int64()})


def meets_jaccard_threshold(
    overlap: Column | np.ndarray, union: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Return whether ``overlap / union >= threshold``, using exact integer arithmetic."""
    return overlap * threshold.denominator >= union * threshold.numerator


def _entries(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ``shingles`` column into row indices and values."""
    lists = sets["shingles"].combine_chunks()
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()


def qualifying(visitors: pa.Table, union: pa.Table, threshold: Fraction) -> pa.Table:
    """Keep the probe sets whose overlap with the group's sorted union is large enough to reach the threshold."""
    rows, shingles = _entries(visitors)
    found, _ = find_sorted(_entries(union)[1], shingles)
    max_overlap = np.bincount(rows[found], minlength=len(visitors))
    is_candidate = meets_jaccard_threshold(
        max_overlap, visitors["n_shingles"].to_numpy(), threshold
    )
    return visitors.select(PROBES_SCHEMA.names).filter(is_candidate).cast(PROBES_SCHEMA)


def _count_overlaps(visitors: pa.Table, members: pa.Table) -> np.ndarray:
    """Count the shingles shared by each probe set and group member by multiplying their incidence matrices."""
    sides = [(len(side), *_entries(side)) for side in (visitors, members)]
    common = np.intersect1d(
        *(sorted_distinct(shingles) for _, _, shingles in sides), assume_unique=True
    )

    def iter_column_blocks(
        n_rows: int, rows: np.ndarray, shingles: np.ndarray
    ) -> Iterator[np.ndarray]:
        found, columns = find_sorted(common, shingles)
        rows = rows[found]
        for offset in range(0, len(common), _MATRIX_COLUMNS):
            block = np.zeros(
                (n_rows, min(_MATRIX_COLUMNS, len(common) - offset)), np.float32
            )
            in_block = (columns >= offset) & (columns < offset + _MATRIX_COLUMNS)
            block[rows[in_block], columns[in_block] - offset] = 1
            yield block

    overlaps = np.zeros((len(visitors), len(members)), np.int64)
    for left, right in zip(*(iter_column_blocks(*side) for side in sides)):
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _spanning_links(adjacency: np.ndarray) -> tuple[list[int], list[int]]:
    """Return the row and column indices of at most ``sum(adjacency.shape)`` edges that preserve connectivity."""
    roots = np.arange(adjacency.shape[1])
    rows = []
    columns = []
    for row in np.flatnonzero(adjacency.any(axis=1)).tolist():
        adjacent_roots = sorted_distinct(roots[adjacency[row]])
        rows += [row] * len(adjacent_roots)
        columns += adjacent_roots.tolist()
        roots[find_sorted(adjacent_roots, roots)[0]] = adjacent_roots[0]
    return rows, columns


def open_group(visitors: pa.Table, members: pa.Table, threshold: Fraction) -> pa.Table:
    """Return per-node counts of matching documents (``links``) and spanning forest edges (``node`` to ``other``)."""
    overlaps = _count_overlaps(visitors, members)
    union_sizes = (
        np.add.outer(
            visitors["n_shingles"].to_numpy(), members["n_shingles"].to_numpy()
        )
        - overlaps
    )
    adjacency = meets_jaccard_threshold(overlaps, union_sizes, threshold)
    digests = [pc.struct_field(side["node"], "digest") for side in (visitors, members)]
    member_index = pc.index_in(*digests).fill_null(-1).to_numpy()
    is_member = member_index >= 0
    adjacency[is_member, member_index[is_member]] = False

    # Members also probe their own group, so the member side counts only links to non-members to avoid double counting.
    links = np.append(
        adjacency @ members["copies"].to_numpy(),
        (visitors["copies"].to_numpy() * ~is_member) @ adjacency,
    )
    nodes = pa.concat_arrays(
        [side["node"].combine_chunks().cast(_NODE) for side in (visitors, members)]
    )
    counts = pa.table([nodes, nodes, links], MATCHES_SCHEMA).filter(links > 0)
    rows, columns = np.array(_spanning_links(adjacency), np.int64)
    forest = pa.table(
        [nodes.take(rows), nodes.take(len(visitors) + columns), np.zeros_like(rows)],
        MATCHES_SCHEMA,
    )
    return pa.concat_tables([counts, forest])
