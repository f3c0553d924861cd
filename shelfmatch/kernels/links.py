"""Connected components and greedy record linkage over the bounded input of a single task."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def merge_links_by_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within each batch, link every ``node`` to the smallest ``root`` in its component."""
    return map(_link_to_smallest, batches)


def merge_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge connected components across a whole partition. The caller must bound its size."""
    if frames := list(batches):
        yield _link_to_smallest(pd.concat(frames))


def _link_to_smallest(links: pd.DataFrame) -> pd.DataFrame:
    edges, node_ids = pd.factorize(pd.concat([links["node"], links["root"]]), sort=True)
    edges = edges.reshape(2, -1)
    node_idx = np.arange(len(node_ids))
    root = node_idx.copy()
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_child = root != node_idx
    return pd.DataFrame({"node": node_ids[is_child], "root": node_ids[root[is_child]]})


def assign_greedily(block: pa.Table) -> pa.Table:
    """Greedily link the records of a block one-to-one, in order of increasing distance.

    Each input row is a left record, a right record or an eligible pair of codes.
    """
    unmatched = {"left": defaultdict(list), "right": defaultdict(list)}
    candidates = defaultdict(lambda: defaultdict(list))
    for row in block.to_pylist():
        if row["distance"] is not None:
            candidates[row["distance"]][row["left_code"]].append(
                unmatched["right"][row["right_code"]]
            )
        else:
            side = "right" if row["left_id"] is None else "left"
            heapq.heappush(unmatched[side][row[f"{side}_code"]], row[f"{side}_id"])

    links = []
    left_ids = unmatched["left"]
    for distance in sorted(candidates):
        queue = sorted(
            (left_ids[code][0], code) for code in candidates[distance] if left_ids[code]
        )
        while queue:
            _, code = heapq.heappop(queue)
            right_ids = min(filter(None, candidates[distance][code]), default=None)
            if right_ids:
                links.append(
                    (heapq.heappop(left_ids[code]), heapq.heappop(right_ids), distance)
                )
                if left_ids[code]:
                    heapq.heappush(queue, (left_ids[code][0], code))

    fields = [
        ("left_id", pa.int64()),
        ("right_id", pa.int64()),
        ("distance", pa.float64()),
    ]
    return pa.Table.from_struct_array(pa.array(links, pa.struct(fields)))
