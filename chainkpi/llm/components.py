"""Connected components of a graph given as an edge list of ids."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkpi.operators.graph import contract_graph, resolve_leaders
from chainkpi.operators.joins import lookup_join
from chainkpi.session import StageFn


def label_components(
    edges: DataFrame, stage: StageFn, last_edges: int = 500_000
) -> DataFrame:
    """Return ``node, component`` for each endpoint of the bigint `edges` ``a, b``.

    A component's id is its minimum node id. The graph is contracted iteratively on the cluster until at most
    `last_edges` edges (16 bytes each) remain. A single task then finishes with union-find, which avoids a long
    tail of small iterations.
    """
    leader_mappings, edges = [], stage(edges)
    while edges.count() > last_edges:
        leaders, edges = contract_graph(edges, stage)
        leader_mappings.append(leaders)
    leaders = stage(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "node bigint, leader bigint"
        )
    )
    if not leader_mappings:
        return leaders.toDF("node", "component")
    leaders = stage(resolve_leaders([*leader_mappings, leaders]))
    component_ids = stage(
        leaders.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return stage(
        lookup_join(leaders, component_ids, ["leader"], stage=stage).select(
            "node", "component"
        )
    )


def union_sets(leaders: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each `left`, `right` pair in place. `leaders` maps each item to its set's minimum member."""
    while len(left):
        left, right = leaders[left], leaders[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(leaders, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := leaders[leaders], leaders):
            leaders[:] = compressed


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack(batch.columns) for batch in batches]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        leaders = np.arange(len(nodes))
        union_sets(leaders, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "leader": nodes[leaders]})
