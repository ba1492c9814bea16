"""Connected components of a graph defined by groups, where all members of a group are mutually connected."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, get, row_number

from reelmill.functions.evaluation import explode_no_inline
from reelmill.operators.joins import HotKeys
from reelmill.sources.workspace import materialize, stage_as_parquet

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(groups: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``component`` (the minimum connected id) and the component's ``size``.

    ``members`` is an array of non-null 64-bit ids. Each member gets an edge only to the first member of its
    group, which yields the same components as generating all pairwise edges.
    """
    labels = materialize(
        _label_components(
            groups.select(
                get("members", 0).alias("a"), explode_no_inline("members").alias("b")
            )
        )
    )
    components = materialize(
        labels.groupBy("label").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
    )
    labelled = HotKeys.among(components, "label", "size").join(
        labels, components, spread_by="node"
    )
    return labelled.select(col("node").alias("member"), "component", "size")


def _label_components(edges: DataFrame) -> DataFrame:
    """Assign the same ``label`` to connected nodes by contracting the graph until no edges remain.

    Each task contracts its edges to one random root per local component. A node that appears in several
    partitions connects their roots, and those edges form the next, smaller graph. Range partitioning by
    node colocates neighbours while still splitting high-degree nodes, so the number of iterations is
    logarithmic in the graph's size, regardless of its diameter.
    """
    # Even a high-degree node has only one root per task, so the window partitions are small.
    node_window = Window.partitionBy("node").orderBy("root")
    label_columns = {
        "label": first("root").over(node_window),
        "is_chosen": row_number().over(node_window) == 1,
    }
    labels_by_level = []
    for seed in count():
        roots = edges.mapInArrow(
            partial(_contract_partition, seed=seed), "node bigint, root bigint"
        )
        roots = stage_as_parquet(roots.withColumns(label_columns), "roots")
        labels_by_level.append(roots.filter("is_chosen").select("node", "label"))
        root_edges = (
            roots.filter(col("root") != col("label"))
            .select("root", "label")
            .toDF("a", "b")
        )
        if root_edges.isEmpty():
            break
        edges = (
            root_edges.union(root_edges.select("b", "a"))
            .distinct()
            .repartitionByRange("a", "b")
        )

    def propagate_labels(coarse_labels: DataFrame, fine_labels: DataFrame) -> DataFrame:
        joined = fine_labels.join(coarse_labels.toDF("label", "final"), "label", "left")
        return joined.select("node", coalesce("final", "label").alias("label"))

    return reduce(propagate_labels, reversed(labels_by_level))


def _contract_partition(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to the node with the lowest hashed id in its local component."""
    batches = list(batches)
    if not batches:
        return
    endpoints = np.concatenate(
        [
            batch.column(column_index).to_numpy()
            for column_index in (0, 1)
            for batch in batches
        ]
    )
    hashed_ids = endpoints.view(np.uint64)
    for odd_multiplier in np.random.default_rng(seed).integers(
        1 << 63, size=2, dtype=np.uint64
    ) | np.uint64(1):
        hashed_ids = (hashed_ids ^ (hashed_ids >> np.uint64(32))) * odd_multiplier
    _, first_indices, node_indices = np.unique(
        hashed_ids, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.RecordBatch.from_pydict({"node": nodes, "root": nodes[parent]})
