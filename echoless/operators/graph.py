"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to the shared scratch directory, so query plans stay short and losing an executor
costs at most one iteration.
"""

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.operators.skew import find_hot_keys, salted_lookup_join
from echoless.settings import get_rows_per_group
from echoless.sources.cache import IterationCheckpoint
from echoless.sources.folders import materialize

JUMPS_PER_PASS = 3

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_roots(edges: DataFrame) -> DataFrame:
    """Add the ``root`` of each edge in a forest and replace ``hops`` with the total distance to that root.

    An edge has a ``node``, its ``parent`` and the ``hops`` between them; a root is a parent that never appears as a
    node. Each iteration keeps only the nodes that are still referenced and uses pointer jumping to extend their
    pointers four times as far. Results are then propagated from the last iteration back to the first. ``edges`` is
    read more than once.
    """
    iterations = [
        edges.withColumns({"root": F.col("parent"), "_arrived": F.lit(False)})
    ]
    while True:
        pointers = iterations[-1].select("node", "root", "hops", "_arrived")
        referenced_nodes = (
            pointers.where("NOT _arrived")
            .select(F.col("root").alias("node"))
            .distinct()
        )
        next_pointers = pointers.join(referenced_nodes, "node", "left_semi")
        for _ in range(JUMPS_PER_PASS):
            next_pointers = _jump_pointers(next_pointers, pointers)
        iterations.append(materialize(next_pointers))
        if iterations[-1].where("NOT _arrived").isEmpty():
            break
    resolved = iterations.pop()
    while iterations:
        resolved = _jump_pointers(iterations.pop(), resolved)
    return resolved.drop("_arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node``, given undirected edges in string columns ``a`` and ``b``.

    Uses randomised contraction: in each iteration, every node merges into the neighbour with the smallest hash,
    itself included. With a new hash each time, even a long chain shrinks by a constant factor (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Once the remaining edge count fits in one group, a
    single task finishes with union-find.
    """
    merge_mappings = []
    checkpoint = IterationCheckpoint()
    edges = checkpoint.store(edges.where("a <> b"))
    while edges.count() > get_rows_per_group(edges.sparkSession):
        symmetric_edges = edges.union(edges.select("b", "a"))
        hashed_src, hashed_dst = (
            F.struct(
                F.xxhash64(F.lit(len(merge_mappings)), endpoint),
                F.col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        )
        representative = F.min(F.least(hashed_src, hashed_dst))["node"].alias(
            "component"
        )
        merge_mappings.append(
            materialize(
                symmetric_edges.groupBy(F.col("a").alias("node")).agg(representative)
            )
        )
        contracted = edges
        for endpoint in "ab":
            mapping = merge_mappings[-1].withColumnRenamed("node", endpoint)
            contracted = salted_lookup_join(
                contracted,
                mapping,
                [endpoint],
                ["a", "b"],
                crowds=find_hot_keys(edges, [endpoint]),
            )
            contracted = contracted.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges = checkpoint.store(
            contracted.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    labels = edges.coalesce(1).mapInPandas(
        _label_components_locally, "node string, component string"
    )
    for mapping in reversed(merge_mappings):
        final_labels = labels.toDF("component", "_final")
        labels = salted_lookup_join(
            mapping, final_labels, ["component"], ["node"], "left"
        ).select("node", F.coalesce("_final", "component").alias("component"))
    return labels


def _jump_pointers(nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each node's ``root`` by one step along ``pointers``. A node with no pointer to follow is resolved."""
    targets = pointers.select(
        F.col("node").alias("_from"), F.struct("root", "hops", "_arrived").alias("_to")
    )
    # Resolved nodes use their own id as the join key to avoid skew: they could all share the same root.
    return (
        nodes.join(
            targets, F.expr("IF(_arrived, node, root) = _from AND NOT _arrived"), "left"
        )
        .withColumns(
            {
                "root": F.expr("coalesce(_to.root, root)"),
                "hops": F.expr("hops + coalesce(_to.hops, 0)"),
                "_arrived": F.expr("coalesce(_to._arrived, true)"),
            }
        )
        .drop("_from", "_to")
    )


def _label_components_locally(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            parents[find_root(a)] = find_root(b)
    yield pd.DataFrame(
        [(node, find_root(node)) for node in parents], columns=["node", "component"]
    )
