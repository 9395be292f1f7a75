"""Connected components of a graph that is partitioned into groups.

Finding components is fast when a group's edges fit in one task, and slow when every step shuffles.
Group sizes are therefore measured first. Groups over the limit are reduced by exact distributed
edge contraction until they fit, then each group is solved with union-find in a single task.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from spokewise.session import materialize

ROWS_PER_TASK = 1_000_000


def max_group_size(df: DataFrame, group: Sequence[str]) -> int:
    return df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0


def _find_merge_targets(edges: DataFrame, group: Sequence[str], salt: int) -> DataFrame:
    """Find the `hub` each node merges into: the lowest-hash node among itself and its neighbours.

    Comparing hashes rather than ids shrinks even a long chain by a constant fraction per pass.
    """
    neighbours_expr = (
        "stack(4, one, one, one, other, other, one, other, other) AS (node, near)"
    )
    return (
        edges.selectExpr(*group, neighbours_expr)
        .groupBy(*group, "node")
        .agg(F.min(struct(xxhash64("near", lit(salt)), "near"))["near"].alias("hub"))
    )


def _contract_edges(
    edges: DataFrame, merge_targets: DataFrame, group: Sequence[str]
) -> DataFrame:
    for endpoint in ("one", "other"):
        targets = merge_targets.withColumnRenamed("node", endpoint)
        edges = (
            edges.join(targets, [*group, endpoint])
            .drop(endpoint)
            .withColumnRenamed("hub", endpoint)
        )
    ordered_endpoints = ("least(one, other) AS one", "greatest(one, other) AS other")
    return (
        edges.filter("one != other").selectExpr(*group, *ordered_endpoints).distinct()
    )


def connected_components(
    edges: DataFrame, group: Sequence[str], edges_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each `node` in the edges (`one`, `other`) with a `component` id, unique in its group.

    A component's id is the id of one of its nodes.
    """

    def union_find(group_edges: pa.Table) -> pa.Table:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for src, dst in zip(
            group_edges["one"].to_pylist(), group_edges["other"].to_pylist()
        ):
            parent[find_root(src)] = find_root(dst)
        labels = {name: pa.repeat(group_edges[name][0], len(parent)) for name in group}
        labels["node"] = pa.array(list(parent), group_edges["one"].type)
        labels["component"] = pa.array(
            [find_root(node) for node in parent], group_edges["one"].type
        )
        return pa.table(labels)

    edges = materialize(edges.select(*group, "one", "other"))
    merge_history = []
    while max_group_size(edges, group) > edges_per_task:
        merge_history.append(
            materialize(_find_merge_targets(edges, group, salt=len(merge_history)))
        )
        edges = materialize(_contract_edges(edges, merge_history[-1], group))

    schema = edges.selectExpr(*group, "one AS node", "one AS component").schema
    labels = edges.groupBy(*group).applyInArrow(union_find, schema)
    for merge_targets in reversed(merge_history):
        resolved = merge_targets.join(
            labels.withColumnRenamed("node", "hub"), [*group, "hub"], "left"
        )
        labels = resolved.selectExpr(
            *group, "node", "coalesce(component, hub) AS component"
        )
    return labels
