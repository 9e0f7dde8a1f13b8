"""Connected components and shortest paths.

Edge-by-edge message passing would need one Spark job per hop, and transit lines are long. Both
operators instead range-partition the edges into partitions of bounded size, solve each partition
locally, and use Spark to reconcile the nodes shared between partitions. The edges of a high-degree
node are split across partitions like any others. Every iteration is materialized to the shared folder.
"""

import heapq
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.operators.combine import union_all
from civicmart.session import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``src``, ``dst`` with a representative node of its ``component``.

    Each task runs union-find on its own edges. A node that appears in several tasks connects its roots
    from those tasks, and these edges form the smaller graph of the next iteration. Roots are chosen by
    a hash salted with the iteration number, so even a chain shrinks by a constant factor each time.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    levels = []
    for iteration in itertools.count():
        edges = materialize(edges.select("src", "dst"))
        edge_count = edges.count()
        if edge_count == 0 and levels:
            break
        num_tasks = _task_count(edge_count, edges_per_task)
        partitioned = (
            edges.repartitionByRange(num_tasks, "src", "dst")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        ranked = partitioned.withColumns(
            {f"{end}_rank": F.xxhash64(end, F.lit(iteration)) for end in ("src", "dst")}
        )
        roots = materialize(
            ranked.mapInPandas(_find_roots, f"node {node_type}, component {node_type}")
        )
        if num_tasks == 1:
            levels.append(roots)
            break
        levels.append(
            materialize(
                roots.groupBy("node").agg(F.min("component").alias("component"))
            )
        )
        min_roots = levels[-1].withColumnRenamed("component", "src")
        edges = (
            roots.join(min_roots, "node")
            .selectExpr("src", "component AS dst")
            .where("src != dst")
            .distinct()
        )

    labels = levels.pop()
    for level in reversed(levels):
        merged = labels.selectExpr("node AS component", "component AS merged")
        relabelled = level.join(merged, "component", "left")
        labels = materialize(
            relabelled.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
    return labels


def shortest_paths(
    links: DataFrame,
    origins: DataFrame,
    keep_together: Sequence[str] = (),
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return the minimum total ``cost`` from any origin ``node`` to every reachable node.

    ``links`` are directed edges from ``src`` to ``dst`` with a non-negative integer ``cost``. Each
    iteration runs Dijkstra's algorithm from the nodes whose cost another block has just improved. It
    reads only the blocks with outgoing edges from those nodes, and writes only improved costs. The
    number of iterations is how often a shortest path crosses blocks, so ``keep_together`` should name
    columns that consecutive edges tend to share, such as a route.
    """
    node_type = links.schema["src"].dataType.simpleString()
    links = materialize(links)
    ranges = links.repartitionByRange(
        _task_count(links.count(), edges_per_task), *keep_together, "src", "dst"
    )
    blocks = materialize(
        ranges.selectExpr("src", "dst", "cost", "spark_partition_id() AS block"),
        partition_by="block",
    )
    entry_nodes = materialize(
        blocks.selectExpr("block AS entered", "src AS node").distinct()
    )

    updates = [origins.selectExpr("node", "0L AS cost", "-1 AS lowered_by").distinct()]
    while True:
        known = union_all(
            costs.selectExpr("node AS known_node", "cost AS known_cost")
            for costs in updates
        )
        seeds = materialize(
            updates[-1].join(entry_nodes, "node").where("entered != lowered_by")
        )
        if not (
            active_blocks := [
                block for (block,) in seeds.select("entered").distinct().collect()
            ]
        ):
            return known.groupBy("known_node").min("known_cost").toDF("node", "cost")
        candidates = (
            blocks.where(F.col("block").isin(active_blocks))
            .groupBy("block")
            .cogroup(seeds.groupBy("entered"))
            .applyInPandas(
                _search_block, f"node {node_type}, cost bigint, lowered_by int"
            )
        )
        best = F.min(F.struct("cost", "lowered_by")).alias("best")
        min_costs = candidates.groupBy("node").agg(best).select("node", "best.*")
        updates.append(
            materialize(
                min_costs.join(
                    known, F.expr("known_node = node AND known_cost <= cost"), "anti"
                )
            )
        )


def merge_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run local union-find on the given pairs and return the smallest member of each element's set."""
    left, right = root[left], root[right]
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
    return root


def _task_count(edge_count: int, edges_per_task: int) -> int:
    return max(1, math.ceil(edge_count / edges_per_task))


def _find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if not (edge_batches := list(batches)):
        return
    edges = pd.concat(edge_batches)
    endpoints = np.concatenate([edges["src"], edges["dst"]])
    rank_order = np.argsort(np.concatenate([edges["src_rank"], edges["dst_rank"]]))
    node_indices = np.empty(len(endpoints), np.int64)
    node_indices[rank_order], nodes = pd.factorize(endpoints[rank_order])
    root = merge_sets(np.arange(len(nodes)), *np.split(node_indices, 2))
    yield pd.DataFrame({"node": nodes, "component": nodes[root]})


def _search_block(
    block: tuple, links: pd.DataFrame, seeds: pd.DataFrame
) -> pd.DataFrame:
    adjacency, settled = defaultdict(list), {}
    queue = sorted(zip(seeds["cost"], seeds["node"], strict=True))
    for src, dst, cost in zip(links["src"], links["dst"], links["cost"], strict=True):
        adjacency[src].append((dst, cost))
    while queue:
        path_cost, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = path_cost
            for dst, cost in adjacency[node]:
                heapq.heappush(queue, (path_cost + cost, dst))
    return pd.DataFrame(settled.items(), columns=["node", "cost"]).assign(
        lowered_by=block[0]
    )
