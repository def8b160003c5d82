"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod, xxhash64

from pumpcast.files import materialize
from pumpcast.llm.rows import join_lookup

# Approximate number of edges that a task merges at a time.
LINKS_IN_A_TASK = 500_000
LINKS = "vertex long, component long"


def find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest vertex id in the component of each vertex in ``range(count)``."""
    roots = np.arange(count)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _to_star_edges(links: pa.Table) -> pa.Table:
    """Rewrite the edges so that each vertex points to the smallest vertex in its component."""
    endpoints = np.concatenate([links["vertex"], links["component"]])
    vertices, indices = np.unique(endpoints, return_inverse=True)
    roots = vertices[find_component_roots(len(vertices), *np.split(indices, 2))]
    return pa.table({"vertex": vertices, "component": roots}).filter(vertices != roots)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``vertex`` with the root (smallest vertex) of its ``component``. Roots are omitted.

    ``links`` is an edge list with the same two columns. Each task converts its edges into star graphs,
    then each edge is redirected to the smallest parent of its local root, until convergence. Edges
    are hash-partitioned by their larger endpoint, so a high-degree root doesn't cause skew.
    """
    while True:
        links = materialize(links)
        num_tasks = 1 + links.count() // LINKS_IN_A_TASK
        bucketed = links.withColumn(
            "task", pmod(xxhash64(greatest("vertex", "component")), lit(num_tasks))
        )
        star_edges = materialize(
            bucketed.groupBy("task").applyInArrow(_to_star_edges, LINKS)
        )
        if num_tasks == 1:
            return star_edges
        min_parents = materialize(
            star_edges.groupBy("vertex")
            .agg(F.min("component"), F.min("component") < F.max("component"))
            .toDF("component", "lowest", "torn")
        )
        joined_edges = join_lookup(
            star_edges, min_parents, ["component"], ["vertex"], "left"
        )
        if (
            min_parents.filter("torn").isEmpty()
            and joined_edges.filter("lowest IS NOT NULL").isEmpty()
        ):
            return min_parents.drop("torn").toDF("vertex", "component")
        links = joined_edges.selectExpr(
            "vertex", "coalesce(lowest, component) AS component"
        ).distinct()
