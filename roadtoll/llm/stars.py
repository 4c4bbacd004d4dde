"""Connected components using only built-in Spark functions, for nodes of any orderable type.

Large-star and small-star steps alternate until every component is a star rooted at its minimum
node. Large-star connects a node's larger neighbours to the minimum of its neighbourhood; small-star
does the same for its smaller neighbours and the node itself. The edge count never increases, and a
path of n nodes takes about log n rounds (Kiveris et al., "Connected components in MapReduce and
beyond", 2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from roadtoll.llm.groups import with_group_totals
from roadtoll.storage import release, stash


def star_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by its minimum node.

    ``edges_df`` has two columns. Edge direction and duplicates don't matter; self-loops and edges
    with a null endpoint are ignored. Every step is materialized to shared storage, so losing an
    executor requires recomputing only one step.
    """
    edges_df = edges_df.toDF("a", "b").where("a != b")
    edges_df = edges_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    edges_df = stash(edges_df.distinct(), "edges")
    while not _is_star_forest(edges_df):
        large_star_df = stash(_large_star(edges_df), "edges")
        release(edges_df)
        edges_df = stash(_small_star(large_star_df), "edges")
        release(large_star_df)
    roots_df = edges_df.select("other", "other").toDF("node", "component").distinct()
    return roots_df.union(edges_df)


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    grouped = _symmetrize_edges(edges_df).groupBy("node")
    nodes_df = grouped.agg(expr("count(*) > 1 AND any(other < node) AS is_inner"))
    return nodes_df.where("is_inner").isEmpty()


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_totals(
        edges_df, ["node"], ["other"], least=least("node", "other")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).where(
        "other > node"
    )
    return larger_neighbours_df.selectExpr(
        "other AS node", "group_least AS other"
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    node_expr = "if(other = group_least, node, other) AS node"
    return (
        _with_min_neighbour(edges_df)
        .selectExpr(node_expr, "group_least AS other")
        .distinct()
    )
