"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from shelfmill.operators.skew import skew_join
from shelfmill.operators.trees import find_roots
from shelfmill.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for each id with an ``(a, b)`` edge to another; the label is the component's min id.

    Each iteration attaches nodes to their smallest neighbour, contracts the resulting trees to their roots, and
    keeps the edges between different roots. Every two iterations at least halve a component's node count.
    """
    remaining = materialize(_distinct_edges(edges))
    all_roots, iterations = None, 0
    while True:
        roots = find_roots(
            remaining.groupBy(col("b").alias("node")).agg(F.min("a").alias("parent"))
        )
        all_roots = roots if all_roots is None else all_roots.union(roots)
        iterations = iterations + 1
        remaining, metrics = materialize_with_metrics(
            _contract_edges(remaining, roots), edges=count("*")
        )
        if not metrics["edges"]:
            break
    members = (all_roots if iterations == 1 else find_roots(all_roots)).toDF(
        "id", "component"
    )
    return materialize(
        members.union(members.select("component", "component").distinct())
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    relabeled = edges
    for endpoint in ("a", "b"):
        relabeled = skew_join(
            relabeled, roots.toDF(endpoint, "root"), [endpoint], "left", keys_from=edges
        )
        relabeled = relabeled.withColumn(endpoint, coalesce("root", endpoint)).drop(
            "root"
        )
    return _distinct_edges(relabeled)
