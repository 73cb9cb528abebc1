"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from funnelworks.operators.joins import join_dimension
from funnelworks.sources.workspace import materialize


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative (``leader``): the node or neighbour with the lowest seeded hash."""
    incident_edges = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
    argmin = f"min(least(struct(xxhash64({seed}, a) AS lot, a AS id), struct(xxhash64({seed}, b) AS lot, b AS id)))"
    return incident_edges.groupBy("node").agg(expr(f"{argmin}.id AS leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    edges = edges.where("a != b")
    for endpoint in ("a", "b"):
        lookup = representatives.withColumnRenamed("node", endpoint)
        edges = (
            join_dimension(edges, lookup, [endpoint], "inner")
            .withColumn(endpoint, col("leader"))
            .drop("leader")
        )
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component`` (smallest node id) and its ``size``.

    Use a self-loop to include an isolated node. Each iteration merges nodes into their representatives and
    shrinks the graph by a constant factor, so even a long chain takes O(log n) iterations. Fully contracted
    components drop out, and the loop ends when no edges remain. Every iteration is materialized to shared
    storage, so losing an executor recomputes at most one iteration.
    """
    edges = materialize(edges.select("a", "b").distinct(), "edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_select_representatives(edges, seed=len(mappings)), "leaders")
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges")

    # Resolve roots backwards from the smallest graph so that the full node list is joined only once.
    roots = mappings.pop()
    for mapping in reversed(mappings):
        root_lookup = roots.selectExpr("node AS leader", "leader AS root")
        roots = join_dimension(mapping, root_lookup, ["leader"]).selectExpr(
            "node", "coalesce(root, leader) AS leader"
        )
    roots = materialize(roots, "roots")
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_dimension(roots, components, ["leader"]).drop("leader")
