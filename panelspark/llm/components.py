"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from panelspark.operators.skew import LookupTable
from panelspark.workspace import new_scratch_path


def _stored(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, then write to shared storage and read the result back.

    A checkpoint would retain the upstream plan's size estimate, which is cubed by the joins in each
    iteration.
    """
    spark = edges.sparkSession
    edges = edges.select("node", "other").filter("node != other")
    path = new_scratch_path(spark, "edges")
    edges.distinct().write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` with an edge ``(node, other)`` to another node.

    In each iteration, every node takes the minimum label among itself and its neighbours, and nodes
    with the same label are merged (Łącki et al., 2018). Node ids should be hashes: with random
    ordering, each iteration eliminates a constant fraction of the nodes in any graph. Each
    iteration is materialized, and its joins salt high-degree nodes to handle skew.
    """

    def relabel(df: DataFrame, column: str, labels: LookupTable) -> DataFrame:
        joined = labels.join(df.withColumn("old", col(column)))
        return joined.withColumn(column, coalesce("new", "old")).drop("old", "new")

    nodes, edges = None, _stored(edges)
    while edges.count():
        endpoints = edges.selectExpr(
            "explode(array(node, other)) AS old", "least(node, other) AS new"
        )
        labels = LookupTable(
            endpoints.groupBy("old").agg(F.min("new").alias("new")), ["old"]
        )
        if nodes is None:
            nodes = labels.table.toDF("node", "component")
        else:
            nodes = relabel(nodes, "component", labels)
        edges = _stored(relabel(relabel(edges, "node", labels), "other", labels))
    return edges.toDF("node", "component") if nodes is None else nodes
