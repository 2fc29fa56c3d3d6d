"""Personalised PageRank computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from panelspark.functions.columns import to_aliased_columns
from panelspark.operators.skew import LookupTable
from panelspark.workspace import materialize

_NODE_KEYS = ["graph", "node"]


def _reset_size_estimate(df: DataFrame) -> DataFrame:
    """Return the same rows without the size estimate that a checkpoint inherits from its plan.

    Each salted join would cube the estimate, until multiplying it dominates the time of a long run.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the ``rank`` of each ``(graph, node)`` reachable from the seeds, for multiple graphs.

    ``edges`` are distinct ``(graph, node, target)`` and ``seeds`` are ``(graph, node, mass)``. A
    node keeps ``1 - damping`` of its incoming mass and distributes the rest evenly to its targets;
    a dangling node discards the rest. Ranks are in units of seed mass, so a rank threshold does not
    depend on the size of the graph.

    Iteration stops when the residual mass is at most ``tolerance``. This is an absolute error
    bound: regardless of the number of seeds, each graph's ranks are underestimated by at most that
    much in total. Keep it well below any rank threshold.

    Each iteration scans the edges once and is checkpointed. The join salts high-degree nodes, and
    each node's incoming mass is partially aggregated before the shuffle.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be in [0, 1) and tolerance above 0")
    edges = materialize(edges)
    degrees = edges.groupBy(*_NODE_KEYS).agg(count("*").alias("degree"))

    def update_state(nodes: DataFrame, contributions: DataFrame) -> LookupTable:
        """Return each node's ``degree``, residual ``mass`` and cumulative ``arrived`` mass."""
        aggregated = (
            contributions.withColumn("arrived", col("mass"))
            .unionByName(nodes, allowMissingColumns=True)
            .groupBy(*_NODE_KEYS)
            .agg(
                *to_aliased_columns(
                    degree="max(degree)", mass="sum(mass)", arrived="sum(arrived)"
                )
            )
        )
        residual_expr = "coalesce(sum(if(degree > 0, mass, 0)), 0)"
        new_state = LookupTable(aggregated, _NODE_KEYS, "degree", moving=residual_expr)
        new_state.table = _reset_size_estimate(new_state.table)
        return new_state

    state = update_state(
        degrees, seeds.select(*_NODE_KEYS, *to_aliased_columns(mass="double(mass)"))
    )
    contribution_columns = to_aliased_columns(
        node="target", mass=f"{damping}D * mass / degree"
    )
    while state.measured.moving > tolerance:
        contributions = (
            state.join(edges, "inner")
            .filter("mass > 0")
            .select("graph", *contribution_columns)
        )
        state = update_state(state.table.drop("mass"), contributions)
    reached = state.table.filter("arrived IS NOT NULL")
    return reached.select(*_NODE_KEYS, (col("arrived") * (1 - damping)).alias("rank"))
