"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the component size, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.toolkit.relational import skew_join
from larder.toolkit.scratch import IterationCheckpointer


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` (lowest ID) of its connected component.

    Edges are read from the columns ``a`` and ``b``. Root nodes have no row of their own.
    """
    oriented_edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(oriented_edges.distinct())
    while True:
        edges = checkpointer.advance(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("lowest")).toDF("low", "lowest")
    )
    return skew_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        skew_join(edges, min_neighbours, ["high"])
        .selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
