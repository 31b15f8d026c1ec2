"""Connected components via hooking and pointer jumping; every iteration runs on the executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from roadflow.llm.corpus import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge points from a ``node`` to a smaller ``parent``. In each iteration, a node keeps only
    its smallest parent, hooks its other parents to that one, and then jumps to its grandparent,
    halving path lengths. Every iteration is materialized to truncate the lineage.
    """
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("root")), "parents"
        )
        hooked_edges = (
            edges.join(min_parents, "node")
            .where(col("parent") != col("root"))
            .select(col("parent").alias("node"), col("root").alias("parent"))
            .withColumn("is_new", lit(True))
        )
        shortcut_edges = min_parents.join(
            min_parents.toDF("root", "beyond"), "root", "left"
        ).select(
            "node",
            coalesce("beyond", "root").alias("parent"),
            col("beyond").isNotNull().alias("is_new"),
        )
        edges = materialize(hooked_edges.unionByName(shortcut_edges), "edges")
        if edges.where("is_new").isEmpty():
            return min_parents
