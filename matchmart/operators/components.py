"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.session import saved


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Component of every vertex: (vertex, component = smallest vertex id of the component).

    Vertices are numbers; rows with a null end are ignored.  Every round
    re-hangs the edges below smaller vertices, first around all neighbours of
    a vertex (large star), then around its smaller ones (small star).  The
    number of rounds grows with the logarithm of the longest path, and the
    loop ends only when a round changes nothing.  A vertex with very many
    neighbours is aggregated map-side and joined back, so adaptive execution
    can split it.
    """
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    vertices = links.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    down = links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("n")).distinct()
    down, state = _stored(down)
    while True:
        both = down.unionByName(down.select(F.col("n").alias("v"), F.col("v").alias("n")))
        lowest = both.groupBy("v").agg(F.min("n").alias("low")).select("v", F.least("v", "low").alias("low"))
        large = both.where("n > v").join(lowest, "v").select(F.col("n").alias("v"), F.col("low").alias("n")).distinct()
        lowest = large.groupBy("v").agg(F.min("n").alias("low"))
        small = (
            large.join(lowest, "v")
            .select(F.when(F.col("n") == F.col("low"), F.col("v")).otherwise(F.col("n")).alias("v"), F.col("low").alias("n"))
            .distinct()
        )
        down, new_state = _stored(small)
        if new_state == state:
            break
        state = new_state
    return vertices.join(down.withColumnRenamed("v", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce("n", "vertex").alias("component")
    )


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges written once, with a fingerprint that tells whether a round changed them."""
    edges = saved(edges, "components")
    hashed = F.xxhash64("v", "n").cast("decimal(20,0)")
    return edges, tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed), F.min(hashed)).first())
