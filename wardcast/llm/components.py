"""Connected components on DataFrames, using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from wardcast.llm.frames import skew_safe_join
from wardcast.llm.storage import Store


def connected_components(pairs_df: DataFrame, store: Store) -> DataFrame:
    """Return (node, component) for each node connected, directly or not, to a smaller node.

    ``pairs_df`` is an edge list with two columns of the same orderable type. Each component is
    identified by its smallest node, which has no output row. Self-loops, duplicate edges and edges
    with a null endpoint are ignored. Adjacency lists are never collected: minima are
    pre-aggregated and high-degree nodes are salted.
    """
    src, dst = (col(name) for name in pairs_df.columns)
    edges_df = store(
        pairs_df.filter(src != dst)
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(store(_large_star(edges_df))))
    return edges_df.toDF("node", "component")


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = skew_safe_join(
        edges_df, col("low"), _find_min_neighbours(edges_df), spread=col("high")
    )
    return joined_df.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = skew_safe_join(
        edges_df, col("high"), _find_min_neighbours(edges_df), spread=col("low")
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "end", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("is_leaf")
    )
    return degrees_df.filter(col("is_leaf") & (col("degree") > 1)).count() == 0
