"""The graph of people photographed together, from party-photo captions.

Each caption row names a few people; every pair of distinct names in one
caption row adds 1 to the weight of their edge (repeated rows count again).
All names found are vertices, including people photographed alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.names import name_pairs, with_caption_names
from quarry.operators import graph
from quarry.sources.tables import read_table

DEFAULT_SOURCE = "Ada Velmont"


def _named(spark: SparkSession, data_dir: str) -> DataFrame:
    caps = read_table(spark, data_dir, "captions").select("caption")
    return with_caption_names(caps, "caption", "names")


def caption_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (caption, name) for the people named in each caption."""
    named = _named(spark, data_dir)
    return named.select("caption", F.explode("names").alias("name")).distinct()


def name_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Vertices ``(id)`` and weighted undirected edges ``(src, dst, weight)`` with ``src < dst``."""
    named = _named(spark, data_dir).select("names").persist()
    vertices = named.select(F.explode("names").alias("id")).distinct()
    edges = (named.select(F.explode(name_pairs(F.col("names"))).alias("p"))
             .groupBy(F.col("p.name_a").alias("src"), F.col("p.name_b").alias("dst"))
             .agg(F.count(F.lit(1)).alias("weight")))
    return vertices, edges


def name_degree(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` people with the largest weighted degree."""
    vertices, edges = name_graph(spark, data_dir)
    deg = graph.weighted_degree(edges, vertices=vertices)
    return (deg.select(F.col("id").alias("name"), F.col("degree").cast("bigint"))
               .orderBy(F.col("degree").desc(), "name").limit(k))


def name_pagerank(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` people with the highest weighted PageRank."""
    vertices, edges = name_graph(spark, data_dir)
    both = graph.undirected(edges)
    ranks = graph.pagerank(vertices, both, weighted=True)
    return ranks.select(F.col("id").alias("name"), "rank").orderBy(F.col("rank").desc(), "name").limit(k)


def best_friends(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` pairs of people who appear together in the most captions."""
    _, edges = name_graph(spark, data_dir)
    return (edges.select(F.col("src").alias("name_a"), F.col("dst").alias("name_b"), F.col("weight").cast("bigint"))
                 .orderBy(F.col("weight").desc(), "name_a", "name_b").limit(k))


def name_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected group of each person, labelled by its smallest name, with the group's size."""
    vertices, edges = name_graph(spark, data_dir)
    comp = graph.connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("name"), "component", "size")


def shared_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of common neighbours for every pair of people with at least one."""
    _, edges = name_graph(spark, data_dir)
    return graph.common_neighbors(edges)


def name_distances(spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Fewest hops from ``source`` to everyone reachable (empty when the source is not a name)."""
    vertices, edges = name_graph(spark, data_dir)
    dist = graph.hop_distances(edges, source)
    return dist.join(vertices, "id", "left_semi").select(F.col("id").alias("name"), F.col("hops").cast("int"))
