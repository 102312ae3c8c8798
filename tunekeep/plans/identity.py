"""Media identity: legacy videos and video datasources denoting the same media.

Nodes are videos ('V' + id) and video datasources ('D' + id).  Two nodes are
linked by an equal watch URL, or by a datasource's ``old_video_id``.  Rows that
share a URL are one group from the start, so the graph holds one node per URL
(or per row without one), and its only edges are datasources whose URL differs
from that of the video they were migrated from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekeep.config import WATCH_URL_PREFIX
from tunekeep.functions import urls
from tunekeep.operators.components import connected_components
from tunekeep.session import ensure_checkpoint_dir
from tunekeep.sources.catalog import Catalog


def identity_groups(videos: DataFrame, datasources: DataFrame,
                    prefix: str = WATCH_URL_PREFIX) -> DataFrame:
    # 'U' + URL never equals a node key, so a URL and a row cannot be confused.
    place = F.coalesce(F.concat(F.lit("U"), F.col("url")), F.col("node_key"))
    v = (videos.select(F.concat(F.lit("V"), F.col("id").cast("string")).alias("node_key"),
                       F.col("id").alias("video_id"),
                       urls.watch_url_from_filename(F.col("filename"), prefix).alias("url"))
         .withColumn("place", place))
    d = (datasources.filter(F.col("source_name") == "youtube")
         .select(F.concat(F.lit("D"), F.col("id")).alias("node_key"),
                 F.col("source_uri").alias("url"), F.col("old_video_id").alias("video_id"))
         .withColumn("place", place))
    moved = (d.select("video_id", F.col("place").alias("a"))
             .join(v.select("video_id", F.col("place").alias("b")), "video_id")
             .filter(F.col("a") != F.col("b")).select("a", "b"))
    joined = connected_components(moved).withColumnRenamed("node", "place")
    nodes = v.select("node_key", "place").unionByName(d.select("node_key", "place"))
    # Counted per place first: a group's rows are then joined once, on their place.
    places = (nodes.groupBy("place").agg(F.min("node_key").alias("first"), F.count("*").alias("n"))
              .join(joined, "place", "left")
              .withColumn("component", F.coalesce("component", "place")))
    groups = places.groupBy("component").agg(F.min("first").alias("group_key"),
                                             F.sum("n").alias("group_size"))
    return (nodes.join(places.select("place", "component").join(groups, "component"), "place")
            .select("node_key", "group_key", "group_size"))


def media_identity_groups(spark: SparkSession, base_dir: str,
                          prefix: str = WATCH_URL_PREFIX) -> DataFrame:
    """Connected groups of videos and video datasources that share media."""
    ensure_checkpoint_dir(spark)
    cat = Catalog(spark, base_dir)
    return identity_groups(cat.videos, cat.datasources, prefix)
