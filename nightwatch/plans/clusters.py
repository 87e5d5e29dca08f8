"""Clusters of incidents that share linked events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.operators.components import connected_components
from nightwatch.plans.archive import Archive
from nightwatch.plans.reports import loaded_links
from nightwatch.session import store


def shared_event_edges(links: DataFrame) -> DataFrame:
    """Edges joining incidents that share an event, as a star per event.

    Each incident of an event is joined to the event's smallest incident, so
    an event with k incidents gives k - 1 edges, never all k * (k - 1) / 2
    pairs.  The per-event minimum is stored before the join, so that Spark can
    split the partition of an event that most incidents share.
    """
    hub = store(links.groupBy("event_id").agg(F.min("alarm_id").alias("__hub")), "hubs")
    return (links.join(hub, "event_id").where(F.col("alarm_id") != F.col("__hub"))
            .select(F.col("alarm_id").alias("u"), F.col("__hub").alias("v")))


def incident_cluster_labels(alarms: DataFrame, links: DataFrame) -> DataFrame:
    """Per incident: the smallest incident id of its cluster and the cluster's size."""
    ln = store(loaded_links(links.select("alarm_id", "event_id"), alarms), "links")
    comp = connected_components(alarms.select(F.col("alarm_id").alias("node")), shared_event_edges(ln))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("alarm_id"), F.col("component").alias("cluster_id"), "cluster_size")


def incident_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents grouped into clusters of shared linked events."""
    a = Archive(spark, source_dir)
    return incident_cluster_labels(a.raw_alarms, a.fact_alarm_events)
