"""Table-level jobs that combine the follow table with crawled, uploaded or saved graph data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.operators import (
    arrival, cliques, communities, cut_off, given_wedges, history, influence, lookalikes, merges, recommendations, separation,
    squares, strong_components)
from triangulum.operators.edges import simple_edges
from triangulum.operators.erasure import erase_accounts
from triangulum.operators.numbering import number_keys
from triangulum.operators.separate_graphs import triangles_per_graph
from triangulum.operators.skew import join_on_vertex
from triangulum.operators.triangles import Graph, total_triangles
from triangulum.plans.quality import upload_line_status
from triangulum.session import materialize, new_work_path
from triangulum.sources import edge_text, tables


def close_saved_wedges(spark: SparkSession, root: str) -> DataFrame:
    """Counts, per edge of the follow graph, the wedges saved by earlier runs that it closes.

    Writes the closed wedges to a table and their number as a ``Result`` line.
    """
    edges = materialize(simple_edges(tables.follow_edges(spark, root)), "edges")
    closed = materialize(given_wedges.close_wedges(tables.table(spark, root, "saved_wedges"), edges), "closed-wedges")
    counts = materialize(given_wedges.closing_edge_counts(closed, edges), "closing-counts")
    edge_text.write_triangle_count(total_triangles(counts), new_work_path(spark, "count"))
    return counts


def count_triangles_per_upload(spark: SparkSession, root: str) -> DataFrame:
    """Edges and triangles of the graph in each uploaded file, 0 for files without an edge."""
    uploads = tables.upload_lines(spark, root).select("upload_id").distinct()
    lines = upload_line_status(spark, root).where("status = 'edge'").select("upload_id", "src", "dst")
    counts = triangles_per_graph(lines, "upload_id")
    return uploads.join(counts, "upload_id", "left").na.fill(0, ["edges", "triangles"])


def reconcile_crawl_with_follows(spark: SparkSession, root: str) -> DataFrame:
    """Edges that only the crawled files or only the follow table have, and which of the two."""
    crawl = simple_edges(edge_text.parse_edge_lines(tables.edge_lines(spark, root)))
    follows = simple_edges(tables.follow_edges(spark, root))
    found = crawl.withColumn("found_in", F.lit("crawl")).unionByName(follows.withColumn("found_in", F.lit("follows")))
    return (found.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("found_in").alias("found_in"))
            .where("n = 1").select("a", "b", "found_in"))


def follow_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the table of who followed whom from when to when; returns it."""
    follows = tables.follow_edges(spark, root, "src", "dst", "followed_at")
    return materialize(history.follow_periods(follows, tables.follow_changes(spark, root)), "follow-history")


def renumber_edge_list(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the ids of the crawled graph by numbers from 0 on, in the order of the ids.

    Writes a table with the number of every id and the edges as lines ``u<TAB>v``; returns the edges.
    """
    crawl = materialize(edge_text.parse_edge_lines(tables.edge_lines(spark, root)), "crawled-edges")
    ids = crawl.select(F.explode(F.array("src", "dst")).alias("vertex"))
    numbers = materialize(number_keys(ids, "vertex"), "id-numbers")
    graph = Graph.from_follows(crawl)
    edges = join_on_vertex(graph.edges, "a", numbers.withColumnRenamed("number", "u"), graph.hot)
    edges = join_on_vertex(edges, "b", numbers.withColumnRenamed("number", "v"), graph.hot)
    edges = materialize(edges.select(F.col("u").cast("int").alias("u"), F.col("v").cast("int").alias("v")), "numbered-edges")
    edges.select(F.concat_ws("\t", "u", "v")).write.text(new_work_path(spark, "numbered-edge-lines"))
    return edges


def account_influence(spark: SparkSession, root: str) -> DataFrame:
    return influence.account_influence(tables.follow_edges(spark, root))


def triangle_closing_delays(spark: SparkSession, root: str) -> DataFrame:
    return history.triangle_closing_delays(tables.follow_edges(spark, root, "src", "dst", "followed_at"))


def strongly_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that all reach one another along follows."""
    return strong_components.strongly_connected_components(tables.follow_edges(spark, root))


def degrees_of_separation(spark: SparkSession, root: str) -> DataFrame:
    """How many pairs of accounts lie within one, two and more follow steps."""
    return separation.degrees_of_separation(tables.follow_edges(spark, root))


def detect_communities(spark: SparkSession, root: str) -> DataFrame:
    return communities.detect_communities(tables.follow_edges(spark, root))


def friend_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten active accounts for each account, those that share most neighbors with it."""
    return recommendations.friend_recommendations(tables.follow_edges(spark, root), tables.accounts(spark, root, "account_id", "status"))


def squares_per_vertex(spark: SparkSession, root: str) -> DataFrame:
    return squares.squares_per_vertex(tables.follow_edges(spark, root))


def earliest_post_arrival(spark: SparkSession, root: str) -> DataFrame:
    """When a post by the verified accounts could have reached each other account."""
    periods = history.follow_periods(tables.follow_edges(spark, root, "src", "dst", "followed_at"), tables.follow_changes(spark, root))
    verified = tables.accounts(spark, root, "account_id", "verified").where("verified").select(F.col("account_id").alias("vertex"))
    return arrival.earliest_arrival(periods, verified).withColumnRenamed("vertex", "account_id")


def impersonating_accounts(spark: SparkSession, root: str) -> DataFrame:
    return lookalikes.impersonating_accounts(tables.accounts(spark, root, "account_id", "handle", "display_name", "verified"))


def component_merges(spark: SparkSession, root: str) -> DataFrame:
    """Every follow that first joined two separate groups of accounts, with their sizes."""
    return merges.component_merges(tables.follow_edges(spark, root, "src", "dst", "followed_at"))


def cut_off_accounts(spark: SparkSession, root: str) -> DataFrame:
    """How many accounts each account would cut off from their group by leaving."""
    return cut_off.cut_off_accounts(tables.follow_edges(spark, root))


def maximal_cliques(spark: SparkSession, root: str) -> DataFrame:
    """Circles of accounts that are all joined to one another and that nobody else could complete."""
    return cliques.maximal_cliques(tables.follow_edges(spark, root))


# Where the tables name accounts: columns of ids, and a column of text.
NAMES_IN = {
    "accounts": (["account_id"], None),
    "follow_edges": (["src", "dst"], None),
    "follow_changes": (["src", "dst"], None),
    "saved_wedges": (["apex", "a", "b"], None),
    "edge_lines": ([], "line"),
    "upload_lines": (["uploader_id"], "line"),
}


def erase_deactivated_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Writes each table anew without the rows that name a deactivated account; returns the rows kept and removed."""
    erased = tables.accounts(spark, root, "account_id", "status").where("status = 'deactivated'").select(F.col("account_id").alias("vertex"))
    reports = []
    for name, (ids, text) in NAMES_IN.items():
        rows = tables.table(spark, root, name)
        kept = erase_accounts(rows, erased, ids, text)
        counts = kept.select(F.lit(1).alias("kept")).unionAll(rows.select(F.lit(0)))
        reports.append(counts.agg(F.lit(name).alias("table_name"), F.count_if(F.col("kept") == 1).alias("kept"),
                                  (F.count_if(F.col("kept") == 0) - F.count_if(F.col("kept") == 1)).alias("removed")))
    return reduce(DataFrame.unionByName, reports)
