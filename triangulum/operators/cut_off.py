"""How many accounts lose touch with the rest of their group when one account leaves.

A spanning forest is walked around, each edge once in both directions, so that the accounts below one lie in one stretch of
the walk. Two branches below an account stay together without it if an edge outside the forest joins them, or leads from both to what lies
above. Accounts are linked to their parents and to one another by just these rules; connected components of the
links then tell which branches stay together (the method of Tarjan and Vishkin). Every step is a join, a grouping or a search for components, and their
number grows with the logarithm of the number of accounts, however long the paths are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.operators.components import component_labels
from triangulum.operators.merges import component_merges
from triangulum.operators.numbering import number_keys
from triangulum.operators.skew import hot_vertices, join_on_vertex
from triangulum.operators.triangles import Graph
from triangulum.session import Rounds

SIZE = "(high - low + 1) div 2"  # accounts in a branch: each adds two steps to the walk


def cut_off_accounts(follows: DataFrame) -> DataFrame:
    """``(vertex, cut_off)``: accounts left outside the largest remaining piece of a group when ``vertex`` leaves it.

    Direction, repeats and self-follows are ignored, as are rows with a null endpoint. 0 if the rest stays in one piece.
    """
    rounds = Rounds(follows.sparkSession, "cut-off")
    graph = Graph(rounds.keep(Graph.from_follows(follows).pairs))
    hot = rounds.keep(graph.hot)
    untimed = graph.edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(None).cast("timestamp").alias("followed_at"))
    forest = rounds.keep(component_merges(untimed).select("a", "b"))
    groups = rounds.keep(component_labels(forest))
    # A group's smallest id is the root: it is left last and has no parent.
    spans = rounds.keep(groups.join(branches(forest, groups), "vertex", "left").na.fill({"low": -1, "high": 1 << 62}))

    others = graph.edges.join(forest, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        place = spans.select("vertex", F.col("low").alias(f"{end}_low"), F.col("high").alias(f"{end}_high"))
        others = join_on_vertex(others, end, place, hot)
    others = rounds.keep(others)
    across = others.where("a_low not between b_low and b_high and b_low not between a_low and a_high").select("a", "b")
    reach = join_on_vertex(farthest_reach(spans, others), "parent", spans.select("vertex", F.col("low").alias("from"), F.col("high").alias("to")), hot)
    upward = reach.where("least < from or greatest > to").select("vertex", "parent")
    blocks = component_labels(across.union(upward)).withColumnRenamed("component", "block")
    blocks = rounds.keep(spans.join(blocks, "vertex", "left").withColumn("block", F.coalesce("block", "vertex")))

    below = join_on_vertex(blocks.where("parent is not null"), "parent", blocks.select("vertex", F.col("block").alias("own")), hot)
    loose = (below.where("block <> own").groupBy("component", "parent", "block").agg(F.sum(F.expr(SIZE)).alias("size"))
             .groupBy("component", F.col("parent").alias("vertex")).agg(F.sum("size").alias("loose"), F.max("size").alias("largest")))
    totals = rounds.keep(groups.groupBy(F.col("component").alias("vertex")).agg(F.count(F.lit(1)).alias("members")))
    loose = join_on_vertex(loose, "component", totals, hot_vertices(totals, "members"))
    rest = F.col("members") - 1
    cut = loose.select("vertex", (rest - F.greatest("largest", rest - F.col("loose"))).alias("cut_off"))
    return graph.vertices().join(cut, "vertex", "left").na.fill(0, ["cut_off"])


def branches(forest: DataFrame, groups: DataFrame) -> DataFrame:
    """``(vertex, parent, low, high)`` for all but the roots: the steps of the walk, counted from its end, spent in and below a vertex.

    The walk leaves a vertex by the edge after the one it came by, in the order of ids, and ends when it has
    used all edges of the root. Each step finds its distance to the end by looking twice as far ahead each round.
    """
    rounds = Rounds(forest.sparkSession, "walk")
    both = F.inline(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
    steps = rounds.keep(number_keys(forest.select(both), "src", "dst"))
    around = rounds.keep(steps.groupBy(F.col("src").alias("vertex")).agg(F.min("number").alias("first"), F.max("number").alias("last"))
                         .join(groups, "vertex"))
    busiest = hot_vertices(around.select("vertex", (F.col("last") - F.col("first")).alias("degree")))
    after = F.when(F.col("number") < F.col("last"), F.col("number") + 1).when(F.col("src") != F.col("component"), F.col("first"))
    turns = join_on_vertex(steps, "src", around, busiest).select(F.col("dst").alias("src"), F.col("src").alias("dst"), after.alias("next"))
    walk = rounds.keep(steps.join(turns, ["src", "dst"]).select("number", "next", F.col("next").isNotNull().cast("bigint").alias("left")))
    while not walk.where("next is not null").isEmpty():
        ahead = walk.toDF("next", "then", "more")
        moved = walk.where("next is not null").join(ahead, "next").select("number", F.col("then").alias("next"), (F.col("left") + F.col("more")).alias("left"))
        walk = rounds.keep(walk.where("next is null").unionByName(moved))
        rounds.drop_except(steps, walk)
    # An edge is first taken away from the root.
    return (steps.join(walk, "number").groupBy(F.least("src", "dst"), F.greatest("src", "dst"))
            .agg(F.max_by("dst", "left").alias("vertex"), F.max_by("src", "left").alias("parent"), F.min("left").alias("low"), F.max("left").alias("high"))
            .select("vertex", "parent", "low", "high"))


def farthest_reach(spans: DataFrame, others: DataFrame) -> DataFrame:
    """``(vertex, parent, least, greatest)``: how far the edges outside the forest lead from a vertex and all below it.

    Extremes are kept for stretches of 1, 16, 256, ... steps, and each branch is put together from few of these.
    """
    ends = F.inline(F.array(F.struct(F.col("a").alias("vertex"), F.col("b_low").alias("far")), F.struct(F.col("b").alias("vertex"), F.col("a_low").alias("far"))))
    single = others.select(ends).groupBy("vertex").agg(F.min("far").alias("least"), F.max("far").alias("greatest"))
    inner = spans.where("parent is not null")
    longest = inner.agg(F.max("high")).first()[0] or 0
    levels = F.explode(F.sequence(F.lit(0), F.lit(longest.bit_length() // 4))).alias("level")
    stretches = (inner.join(single, "vertex").select("component", "low", "least", "greatest", levels)
                 .groupBy("component", "level", F.expr("shiftright(low, 4 * level)").alias("stretch"))
                 .agg(F.min("least").alias("least"), F.max("greatest").alias("greatest")))

    # Whole stretches of a level, begun .. ended - 1, but for those that lie in a whole stretch of the next level.
    level = F.explode(F.expr("sequence(0, (length(bin(high - low + 1)) - 1) div 4)")).alias("level")
    parts = inner.select("component", "vertex", "parent", "low", "high", level)
    for name, n in (("", "level"), ("next_", "(level + 1)")):
        parts = parts.withColumns({f"{name}begun": F.expr(f"shiftright(low + shiftleft(1L, 4 * {n}) - 1, 4 * {n})"),
                                   f"{name}ended": F.expr(f"shiftright(high + 1, 4 * {n})")})
    run = "if({0} < {1}, sequence({0}, {1} - 1), array())"
    before = run.format("begun", "least(ended, 16 * next_begun)")
    behind = run.format("greatest(begun, 16 * next_begun, 16 * next_ended)", "ended")
    parts = parts.select("component", "vertex", "parent", "level", F.explode(F.expr(f"concat({before}, {behind})")).alias("stretch"))
    return (parts.join(stretches, ["component", "level", "stretch"]).groupBy("vertex", "parent")
            .agg(F.min("least").alias("least"), F.max("greatest").alias("greatest")))
