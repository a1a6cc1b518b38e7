"""Physical plans of the counting pipelines: no Python in the data path, no Cartesian
product or nested-loop join, and the same answers with broadcast joins disabled."""

from conftest import edges_df
from triangulum.operators import degrees as D
from triangulum.operators import history
from triangulum.operators import triangles as T

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_plans_stay_in_the_jvm(spark):
    df = edges_df(spark, [(1, 2), (2, 3), (3, 1), (3, 4), (4, 1), (1, 1)])
    for q in (T.count_triangles(df), T.count_triangles_by_id(df), D.edge_degrees(df),
              T.count_triangles_by_degree(D.edge_degrees(df)), T.close_wedges(df)):
        text = plan_text(q)
        assert not any(word in text for word in FORBIDDEN), text


def test_counts_without_broadcast_joins(spark):
    df = edges_df(spark, [(i, j) for i in range(12) for j in range(i + 1, 12) if (i * j) % 3 != 1])
    expected = T.count_triangles(df).collect()[0][0]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert T.count_triangles(df).collect()[0][0] == expected
        assert T.count_triangles_by_degree(D.edge_degrees(df)).collect()[0][0] == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_snapshot_is_shuffled_once_for_follow_periods(spark):
    follows = spark.createDataFrame([], "src bigint, dst bigint, followed_at timestamp")
    changes = spark.createDataFrame([], "change_id bigint, src bigint, dst bigint, op string, event_at timestamp, ingested_at timestamp")
    text = plan_text(history.follow_periods(follows.unionAll(follows), changes.unionAll(changes)))
    assert text.count("Exchange hashpartitioning(") == 2, text  # the events by id, then all by pair
