"""Streaming jobs over feeds split into several files, stopped and started again."""

import datetime
import random

import pytest
from triangulum.session import new_work_path
from triangulum.streaming import ingest

T0 = datetime.datetime(2025, 1, 1)
CHANGES = "change_id bigint, src bigint, dst bigint, op string, event_at timestamp, ingested_at timestamp"


def made_up_feed(seed, n=12, events=90):
    """A made-up snapshot and change feed: repeats, re-deliveries, odd ops, late rows."""
    rng = random.Random(seed)
    snapshot = [(rng.randrange(n), rng.randrange(n), T0 - datetime.timedelta(days=rng.randrange(30)))
                for _ in range(40)]
    feed = []
    for i in range(events):
        at = T0 + datetime.timedelta(hours=rng.randrange(72), minutes=rng.randrange(60))
        op = rng.choice(["follow", "unfollow", " FOLLOW", "Unfollow", None])
        row = (i, rng.randrange(n), rng.randrange(n), op, at, at + datetime.timedelta(minutes=rng.randrange(200)))
        feed.append(row)
        if rng.random() < 0.2:
            feed.append(row[:5] + (row[5] + datetime.timedelta(hours=3),))
    return snapshot, feed


def write_feed(spark, feed, landing, parts, first=0):
    schema = "change_id bigint, src bigint, dst bigint, op string, event_at timestamp, ingested_at timestamp"
    for k in range(parts):
        chunk = [r for j, r in enumerate(feed) if j % parts == k]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{landing}/part-{first + k}")


def test_edge_line_ingest_never_repeats_a_line(spark):
    landing, table, ck = (new_work_path(spark, n) for n in ("landing", "edges", "ck"))
    schema = "line_id bigint, file_name string, line_no bigint, line string"
    spark.createDataFrame([(1, "a", 1, "1 2"), (2, "a", 2, "3")], schema).write.parquet(f"{landing}/a")
    ingest.ingest_edge_lines(spark, f"{landing}/*", table, ck, "*.parquet", 1)
    spark.createDataFrame([(3, "b", 1, "4\t5 9"), (4, "b", 2, " 6 7")], schema).write.parquet(f"{landing}/b")
    ingest.ingest_edge_lines(spark, f"{landing}/*", table, ck, "*.parquet", 1)
    ingest.ingest_edge_lines(spark, f"{landing}/*", table, ck, "*.parquet", 1)
    got = sorted(map(tuple, spark.read.parquet(table).orderBy("line_id").collect()))
    assert got == [(1, 1, 2), (3, 4, 5), (4, 6, 7)]


def plain_bursts(feed):
    first = {}
    for row in sorted(feed, key=lambda r: r[5]):
        first.setdefault(row[0], row)
    times = {}
    for _, src, dst, op, at, arrived in first.values():
        if op and op.strip().lower() == "follow" and src not in (None, dst) and arrived - at <= datetime.timedelta(days=10):
            times.setdefault(dst, []).append(at)
    runs = []
    for account, found in times.items():
        found.sort()
        run = [found[0]]
        for at in found[1:] + [datetime.datetime.max]:
            if at - run[-1] > datetime.timedelta(hours=6):
                runs.append((account, run[0], run[-1], len(run)))
                run = []
            run.append(at)
    return sorted(r for r in runs if r[3] > 1)


def stored_feed(spark, files):
    """A folder of tables with a made-up change feed, stored as that many files."""
    _, feed = made_up_feed(7)
    root = new_work_path(spark, "tables")
    spark.createDataFrame(feed, CHANGES).repartition(files).write.parquet(f"{root}/follow_changes.parquet")
    return root, spark.createDataFrame(feed, CHANGES)
