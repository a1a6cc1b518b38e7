"""Writing page captures to WARC archives, and a globally ordered index of them.

Each task writes one archive of gzip-compressed records in the order of (URL key, capture time),
and with it a sorted run of index rows. The runs are then merged by key range: every merge
task takes its range out of all runs and merges them with a loser tree, so the index as a whole gives each
URL's capture history in order. Archives are never sorted as a whole.

A payload that an earlier capture already holds is not stored again: its record is a revisit that
names the first capture. A task that is run again writes an archive of a new name; the index names only
archives of the attempts that counted.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.session import materialize, new_work_path

MIN_PAYLOAD = 100  # smaller payloads are always stored
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "url_key string, captured string, id bigint, archive string, offset bigint, length bigint"


def url_key(url: str) -> Column:
    """Sort key of a URL: host from its last part to its first, then the path; null gives an empty key."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/?#]*", ""))


def record(kind: str, url: str | None, time: str, page: int | None, digest: str, size: int, first: int | None,
           payload: bytes) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    name = f"uuid:{uuid.uuid4()}" if page is None else f"page:{page}"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{name}>", f"WARC-Date: {time}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        # White space and control characters may not stand in a header line.
        lines.append("WARC-Target-URI: " + re.sub(r"[\s\x00-\x1f\x7f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if first is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{first}>"]
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one compressed record; names in lower case."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = lambda raw: {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in raw.decode().split("\r\n")[1:])}
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so a step replays one path."""

    def __init__(self, runs: list[list]):
        self._runs, self._at, self._n = runs, [0] * len(runs), max(1, len(runs))
        self._losers = [-1] * self._n
        winners = [-1] * self._n + [i if i < len(runs) else -1 for i in range(self._n)]
        for node in range(self._n - 1, 0, -1):
            winners[node], self._losers[node] = self._match(winners[2 * node], winners[2 * node + 1])
        self._winner = winners[1]

    def _match(self, a: int, b: int) -> tuple[int, int]:
        if a < 0 or self._at[a] == len(self._runs[a]):
            return b, a
        if b < 0 or self._at[b] == len(self._runs[b]) or self._runs[a][self._at[a]] <= self._runs[b][self._at[b]]:
            return a, b
        return b, a

    def __iter__(self) -> Iterator:
        while (w := self._winner) >= 0 and self._at[w] < len(self._runs[w]):
            yield self._runs[w][self._at[w]]
            self._at[w] += 1
            node = (w + self._n) // 2
            while node:
                w, self._losers[node] = self._match(w, self._losers[node])
                node //= 2
            self._winner = w


def write_captures(pages: DataFrame, folder: str, captured: Column, url: str = "url", html: str = "html",
                   key: str = "page_id") -> DataFrame:
    """Write one record per row of ``pages`` to archives in ``folder``; returns the merged index.

    The index ``(url_key, captured, id, archive, offset, length)`` is ordered by URL key, time
    and id. Payloads are the page's UTF-8 bytes (null: empty). Of equal payloads of at least
    ``MIN_PAYLOAD`` bytes the one with the smallest key is stored and the others revisit it.
    ``key`` must be an integer; a page without one is never the first of equal payloads that have one, and
    rows that repeat a key give a record each. ``captured`` is a timestamp. ``folder`` must be new and, on a cluster, shared.
    """
    rows = pages.select(F.col(key).cast("bigint").alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"),
                        F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"))
    payload = F.col("html").cast("binary")
    rows = rows.withColumn("digest", F.sha2(payload, 256))
    # One row per id and payload, so that the join below gives every page one record.
    digests = materialize(rows.select("id", "digest", F.octet_length("html").alias("size")).distinct(), "payloads")
    firsts = materialize(digests.where(F.col("size") >= MIN_PAYLOAD).groupBy("digest").agg(F.min("id").alias("first")), "first-payloads")
    known = materialize(digests.join(firsts, "digest", "left").select(
        F.col("id").alias("known_id"), F.col("digest").alias("known_digest"), "size",
        F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).alias("first")), "captures")
    ready = rows.join(known, F.col("id").eqNullSafe(F.col("known_id")) & (F.col("digest") == F.col("known_digest"))).select(
        url_key("url").alias("url_key"), F.coalesce("captured", F.lit("")).alias("captured"), "id", "url", "digest",
        F.col("size").cast("bigint"), "first", F.when(F.col("first").isNull(), payload).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, inner = fs.FileSystem.from_uri(folder)
        name, sink, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            lengths, offsets = [], []
            for _, time, page, address, digest, size, first, body in zip(*(c.to_pylist() for c in batch.columns)):
                data = record("response" if first is None else "revisit", address, time, page, digest, size, first, body or b"")
                if sink is None:
                    store.create_dir(inner, recursive=True)
                    sink = store.open_output_stream(f"{inner}/{name}", compression=None)
                sink.write(data)
                offsets.append(offset)
                lengths.append(len(data))
                offset += len(data)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([f"{folder}/{name}"] * len(batch)), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())], ["url_key", "captured", "id", "archive", "offset", "length"])
        if sink is not None:
            sink.close()

    runs = materialize(ready.sortWithinPartitions("url_key", "captured", "id").mapInArrow(write, INDEX), "index-runs")
    return merge_runs(runs)


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge the index runs of all archives into one order by URL key, capture time and id."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for key, time, page, *place in zip(*(c.to_pylist() for c in batch.columns)):
                # Null does not compare: whether there is an id comes before the id.
                held.setdefault(place[0], []).append((key, time, page is not None, page, *place))
        for run in held.values():
            run.sort()  # one pass over what is in order already; a shuffle may deliver pieces out of turn
        out = []
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        for row in LoserTree(list(held.values())):
            out.append(row[:2] + row[3:])
            if len(out) == 4096:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    return runs.repartitionByRange("url_key", "captured", "id").mapInArrow(merge, INDEX)


def read_captures(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, in its order.

    Returns ``(id, url, captured, record_type, payload_bytes, payload_digest, refers_to, payload)``.
    Size and digest are those of the full payload; a revisit's own ``payload`` is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        files: dict[str, pa.NativeFile] = {}
        number = lambda urn: int(urn.rsplit(":", 1)[1].rstrip(">")) if urn.startswith("<urn:page:") else None
        for batch in batches:
            for low in range(0, len(batch), 256):
                rows = []
                for path, offset, length in zip(*(c.to_pylist() for c in batch.slice(low, 256).columns)):
                    if path not in files:
                        if len(files) >= 64:
                            files.pop(next(iter(files))).close()
                        store, inner = fs.FileSystem.from_uri(path)
                        files[path] = store.open_input_file(inner)
                    warc, http, payload = parse_record(files[path].read_at(length, offset))
                    first = warc.get("warc-refers-to")
                    rows.append((number(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-date"], warc["warc-type"],
                                 int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha256:"),
                                 number(first) if first else None, None if first else payload))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        for file in files.values():
            file.close()

    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = ["id", "url", "captured", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    return index.select("archive", "offset", "length").mapInArrow(
        read, "id bigint, url string, captured string, record_type string, payload_bytes bigint, payload_digest string, "
        "refers_to bigint, payload binary")


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back and list every record.

    The table keeps no capture times; page ids rise with time, so each id stands for a second.
    """
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    index = write_captures(pages, new_work_path(spark, "archives"), F.timestamp_seconds(F.col("page_id")))
    return read_captures(index).select(
        F.col("id").alias("page_id"), "payload_bytes",
        # Of stored payloads, the digest of the bytes that were read back.
        F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", "refers_to")
