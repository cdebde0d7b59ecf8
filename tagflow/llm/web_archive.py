"""Web archives: WARC files, their capture indexes, and one merged index over all of them.

Tasks write archives of compressed records, each with an index run sorted by
URL key and capture time. A payload that was stored before is written as a
revisit record without its body. The runs are then merged externally: every
merge task takes one range of keys, finds its place in each run by bisection
and merges the runs with a loser tree, so captures of a URL come out in order
of time and nothing is sorted again. When there are many runs, groups of them
are merged into longer ones first.

Null pages have an empty payload, null addresses an empty key. Where pages
carry no capture time, the page id counts seconds of the crawl. Pages without
an id are stored, but never referred to.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import tables

LEAST_REVISIT_BYTES = 1000
#: A task starts a new archive beyond this size, which also bounds the run it sorts in memory.
ARCHIVE_BYTES = 256 << 20
FAN_IN = 256
#: Merge ranges are cut at quantiles of at most this many keys, however long the runs are.
SPLIT_KEYS = 1 << 16
CRAWL_START = datetime.datetime(2020, 1, 1)
#: Page ids stand for seconds of the crawl; dates start over after this many, the index goes by the id.
DATED_SECONDS = 1 << 31
_SAFE = "/:?#[]@!$&'()*+,;=%-._~"
_READ = 1 << 20


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file on shared storage."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri)) if ":/" in uri else (fs.LocalFileSystem(), uri)


def url_key(url: str) -> str:
    """Host from the top domain down, then path and sorted query; scheme, www, case of the host and fragment don't count."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return quote(url, safe=_SAFE)
    query = "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return quote(",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{query}" if query else ""), safe=_SAFE)


def record(page_id: int | None, url: str, seconds: int, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit when it refers to another page."""
    when = (CRAWL_START + datetime.timedelta(seconds=seconds % DATED_SECONDS)).strftime("%Y-%m-%dT%H:%M:%SZ")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>", f"WARC-Date: {when}",
             f"WARC-Target-URI: {quote(url, safe=_SAFE)}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(path: str) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, payload) of each record of an archive."""
    store, name = storage(path)
    with store.open_input_stream(name, compression=None) as source:
        data, offset = source.read(_READ), 0
        while data:
            unpack, out, used = zlib.decompressobj(31), [], 0
            while not unpack.eof:
                out.append(unpack.decompress(data))
                used += len(data) - len(unpack.unused_data)
                data = unpack.unused_data or source.read(_READ)
                if not data and not unpack.eof:
                    raise EOFError(f"{path} ends within a record")
            head, _, block = b"".join(out).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield offset, headers, block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
            offset += used


class LoserTree:
    """Merge of sorted iterators: each step replays one path of the tree, a comparison per level."""

    def __init__(self, runs: list[Iterator]):
        self.runs, self.k = runs, len(runs)
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * max(1, self.k)
        winners = [-1] * self.k + list(range(self.k))
        for node in range(self.k - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self.before(a, b) else (b, a)
        self.winner = winners[1] if self.k > 1 else 0

    def before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) <= (y, b))

    def __iter__(self):
        while self.k and (head := self.heads[self.winner]) is not None:
            yield head
            now = self.winner
            self.heads[now] = next(self.runs[now], None)
            node = (now + self.k) // 2
            while node:
                if self.before(self.losers[node], now):
                    now, self.losers[node] = self.losers[node], now
                node //= 2
            self.winner = now


def write_run(path: str, entries) -> dict:
    """Write sorted index lines; returns the run's path and evenly spread keys of it."""
    store, name = storage(path)
    keys, n = [], 0
    with store.open_output_stream(name, compression=None) as out:
        for entry in entries:
            if n % 1000 == 0:
                keys.append(entry[0])
            out.write(("\t".join(entry) + "\n").encode())
            n += 1
    return {"run": path, "keys": keys}


def read_run(path: str, low: str | None = None, high: str | None = None) -> Iterator[tuple[str, ...]]:
    """Entries of a run with low <= key < high; the first is found by bisection."""
    store, name = storage(path)
    with store.open_input_file(name) as file, io.BufferedReader(file, 1 << 16) as source:
        left, right = 0, file.size()
        while low is not None and left < right:
            middle = (left + right) // 2
            source.seek(middle)
            source.readline()
            line = source.readline()
            if line and line.split(b"\t", 1)[0].decode() < low:
                left = middle + 1
            else:
                right = middle
        source.seek(left)
        if left:
            source.readline()
        while line := source.readline():
            entry = tuple(line.decode().rstrip("\n").split("\t"))
            if high is not None and entry[0] >= high:
                return
            if low is None or entry[0] >= low:
                yield entry


def write_archives(pages: DataFrame, stages: tables.Stages) -> DataFrame:
    """Write all pages (page_id, url, html); returns (archive, run, keys), one row per archive."""
    sized = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    large = sized.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    folder = f"{stages.folder}/archives"

    def write(batches):
        store, place = storage(folder)
        store.create_dir(place, recursive=True)
        out, path, entries = None, "", []

        def finish():
            out.close()
            return pd.DataFrame([{"archive": path} | write_run(path.removesuffix(".warc.gz") + ".cdx", sorted(entries))])

        for batch in batches:
            for page_id, url, html, digest, refers_to in batch.itertuples(index=False, name=None):
                if out is None:
                    path, entries = f"{folder}/{uuid.uuid4().hex}.warc.gz", []
                    out = store.open_output_stream(storage(path)[1], compression=None)
                seconds = page_id or 0
                offset = out.tell()
                out.write(record(page_id, url or "", seconds, html.encode(), digest, refers_to))
                entries.append((url_key(url or ""), f"{seconds:020d}", path, str(offset)))
                if out.tell() >= ARCHIVE_BYTES:
                    yield finish()
                    out = None
        if out is not None:
            yield finish()

    rows = sized.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")
    return stages.keep(tables.map_frames(rows, write, "archive string, run string, keys array<string>"), "archives")


def merged_index(archives: DataFrame, stages: tables.Stages) -> DataFrame:
    """(url_key, capture, archive, offset): every record, captures of a URL numbered in order of time."""
    spark = archives.sparkSession
    runs = archives.select("run", "keys")
    while (count := runs.count()) > FAN_IN:
        def join_runs(group: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame([write_run(f"{group['run'].min()}-{uuid.uuid4().hex[:8]}", LoserTree([read_run(r) for r in sorted(group["run"])]))])

        groups = -(-count // FAN_IN)
        runs = stages.keep(runs.groupBy(F.pmod(F.xxhash64("run"), F.lit(groups))).applyInPandas(join_runs, "run string, keys array<string>"), "runs")
    paths = sorted(r["run"] for r in runs.select("run").collect())
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Any sample of keys gives a right merge; the hash picks the same even one on every run.
    keys = runs.select(F.explode("keys").alias("key")).distinct().orderBy(F.xxhash64("key")).limit(SPLIT_KEYS)
    spread = sorted(r["key"] for r in keys.collect())
    cuts = sorted({spread[len(spread) * i // ranges] for i in range(1, ranges)} - {spread[0]}) if spread else []
    bounds = list(zip([None, *cuts], [*cuts, None])) if paths else []

    def merge(batches):
        for batch in batches:
            for low, high in batch.itertuples(index=False, name=None):
                rows, last, capture = [], None, 0
                for key, _, archive, offset in LoserTree([read_run(p, low, high) for p in paths]):
                    capture = capture + 1 if key == last else 1
                    last = key
                    rows.append((unquote(key), capture, archive, int(offset)))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=["url_key", "capture", "archive", "offset"])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["url_key", "capture", "archive", "offset"])

    table = spark.createDataFrame(bounds, "low string, high string").repartition(max(1, len(bounds)))
    return table.mapInPandas(merge, "url_key string, capture long, archive string, offset long")


def read_archives(archives: DataFrame) -> DataFrame:
    """(archive, offset, page_id, payload_bytes, payload_digest, record_type, refers_to) of every record.

    Digests of responses are computed anew from the payloads; a revisit has
    the length of the response that it refers to.
    """
    def number(uri: str | None) -> int | None:
        digits = (uri or "").rpartition(":")[2].rstrip(">")
        return int(digits) if digits else None

    def read(batches):
        for batch in batches:
            for path in batch["archive"]:
                rows = []
                for offset, head, payload in read_records(path):
                    full = head["WARC-Type"] == "response"
                    digest = hashlib.sha1(payload).hexdigest() if full else base64.b32decode(head["WARC-Payload-Digest"][5:]).hex()
                    rows.append((path, offset, number(head["WARC-Record-ID"]), len(payload) if full else None, digest, head["WARC-Type"], number(head.get("WARC-Refers-To"))))
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    schema = "archive string, offset long, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    columns = [c.split()[0] for c in schema.split(", ")]
    parts = max(1, archives.count())
    records = tables.map_frames(archives.select("archive").repartition(parts), read, schema)
    stored = records.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("d")).agg(F.max("payload_bytes").alias("stored"))
    return (records.join(stored, (F.col("payload_digest") == F.col("d")) & (F.col("record_type") == "revisit"), "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "stored")).drop("d", "stored"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and give each record its place in its URL's history."""
    stages = tables.Stages(spark, "web-archive")
    archives = write_archives(tables.pages(spark, data_dir), stages)
    return read_archives(archives).join(merged_index(archives, stages), ["archive", "offset"]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "capture")
