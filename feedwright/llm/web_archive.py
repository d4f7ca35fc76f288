"""Web archives: WARC writing, reading and a globally ordered capture index.

Captures are written as WARC 1.1 records into gzip files on shared storage.  A
payload that an earlier page already has is stored once; later captures are
``revisit`` records that name it.  Reading gives each archive's captures as one
run, sorted by URL key and time.  The runs are dealt out by ranges of that key,
and in each range a loser tree merges them, so the whole index is in order and
a site's history is read off in one piece.

Defined results: a null payload is empty and a null URL gives no target line;
line breaks and spaces in a URL are percent-encoded; captures with the smallest
id of their payload are responses, however often the row is repeated; an empty
table gives no archive and an empty index; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import read_table
from feedwright.workspace import run_dir

VERSION = "WARC/1.1"
RECORDS_PER_ARCHIVE = 5_000
_INDEX = (
    "url_key string, captured_at string, id string, run string, url string, record_type string, "
    "refers_to string, payload_digest string, payload_bytes bigint"
)
_NAMES = [part.split()[0] for part in _INDEX.split(", ")]


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: every 20 bits are four digits."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: Column, id_col: str = "page_id", url: str = "url",
                   payload: str = "html", least_shared: int = 0) -> None:
    """Write one record per row of ``pages`` below ``path``.  Payloads shorter
    than ``least_shared`` bytes are always stored in full."""
    body = F.coalesce(F.col(payload), F.lit(""))
    captures = pages.select(
        F.col(id_col).alias("id"), F.col(url).alias("url"), body.alias("body"), F.octet_length(body).alias("size"),
        base32_sha1(body.cast("binary")).alias("digest"), captured_at.alias("at"),
    )
    known = captures.where(F.col("size") >= least_shared).select("id", "digest")
    first = known.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    again = known.join(first.drop("last"), "digest").where("id > first").distinct()
    # Payloads are shuffled once, by page; their digests decide beforehand.
    records = captures.join(again, ["id", "digest"], "left")
    revisit = F.col("first").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"),
    )
    stored = F.when(revisit, 0).otherwise(F.col("size"))
    target = F.regexp_replace(F.regexp_replace(F.col("url"), " ", "%20"), r"[\x00-\x1F]", "%0A")
    record = F.concat(
        F.lit(f"{VERSION}\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("id")), line("WARC-Date", F.col("at")),
        F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            line("WARC-Refers-To", name("first")),
        )).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", (F.length(http) + stored).cast("string")), F.lit("\r\n"), http,
        F.when(revisit, "").otherwise(F.col("body")), F.lit("\r\n\r"),  # the writer adds the last line feed
    )
    records.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_ARCHIVE
    ).text(path)


def url_key(url: str | None) -> str:
    """Host parts from the top domain down, then the path: ``org,example)/a``."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def _head(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().strip()):
        name, _, value = line.partition(b":")
        fields[name.decode("utf-8", "replace").lower()] = value.strip().decode("utf-8", "replace")
    return fields


def parse_archive(run: str, content: bytes) -> Iterator[tuple]:
    """Index entries of one archive; digests are taken from the stored payloads
    and, for revisits, from the header."""
    plain = lambda urn: urn.removeprefix("<urn:page:").removesuffix(">") if urn else None
    stream = io.BytesIO(zlib.decompress(content, 47))
    while (line := stream.readline()):
        if line.strip() != VERSION.encode():
            continue
        head = _head(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        block.readline()
        size = int(_head(block)["content-length"])
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if head["warc-type"] == "response":
            payload = block.read()
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        url = head.get("warc-target-uri")
        yield (url_key(url), head["warc-date"], plain(head["warc-record-id"]), run, url, head["warc-type"],
               plain(head.get("warc-refers-to")), digest, size)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_NAMES)
    kinds = [pa.string()] * (len(_NAMES) - 1) + [pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=_NAMES)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Captures of all archives below ``path``; those of one archive are a run."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, content in zip(*batch.columns):
                yield _batch(sorted(parse_archive(run.as_py(), content.as_py()), key=lambda e: (e[0], e[1], e[2])))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(runs, _INDEX)


class LoserTree:
    """Merges sorted runs.  Each inner node keeps the loser of its match, so the
    next smallest entry takes one match per level."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * len(runs)
        for i in range(len(runs)):
            self._play(i)

    def _before(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None
        return self.heads[a][:3] <= self.heads[b][:3]

    def _play(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node > 0:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits for its opponent
                self.losers[node] = winner
                return
            if not self._before(winner, other):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[winner := self.losers[0]] is not None:
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def merge_runs(captures: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and id."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*[c.to_pylist() for c in batch.columns]):
                runs.setdefault(entry[3], []).append(entry)
        out = []
        for entry in LoserTree([iter(r) for r in runs.values()]):
            out.append(entry)
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    order = ["url_key", "captured_at", "id"]
    ranges = captures.select(*_NAMES).repartitionByRange(*order).sortWithinPartitions("run", *order)
    return ranges.mapInArrow(merged, _INDEX)


def archived_pages(spark: SparkSession, root: str, captured_at: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive every page, read the archives back and return the capture index
    in order.  The pages carry no time, so all get that of the crawl."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    path = f"{run_dir(spark, 'archived_pages')}/warc"
    write_archives(pages, path, F.lit(captured_at))
    kind = pages.schema["page_id"].dataType
    return merge_runs(read_archives(spark, path)).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url_key", "captured_at",
    )
