"""Web archives (WARC) of crawled pages, and one index over all of them.

Writing: each page becomes a record; of pages with equal content one is stored
whole and the others refer to it. Reading: each archive yields the captures it
holds as a run sorted by URL key and time. Merging: runs are dealt out by key
range, and each range merges its pieces of the runs with a loser tree, so the
partitions, one after the other, hold every URL's history in order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.session import materialize

#: Shorter payloads are stored each time; a reference would save nothing.
LEAST_SHARED_BYTES = 100
_RECORDS_PER_FILE = 5_000
_LINE = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_KEY = ["url_key", "captured_at", "page_id"]
_CAPTURE = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, archive string, record_offset long"
)


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(_LINE))
    return F.concat(*(F.coalesce(line(*field), F.lit("")) for field in fields))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a WARC record for each page (page_id, url, html) under a new folder.

    The payload is the html in UTF-8, a null as nothing. Of the records with an
    equal payload of at least 100 bytes, the one with the smallest page_id is a
    response and the others revisit it; rows that repeat this page_id are
    responses as well. Shorter payloads are all responses. Records carry the
    page's `fetched_at` timestamp if there is such a column, else the time of
    writing. Files are gzip streams that Spark writes, so the folder can be in
    any store and a lost task leaves no partial file behind.
    """
    fetched = F.col("fetched_at") if "fetched_at" in pages.columns else F.current_timestamp()
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"),
        F.date_format(F.to_utc_timestamp(fetched, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload"))
    shared = rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    rows = rows.join(materialize(shared, "shared-payloads"), "digest", "left")

    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK" + _LINE),
        _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("bytes").cast("string"))),
        F.lit(_LINE),
    )
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", F.col("date")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("first")))),
        ("WARC-Profile", F.when(revisit, _PROFILE)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", size.cast("string")),
    )
    body = F.when(revisit, "").otherwise(F.col("payload"))
    record = F.concat(F.lit("WARC/1.1" + _LINE), header, F.lit(_LINE), http, body, F.lit(_LINE))
    writer = rows.select(record.alias("value")).write.option("lineSep", _LINE).option("compression", "gzip")
    writer.option("maxRecordsPerFile", _RECORDS_PER_FILE).text(folder)


def url_key(url: str) -> str:
    """A key that sorts pages by domain, then host, then path: com,example,www)/path?query."""
    found = re.match(r"(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)", url)
    if not found:
        return url
    return ",".join(reversed(found[1].lower().split("."))) + ")" + (found[2] or "/")


def _number(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _head(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the empty line."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header and content block of each record."""
    while True:
        offset, start = stream.tell(), stream.readline()
        if not start:
            return
        if start.rstrip() != b"WARC/1.1":
            raise ValueError(f"no WARC record at byte {offset}")
        fields = _head(stream)
        block = stream.read(int(fields["Content-Length"]))
        stream.read(2 * len(_LINE))
        yield offset, fields, block


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of each archive as one sorted run."""
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            run = []
            with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as stream:
                for offset, fields, block in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    whole = fields["WARC-Type"] == "response"
                    stated = _head(io.BytesIO(http.partition(b"\r\n")[2]))["Content-Length"]
                    run.append(
                        (
                            url_key(fields.get("WARC-Target-URI", "")),
                            fields["WARC-Date"],
                            _number(fields["WARC-Record-ID"]),
                            fields["WARC-Type"],
                            _number(fields.get("WARC-Refers-To")),
                            hashlib.sha256(payload).hexdigest() if whole else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                            len(payload) if whole else int(stated),
                            path.as_py(),
                            offset,
                        )
                    )
            yield _rows(sorted(run, key=_order))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in _CAPTURE.split(", ")]
    kinds = [pa.int64() if part.endswith("long") else pa.string() for part in _CAPTURE.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all archives in a folder, each archive's as a sorted run.

    Columns: url_key, captured_at, page_id, record_type, refers_to (page_id of
    the response that a revisit repeats), payload_digest (SHA-256 of the full
    payload), payload_bytes, archive and record_offset (in the unpacked file).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(_captures, _CAPTURE)


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, the winner moves up."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs, self.at, size = runs, [0] * len(runs), len(runs)
        self.losers = [-1] * size
        for run in range(size):
            self._play(run)

    def _less(self, a: int, b: int) -> bool:
        """Whether run a goes before run b; a finished run goes last, ties go by number."""
        rest_a, rest_b = self.at[a] < len(self.runs[a]), self.at[b] < len(self.runs[b])
        if not rest_a or not rest_b:
            return rest_a
        return (_order(self.runs[a][self.at[a]]), a) < (_order(self.runs[b][self.at[b]]), b)

    def _play(self, run: int) -> None:
        """Let a run play its way up; in the first round it waits at the first empty node."""
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:
                self.losers[node] = run
                return
            if self._less(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.at[self.losers[0]] < len(self.runs[self.losers[0]]):
            run = self.losers[0]
            yield self.runs[run][self.at[run]]
            self.at[run] += 1
            self._play(run)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one key range. A row that sorts before its predecessor starts a run."""
    runs: list[list[tuple]] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not runs or _order(row) < _order(runs[-1][-1]):
                runs.append([])
            runs[-1].append(row)
    out = []
    for row in LoserTree(runs):
        out.append(row)
        if len(out) == 10_000:
            yield _rows(out)
            out = []
    yield _rows(out)


def merged_index(captures: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page_id.

    The order holds within each partition and from one partition to the next.
    Ranges are cut by the full key, so a URL with very many captures spreads
    over several partitions.
    """
    runs = materialize(captures, "capture-runs")
    return runs.repartitionByRange(*_KEY).mapInArrow(_merge, _CAPTURE)
