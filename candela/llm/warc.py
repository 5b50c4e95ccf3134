"""Web archives with an index: revisit records for equal payloads, coalesced reads.

Pages are written as WARC 1.1 files, one gzip member per record, and every
record's file, offset, length, URL and payload digest go to an index table. A
reader selects records in the index first. It sorts their byte ranges and joins
neighbouring ones into few reads.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from candela.llm.files import publish, storage
from candela.llm.work import if_small, keep, new_folder, slices

REVISIT_BYTES = 100
FILE_BYTES = 64 << 20
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "file string, offset bigint, length bigint, url string, digest string, page_id bigint"
_RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit holds the HTTP header alone."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=-._~")))
    if refers_to is not None:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", name(refers_to))]
    fields += [("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse(data: bytes) -> dict:
    """The record in one gzip member."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.search(r"(-?\d+)>$", fields.get(name, ""))) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page to WARC files in ``folder`` and return their index.

    Of pages with equal payloads of at least 100 bytes, that with the smallest
    id is a response and the others revisit it. Null html is an empty payload;
    pages without an id are responses. Pages that repeat both id and payload are
    all responses.
    """
    pages = pages.select(F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    large = pages.where(F.length("payload") >= REVISIT_BYTES)
    copies = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    linked = pages.join(if_small(keep(copies.select("digest", "first"))), "digest", "left")
    linked = linked.select("page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, records, index, size, number = TaskContext.get(), [], [], 0, 0

        def flush() -> pa.RecordBatch:
            publish(f"{folder}/{name()}", str(task.taskAttemptId()), records)
            return pa.RecordBatch.from_pylist(index, pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("page_id", pa.int64())]))

        name = lambda: f"pages-{task.partitionId():05d}-{number:05d}.warc.gz"
        for batch in slices(batches, 2):
            for row in batch.to_pylist():
                records.append(record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date))
                index.append({"file": name(), "offset": size, "length": len(records[-1]), "url": row["url"], "digest": row["digest"], "page_id": row["page_id"]})
                size += len(records[-1])
                if size >= FILE_BYTES:
                    yield flush()
                    records, index, size, number = [], [], 0, number + 1
        if records:
            yield flush()

    linked.mapInArrow(run, _INDEX).write.parquet(f"{folder}/_index")
    return pages.sparkSession.read.schema(_INDEX).parquet(f"{folder}/_index")


def coalesced(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Join sorted (offset, length) ranges that lie close together into reads of bounded size."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset > sum(group[-1]) + GAP_BYTES or offset + length - group[0][0] > READ_BYTES):
            yield group[0][0], sum(group[-1]) - group[0][0], group
            group = []
        group.append((offset, length))
    if group:
        yield group[0][0], sum(group[-1]) - group[0][0], group


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that rows of the index name; revisits have no payload of their own."""
    schema = pa.schema([(c, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for c, t in (f.split() for f in _RECORDS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_file: dict[str, list[tuple[int, int]]] = {}
            for file, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                by_file.setdefault(file, []).append((offset, length))
            for file, ranges in by_file.items():
                files, path = storage(f"{folder}/{file}")
                with files.open_input_file(path) as source:
                    for start, size, group in coalesced(ranges):
                        data = source.read_at(size, start)
                        yield pa.RecordBatch.from_pylist([parse(data[o - start : o - start + n]) for o, n in group], schema)

    places = selected.select("file", "offset", "length").repartitionByRange(selected.sparkSession.sparkContext.defaultParallelism * 4, "file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInArrow(run, _RECORDS)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and describe each record as read back from the archives."""
    folder = new_folder(spark, "archives")
    index = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    records = read_records(index, folder)
    size, digest = F.coalesce(F.length("payload"), "payload_bytes"), F.coalesce(F.sha2("payload", 256), "payload_digest")
    return records.select("page_id", size.cast("bigint").alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to")
