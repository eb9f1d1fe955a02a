"""WARC archives with an index that is written first and drives all reading.

Each task writes its records into archives of its own, one gzip member per
record, and returns an index row for each: archive, offset, length, URL and
payload digest.  Reading starts from any selection of index rows.  They are
sorted by place, ranges that lie close together are fetched in one read, and
only the selected records are unpacked.

Equal payloads are stored once: all but one of their records are ``revisit``
records that refer to it.  A task that is run again writes a new file, and the
index names only the files of tasks that succeeded.

Archives go to any file system that Arrow can open (``file``, ``hdfs``, ``s3``,
``gs``); executors must share it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import session
from threadlens.llm.scratch import stored

MIN_SHARED_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
READ_BYTES, READ_GAP = 8 << 20, 64 << 10
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
INDEX = "page_id long, url string, payload_digest string, record_type string, archive string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _file_system(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, keeper: int | None, date: str) -> bytes:
    """One record; with ``keeper`` a revisit of that page's record, without payload."""
    block = _HTTP % len(payload) + (payload if keeper is None else b"")
    head = {
        "WARC-Type": "response" if keeper is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": keeper is not None and f"<urn:page:{keeper}>",
        "WARC-Profile": keeper is not None and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of RECORD.  A revisit's payload is null; its size is the one the HTTP header gives."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len("<urn:page:") : -1]) if fields.get(name, "None>")[-5:] != "None>" else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, date: str | None = None, min_shared: int = MIN_SHARED_BYTES) -> DataFrame:
    """Write one record for each row of ``pages`` (``page_id, url, html``) and return the stored index.

    Among equal payloads of at least ``min_shared`` bytes the largest
    ``page_id`` keeps the payload.  Rows that repeat this ``page_id`` keep
    theirs too.  A null ``html`` is an empty payload; a null ``url`` is left out.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = rows.where(F.octet_length("payload") >= min_shared).groupBy("digest")
    shared = shared.agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Read from storage, the keepers leave Spark free to split a payload that very many pages share.
    rows = rows.join(stored(shared, "shared_payloads"), "digest", "left")
    rows = rows.withColumn("keeper", F.when(F.col("page_id").eqNullSafe(F.col("keeper")), None).otherwise(F.col("keeper")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                record = warc_record(row["page_id"], row["url"], row["payload"], row["digest"], row["keeper"], date)
                packed = gzip.compress(record, 1, mtime=0)
                out.write(packed)
                kind = "response" if row["keeper"] is None else "revisit"
                index.append((row["page_id"], row["url"], row["digest"], kind, f"{folder}/{name}", offset, len(packed)))
                offset += len(packed)
            yield _batch(index, INDEX)
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, INDEX), "warc_index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def byte_ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Unite sorted ``(archive, offset, length)`` into reads: archive, start, end and the records inside."""
    inside: list[tuple[int, int]] = []
    name, start, end = "", 0, 0
    for archive, offset, length in places:
        if inside and (archive != name or offset - end > READ_GAP or offset + length - start > READ_BYTES):
            yield name, start, end, inside
            inside = []
        if not inside:
            name, start = archive, offset
        inside.append((offset, length))
        end = offset + length
    if inside:
        yield name, start, end, inside


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records that rows of the index point at, with the columns of RECORD."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = list(zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length")), strict=True))
            for archive, start, end, records in byte_ranges(places):
                system, path = _file_system(archive)
                with system.open_input_file(path) as file:
                    data = file.read_at(end - start, start)
                found = [parse_record(gzip.decompress(data[a - start : a - start + n])) for a, n in records]
                yield _batch([tuple(r.values()) for r in found], RECORD)

    # The index is tiny beside what it points at, so the number of tasks must not follow its size.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = index.select("archive", "offset", "length")
    return places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page, read all archives back and describe each record."""
    index = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder or session.new_run_dir(spark, "warc"))
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
