"""Write pages to WARC archives in parallel and read them back.

Pages are range-sorted by id; every task writes its range into gzip-compressed archives and starts a new file
when the current one has reached ``roll_bytes``.  Files are written under temporary names and renamed when
complete, and the manifest of finished files is stored last: readers open only what it lists.  Names and
contents depend on the data alone, so a repeated or speculative task replaces a file by an equal one.

Pages with equal payloads are stored once: the one with the largest id is a ``response`` record, the others
are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import sent, stored
from marketlake.session import new_work_dir
from marketlake.sources.tables import read_table

ROLL_BYTES = 64 << 20
DATE = "1970-01-01T00:00:00Z"  # for pages whose capture time is unknown

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(data: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, but not the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", "".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        headers.append(("WARC-Refers-To", f"<urn:page:{refers_to}>"))
        headers.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers if v) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _writer(folder: str, roll_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        part, out, temporary, files = TaskContext.get().partitionId(), None, "", []
        noted, known = None, {}  # the latest page known to repeat others, and those by the hash of the payload

        def close():
            out.close()
            store.move(temporary, f"{base}/{files[-1]['file']}")

        for batch in batches:
            for page_id, repeated, refers_to, url, html in zip(*[c.to_pylist() for c in batch.columns]):
                if page_id != noted:
                    noted, known = page_id, {}
                if repeated:
                    known[repeated] = refers_to
                    continue
                payload = (html or "").encode()
                first = known.get(hashlib.sha1(payload).hexdigest()) if known else None
                data = gzip.compress(record(page_id, url, payload, first), 4, mtime=0)
                if out is None or files[-1]["bytes"] >= roll_bytes:
                    if out is not None:
                        close()
                    files.append({"file": f"part-{part:05d}-{len(files):05d}.warc.gz", "records": 0, "bytes": 0})
                    temporary = f"{base}/_temporary-{uuid.uuid4().hex}"
                    out = store.open_output_stream(temporary)
                out.write(data)
                files[-1]["records"] += 1
                files[-1]["bytes"] += len(data)
        if out is not None:
            close()
        yield pa.RecordBatch.from_pylist(
            files, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
        )

    return write


def write_archives(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, least_revisit: int = 0) -> DataFrame:
    """Write (page_id, url, html) as archives into the new ``folder`` and return their manifest.

    Payloads under ``least_revisit`` bytes are always written in full.  A null html is an empty payload, and
    repeated rows of one page give repeated records.  Pages without page_id are written in full.  The folder must be one that all executors reach.
    """
    light = pages.select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("_sum"), F.octet_length("html").alias("_size"))
    light = light.where(F.coalesce("_size", F.lit(0)) >= least_revisit)
    newest = light.groupBy("_sum").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    notes = stored(light.join(sent(stored(newest)), "_sum").where("page_id <> refers_to").select("page_id", "_sum", "refers_to").distinct())
    # Notes about repeated payloads travel with the pages and sort just before them, so html is moved once.
    rows = notes.select(
        "page_id", F.col("_sum").alias("repeated"), "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html")
    ).union(pages.select("page_id", F.lit(None).cast("string"), F.lit(None).cast("long"), "url", "html"))
    ordered = rows.repartitionByRange("page_id").sortWithinPartitions("page_id", F.col("repeated").desc_nulls_last(), "url", F.length("html"))
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    manifest = ordered.mapInArrow(_writer(folder, roll_bytes), "file string, records long, bytes long")
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _records(data) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in an open archive."""
    while version := data.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:20]!r}")
        headers = {}
        while (line := data.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            headers[name] = value
        block = data.read(int(headers["Content-Length"]))
        data.read(4)
        yield headers, block


def _reader(folder: str):
    number = lambda urn: int(urn[len("<urn:page:") : -1]) if urn != "<urn:page:>" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        schema = pa.schema(
            [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        )
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with gzip.open(store.open_input_stream(f"{base}/{name}", compression=None)) as data:
                    for headers, block in _records(data):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        stated = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        revisit = headers["WARC-Type"] == "revisit"
                        if not revisit and (len(payload), digest(payload)) != (size, stated):
                            raise ValueError(f"{name}: damaged payload of {headers['WARC-Record-ID']}")
                        rows.append(
                            (number(headers["WARC-Record-ID"]), size, stated, headers["WARC-Type"], number(headers["WARC-Refers-To"]) if revisit else None)
                        )
                columns = list(zip(*rows)) or [[]] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return read


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """What the archives of a manifest say about each record; every stored payload is checked against its digest."""
    files = manifest.select("file")
    files = files.repartition(max(1, files.count()))  # a task per archive
    return files.mapInArrow(_reader(folder), RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write ``<root>/pages.parquet`` to archives below the shared folder and read them back."""
    folder = new_work_dir(spark, "warc")
    return read_archives(write_archives(read_table(spark, root, "pages"), folder), folder)
