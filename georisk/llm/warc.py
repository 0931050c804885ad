"""WARC archives that are written with an index and read by byte ranges.

Writing: each task streams its pages into archive files of its own, one gzip
member per record, and returns one index row per record: file, offset, length,
URL and payload digest. A file belongs to an archive only through the index, so
a task that ran twice or was lost leaves at most a file that nobody reads.

Reading: the selected index rows are sorted by file and offset, neighbouring
ranges are joined into one read, and the records are cut out of it. Nothing else
of the files is read. Every record is checked against its digest.

Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` only the one with
the smallest identifier is stored in full (a response); the others are revisit
records that refer to it. Which payloads repeat is counted before anything is written.

Defined cases: a null payload is an empty one; a null URL is left out of the
record. Control characters and spaces in a URL are percent-encoded in the record
and unchanged in the index. Of rows repeated with the same identifier and payload
each is stored, and the first is the response. An empty table gives an archive
without records. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.llm.common import read_table, saved, small_side
from georisk.session import new_run_dir, ship_package

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 1_000_000_000  # an archive file is closed beyond this size, as is usual
READ_BLOCK = 16_000_000  # records that start in the same block of a file are read by one task
MAX_GAP = 65_536  # unselected bytes between two records that are read rather than skipped
MAX_READ = 8_000_000  # one read ends after the record that reaches this size

INDEX_SCHEMA = "file string, offset long, length long, record_id long, url string, payload_digest string, record_type string"
RECORD_SCHEMA = "record_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
RECORD_URN = "urn:x-page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a shared folder and the path in it."""
    path = re.sub("^s3[an]://", "s3://", path)
    return pafs.FileSystem.from_uri(re.sub("^file:/*", "file:///", path))


def _header(first: str, fields: dict) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def _percent_encoded(url: str | None) -> str | None:
    return None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)


def warc_record(record_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record; with ``refers_to`` a revisit, which has the payload's HTTP header but not the payload."""
    revisit = refers_to is not None
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    head = _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{RECORD_URN}{'' if record_id is None else record_id}>",
        "WARC-Date": date, "WARC-Target-URI": _percent_encoded(url), "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<{RECORD_URN}{refers_to}>" if revisit else None, "WARC-Profile": IDENTICAL if revisit else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)})
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple:
    """The columns of RECORD_SCHEMA from one compressed record; a damaged record is an error."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not hold the payload of its digest")

    def number(name: str) -> int | None:
        text = fields.get(name, "<>").strip("<>").removeprefix(RECORD_URN)
        return int(text) if text else None

    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), size,
            digest, None if revisit else payload)


def _write_files(frames: Iterator[pd.DataFrame], folder: str, date: str) -> Iterator[pd.DataFrame]:
    system, root = _open(folder)
    if isinstance(system, pafs.LocalFileSystem):
        system.create_dir(root)
    out, name, size = None, "", 0
    for frame in frames:
        rows = []
        for page in frame.itertuples(index=False):
            if out is None or size > MAX_FILE_BYTES:
                if out is not None:
                    out.close()
                name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            refers_to = None if pd.isna(page.refers_to) else int(page.refers_to)
            page_id = None if pd.isna(page.record_id) else int(page.record_id)
            data = warc_record(page_id, page.url, page.payload, page.payload_digest, refers_to, date)
            out.write(data)
            rows.append((name, size, len(data), page_id, page.url, page.payload_digest, "response" if refers_to is None else "revisit"))
            size += len(data)
        yield pd.DataFrame(rows, columns=[f.split()[0] for f in INDEX_SCHEMA.split(", ")]).astype({"record_id": "Int64"})
    if out is not None:
        out.close()


def _with_originals(pages: DataFrame) -> DataFrame:
    """Adds refers_to: the response that holds a repeated payload, null for a page that is stored in full."""
    sizes = pages.select("record_id", "payload_digest", F.length("payload").alias("size"))
    groups = saved(sizes.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("payload_digest").agg(
        F.min("record_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    # A payload with over a thousandth of all copies has fewer than a thousand like it, so these are
    # always broadcast; no key of the join that is left is frequent. Most archives have no such rest.
    total = groups.agg(F.sum("copies")).first()[0] or 0
    common = groups.where(F.col("copies") * 1000 > total).select(F.col("payload_digest").alias("_c"), F.col("first_id").alias("_common"))
    rest = groups.where(F.col("copies") * 1000 <= total).select(F.col("payload_digest").alias("_r"), F.col("first_id").alias("_rest"))
    found = pages.join(F.broadcast(common), F.col("payload_digest") == F.col("_c"), "left")
    if rest.limit(1).count():
        # Pages that are found already get keys of their own, so that they do not meet.
        key = F.when(F.col("_c").isNull(), F.col("payload_digest")).otherwise(F.concat(F.lit("-"), F.col("record_id").cast("string")))
        found = found.join(small_side(rest), key == F.col("_r"), "left")
    else:
        found = found.withColumn("_rest", F.lit(None).cast("long"))
    first = F.coalesce("_common", "_rest")
    return found.withColumn("refers_to", F.when(F.col("record_id") != first, first)).drop("_c", "_common", "_r", "_rest")


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Stores pages (record_id, url, payload as binary) as WARC files in a new folder; returns the written index."""
    spark = pages.sparkSession
    ship_package(spark)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("record_id").cast("long").alias("record_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("payload", F.lit(b"")).alias("payload")) \
        .withColumn("payload_digest", F.sha2("payload", 256))
    columns = ["record_id", "url", "payload", "payload_digest", "refers_to"]
    _with_originals(rows).select(*columns).mapInPandas(lambda frames: _write_files(frames, f"{folder}/files", date), INDEX_SCHEMA) \
        .write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _read_ranges(frames: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    system, root = _open(folder)
    name, source, wanted = None, None, []

    def read() -> pd.DataFrame:
        start, end = wanted[0][0], wanted[-1][0] + wanted[-1][1]
        source.seek(start)
        data = source.read(end - start)
        rows = [parse_record(data[offset - start:offset - start + length]) for offset, length in wanted]
        return pd.DataFrame(rows, columns=[f.split()[0] for f in RECORD_SCHEMA.split(", ")]) \
            .astype({"record_id": "Int64", "refers_to": "Int64"})

    for frame in frames:
        for file, offset, length in zip(frame["file"], frame["offset"], frame["length"]):
            if wanted and (file != name or offset - sum(wanted[-1]) > MAX_GAP or offset + length - wanted[0][0] > MAX_READ):
                yield read()
                wanted = []
            if file != name:
                name, source = file, system.open_input_file(f"{root}/{file}")
            wanted.append((int(offset), int(length)))
    if wanted:
        yield read()


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that the given index rows name, with their payloads (null for revisits)."""
    spark = selected.sparkSession
    ship_package(spark)
    block = F.floor(F.col("offset") / READ_BLOCK)
    # Index rows are tiny next to their records, so the number of tasks follows from the records' size.
    size = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // READ_BLOCK))
    return selected.select("file", "offset", "length").repartition(tasks, "file", block).sortWithinPartitions("file", "offset") \
        .mapInPandas(lambda frames: _read_ranges(frames, f"{folder}/files"), RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all crawled pages, then reads every record back: its type, size, digest and original."""
    pages = read_table(spark, data_dir, "pages")
    folder = new_run_dir(spark, "warc")
    index = write_archive(pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload")), folder)
    return read_records(index, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
