"""Writing web pages as WARC archives, and reading them back.

Archives are the same, byte for byte, whenever the same pages are written: records are sorted
by page id into shards whose borders follow from the data alone, and headers and digests are
made anew from the payload. A task writes each file under a temporary name and renames it when
it is complete; only the manifest, written last, makes files part of the archive. A repeated
task therefore replaces a file by an equal one, and leftovers of a lost one are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.staging import staged

SHARD_BYTES = 64 << 20
FILE_BYTES = 1 << 30
#: Ranges of ids are divided into so many equal parts to place the borders of shards.
RANGES = 1 << 14
RECORD_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "file string, shard long, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
_BATCH_BYTES = 16 << 20


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the page whose payload is the same."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{RECORD_ID}{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else " ".join(url.split())),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("WARC-Refers-To", None if refers_to is None else f"<{RECORD_ID}{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else REVISIT_PROFILE),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


class _Shard:
    """The files of one shard, begun anew when one is full."""

    def __init__(self, folder: str, shard: int, most: int):
        self.fs, self.folder = _place(folder)
        self.shard, self.most, self.number, self.out, self.done = shard, most, 0, None, []

    def write(self, data: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.shard:08d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.records, self.bytes, self.sum = self.fs.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
        packed = gzip.compress(data, 6, mtime=0)
        self.out.write(packed)
        self.sum.update(packed)
        self.records, self.bytes = self.records + 1, self.bytes + len(packed)
        if self.bytes >= self.most:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.fs.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.shard, self.records, self.bytes, self.sum.hexdigest()))
            self.number, self.out = self.number + 1, None


def _heavy_range(sizes: dict[int, int], most: int):
    """Column function from an id to the start of its range if that holds over ``most`` bytes, else null."""
    starts = np.array(sorted(sizes), np.int64)
    light = np.array([sizes[start] <= most for start in starts.tolist()])

    @F.arrow_udf("long")
    def start_of(ids: pa.Array) -> pa.Array:
        at = np.searchsorted(starts, ids.to_numpy(), "right") - 1
        return pa.array(starts[at], mask=light[at])

    return start_of


def shard_borders(keys: DataFrame, shard_bytes: int) -> np.ndarray:
    """The smallest id of each shard, chosen so that shards hold about ``shard_bytes`` of ``size`` each.

    Sizes are summed over equal ranges of ids; ranges that hold more than a shard are divided
    again, so that gaps between ids don't matter. The same pages always give the same shards.
    """
    low, high = keys.agg(F.min("page_id"), F.max("page_id")).first()
    if low is None:
        return np.zeros(1, np.int64)
    width, sizes = high - low + 1, {low: shard_bytes + 1}
    while width > 1 and any(size > shard_bytes for size in sizes.values()):
        width = -(-width // RANGES)
        ranged = keys.select("page_id", "size", _heavy_range(sizes, shard_bytes)("page_id").alias("start")).where("start IS NOT NULL")
        part = F.expr(f"start + (page_id - start) div {width} * {width}")
        parts = dict(map(tuple, ranged.groupBy(part.alias("part")).agg(F.sum("size")).collect()))
        sizes = {start: size for start, size in sizes.items() if size <= shard_bytes} | parts
    ordered = sorted(sizes.items())
    shards = [(total - size) // shard_bytes for (_, size), total in zip(ordered, accumulate(size for _, size in ordered))]
    first = [start for i, (start, _) in enumerate(ordered) if i == 0 or shards[i] != shards[i - 1]]
    return np.array(first, np.int64)


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    revisit_bytes: int = 0,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) into a new folder and return the manifest.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the smallest
    id is stored and the others refer to it. A shard holds about ``shard_bytes`` of payload, and
    a file ends once it has ``file_bytes`` compressed. Null html is an empty payload, a null url
    is left out of the header, and rows without an id are left out, as records are named by it.
    Rows repeating an id are all written.
    """
    spark = pages.sparkSession
    place, path = _place(folder)
    place.create_dir(path, recursive=True)
    pages = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))

    keys = staged(pages.select("page_id", F.sha2("payload", 256).alias("key"), F.octet_length("payload").alias("size")), "payloads")
    borders = shard_borders(keys, shard_bytes)
    shared = spark.sparkContext.broadcast(borders)

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shared.value, ids.to_numpy(), "right") - 1, pa.int32())

    firsts = keys.where(F.col("size") >= revisit_bytes).groupBy("key").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    again = keys.join(firsts.where("n > 1"), "key").where("page_id != refers_to")
    again = again.select("page_id", F.encode("key", "UTF-8").alias("payload"), "refers_to").distinct()
    # A page's references, with the payload's key, sort right before the page, so that one shuffle brings both to the writer.
    rows = pages.select("page_id", "url", "payload", F.lit(None).cast("long").alias("refers_to")).unionByName(
        again, allowMissingColumns=True
    )
    rows = rows.select(shard_of("page_id").alias("shard"), "page_id", "url", "payload", "refers_to")
    rows = rows.repartitionById(len(borders), "shard").sortWithinPartitions(
        "shard", "page_id", F.col("refers_to").isNull(), "url", "payload"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, referring, references, done = None, None, {}, []
        for batch in batches:
            for shard, page_id, url, payload, refers_to in zip(*(batch.column(i) for i in range(5))):
                shard, page_id = shard.as_py(), page_id.as_py()
                if refers_to.is_valid:
                    if referring != page_id:
                        referring, references = page_id, {}
                    references[payload.as_py()] = refers_to.as_py()
                    continue
                if current is None or current.shard != shard:
                    if current:
                        current.close()
                        done += current.done
                    current = _Shard(folder, shard, file_bytes)
                body = payload.as_py()
                first = references.get(hashlib.sha256(body).hexdigest().encode()) if referring == page_id else None
                current.write(record(page_id, url.as_py(), body, first, date))
        if current:
            current.close()
            done += current.done
        names = [c.split()[0] for c in MANIFEST.split(", ")]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], pa.schema([(n, t) for n, t in zip(names, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()))]))

    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of an uncompressed WARC stream in the order of ``RECORDS``; a wrong digest is an error."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while header := stream.readline().strip():
            name, _, value = header.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        size = next(int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:"))
        found, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
        if f"sha1:{digest(block)}" != fields["warc-block-digest"] or (kind == "response" and digest(payload) != found):
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        number, refers_to = (
            int(fields[f].strip("<>").removeprefix(RECORD_ID)) if f in fields else None for f in ("warc-record-id", "warc-refers-to")
        )
        yield number, fields.get("warc-target-uri"), kind, payload if kind == "response" else None, size, found, refers_to


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of every file in the archive's manifest; a revisit has no payload of its own."""
    schema = pa.schema(
        list(zip([c.split()[0] for c in RECORDS.split(", ")], (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64())))
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, path = _place(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with place.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for row in parse_records(io.BufferedReader(stream)):
                        rows.append(dict(zip(schema.names, row)))
                        size += len(row[3] or b"")
                        if size >= _BATCH_BYTES or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, min(files.count(), 1 << 14)), "file").mapInArrow(read, RECORDS)
