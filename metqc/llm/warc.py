"""WARC archives compressed record by record with a Zstandard dictionary.

Every archive starts with a skippable frame that holds its dictionary, trained on a sample of
the records in it. Each record follows as a frame of its own, so any record can be read alone.
Of pages with the same payload one is stored; the others become ``revisit`` records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metqc.llm.storage import materialise
from metqc.session import work_path
from metqc.sinks.task_files import filesystem_of

# Magic number of the skippable frame that WARC readers take a dictionary from.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
LEVEL = 3

_MANIFEST = "path string, records long, bytes long"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    kind = "response" if refers_to is None else "revisit"
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", "".join((url or "").splitlines())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields.insert(4, ("WARC-Refers-To", f"<urn:page:{refers_to}>"))
        fields.insert(4, ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the records' own start where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8, steps=1)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES].ljust(8, b"\n"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write one WARC record per row of ``page_id, url, html``; returns ``path, records, bytes`` of each archive.

    The payload is the html in UTF-8, a null one is empty. Of the pages with equal payloads the
    one with the largest ``page_id`` becomes a ``response``, smaller ones become ``revisit``
    records that refer to it. Rows that repeat the largest id, and rows with a null id, are
    responses of their own. Tasks write to new file names, and only the files of tasks that
    succeeded are listed. Other columns are ignored.
    """
    path = path or work_path(pages.sparkSession, "warc")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    kept = pages.groupBy("digest").agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(kept, "digest", "left").withColumn("refers_to", F.expr("if(page_id < kept_id, kept_id, null)"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = filesystem_of(path)
        filesystem.create_dir(folder, recursive=True)
        out, name, n, size, done = None, "", 0, 0, []
        compressor = None
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))
            records = [_record(*row) for row in zip(*columns)]
            if not records:
                continue
            if out is None:
                sample, room = [], SAMPLE_BYTES
                for record in records[:: max(1, len(records) // 200)]:
                    sample.append(record[: min(room, 16 << 10)])
                    room -= len(sample[-1])
                    if room <= 0:
                        break
                dictionary = _dictionary(sample)
                compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
                name = f"{path}/pages-{uuid.uuid4().hex}.warc.zst"
                out = filesystem.open_output_stream(filesystem_of(name)[1])
                body = dictionary.as_bytes()
                size = out.write(struct.pack("<II", DICTIONARY_FRAME, len(body)) + body) or 0
            for record in records:
                frame = compressor.compress(record)
                out.write(frame)
                size += len(frame)
            n += len(records)
            if size >= ARCHIVE_BYTES:
                out.close()
                done.append((name, n, size))
                out, n = None, 0
        if out is not None:
            out.close()
            done.append((name, n, size))
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))], ["path", "records", "bytes"])

    archives = pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, _MANIFEST)
    return materialise(archives, "warc-manifest")


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length:"))
    page, other = (fields.get(k, "")[len("<urn:page:") : -1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    kind = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of page {page} does not match its digest")
    return int(page) if page else None, fields["WARC-Target-URI"], size, digest, kind, int(other) if other else None, payload if kind == "response" else None


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """Read the records of the archives listed in ``path``; each archive is streamed frame by frame.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``.
    Size and digest are those of the full payload also for revisits, whose ``payload`` is null.
    Payloads of responses are checked against their digests. ``payload=False`` leaves them out.
    """
    schema = _RECORD if payload else _RECORD.removesuffix(", payload binary")
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in schema.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], types[k]) for k in range(len(names))], names)

    def frames(uri: str) -> Iterator[bytes]:
        filesystem, path = filesystem_of(uri)
        with filesystem.open_input_stream(path) as file:
            _, size = struct.unpack("<II", file.read(8))
            decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
            rest = b""
            while True:
                frame, parts = decompressor.decompressobj(), []
                while not frame.eof:
                    rest = rest or file.read(1 << 20)
                    if not rest:
                        return
                    parts.append(frame.decompress(rest))
                    rest = frame.unused_data
                yield b"".join(parts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                rows, held = [], 0
                for record in frames(uri):
                    rows.append(_parse(record))
                    held += len(record) if payload else 200
                    if held > 8 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                yield batch_of(rows)

    spark = archives.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, schema)
