"""WARC archives of web pages, compressed record by record with a dictionary built from their own records.

An archive begins with a skippable Zstandard frame that holds the dictionary; every record
follows as a frame of its own, so that a reader can start at any record. Pages of equal
payload are stored once: the page of the largest id as a response, the others as revisits
that name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Magic number of the skippable frame that carries a dictionary in .warc.zst files.
DICTIONARY_FRAME = 0x184D2A5D
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a whole response, or a revisit that keeps only the response's HTTP head."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
              f"WARC-Target-URI: {quote(url or f'urn:page:{page_id}', safe=':/?#[]@!$&()*+,;=%~')}",
              f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record written by ``record_bytes``; a revisit has no payload of its own."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(re.search(r"urn:page:(-?\d+)", fields[name])[1]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload": None if revisit else payload}


def build_dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from records spread over the archive; None where they are too few or too small."""
    step = max(1, sum(map(len, records)) // (size * 60))
    samples = [x[:1 << 17] for x in records[::step]]
    if len(samples) < 8 or sum(map(len, samples)) < 16 * size:
        return None
    try:
        return zstandard.train_dictionary(size, samples, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(target: pafs.FileSystem, path: str, records: list[bytes], level: int, dictionary_size: int) -> list[tuple[int, int]]:
    """Write one archive and return the place and length of every record's frame."""
    dictionary = build_dictionary(records, dictionary_size)
    compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=True)
    places, place = [], 0
    with target.open_output_stream(path) as out:
        if dictionary is not None:
            raw = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
            place = 8 + len(raw)
        for record in records:
            frame = compressor.compress(record)
            out.write(frame)
            places.append((place, len(frame)))
            place += len(frame)
    return places


def read_archive(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    view, dictionary = memoryview(data), None
    if len(view) >= 8 and struct.unpack("<I", view[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", view[4:8])[0]
        dictionary, view = zstandard.ZstdCompressionDict(bytes(view[8:8 + size])), view[8 + size:]
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while len(view):
        frame = reader.decompressobj()
        yield frame.decompress(view)
        view = view[len(view) - len(frame.unused_data):]


def with_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, refers_to): each payload's largest page id is the response of the others.

    The largest ids are aggregated per digest before the join, so a payload that many pages
    share never gathers in one task.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    latest = rows.groupBy("digest").agg(F.max("page_id").alias("latest"))
    return rows.join(latest, "digest").select(
        "page_id", "url", "payload", F.when(F.col("latest") != F.col("page_id"), F.col("latest")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "2026-03-31T00:00:00Z", archive_bytes: int = 32 << 20,
                   level: int = 6, dictionary_size: int = 65536) -> DataFrame:
    """Write pages as .warc.zst archives below ``folder``: (archive, page_id, place, length) per record.

    ``folder`` is any URI that Arrow's file systems open. A task holds one archive of about
    ``archive_bytes`` at a time. A repeated attempt writes files of its own; the returned index,
    itself written to the folder, names those of the attempts that counted. A missing page is
    an empty payload, rows without an id are left out, and no pages make no archive.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = pafs.FileSystem.from_uri(folder)
        target.create_dir(f"{base}/archives", recursive=True)
        task, held, ids, count = TaskContext.get(), [], [], 0

        def flush() -> pa.RecordBatch:
            name = f"archives/pages-{task.partitionId():06d}-{task.taskAttemptId()}-{count:05d}.warc.zst"
            places = write_archive(target, f"{base}/{name}", held, level, dictionary_size)
            return pa.RecordBatch.from_arrays(
                [pa.array([name] * len(ids)), pa.array(ids, pa.int64()), pa.array([x for x, _ in places], pa.int64()),
                 pa.array([x for _, x in places], pa.int64())], ["archive", "page_id", "place", "length"])

        size = 0
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                held.append(record_bytes(page_id.as_py(), url.as_py(), date, payload.as_py(), refers_to.as_py()))
                ids.append(page_id.as_py())
                size += len(held[-1])
                if size >= archive_bytes:
                    yield flush()
                    held, ids, size, count = [], [], 0, count + 1
        if held:
            yield flush()

    index = with_revisits(pages).mapInArrow(write, "archive string, page_id long, place long, length long")
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read back every record of the archives that an index names, with its payload if it has one."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, base = pafs.FileSystem.from_uri(folder)
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

        for batch in batches:
            for archive in batch["archive"].to_pylist():
                with source.open_input_stream(f"{base}/{archive}") as stream:
                    data = stream.read()
                rows = []
                for record in read_archive(data):
                    rows.append(parse_record(record))
                    if len(rows) == 256:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    names = index.select("archive").distinct()
    # Names are so short that adaptive execution would put all of them into one task, and so all archives.
    tasks = min(names.count(), 8 * index.sparkSession.sparkContext.defaultParallelism)
    return names.repartition(max(1, tasks)).mapInArrow(read, RECORD_SCHEMA)
