"""WARC archives compressed record by record with a shared dictionary.

Each archive file starts with a skippable frame that holds a Zstandard dictionary
trained on the first records of that file. Every record follows as a frame of its
own, so a reader can start at any of them. Pages whose payload another page
already holds become revisit records without a payload.

Files are written by the tasks, each under a new name, through pyarrow's file
systems (local or shared folders, HDFS, S3, GCS). A task that runs twice leaves a file that no
result names.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import checkpointed

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# What a file's dictionary is trained on: its first records, up to this many bytes.
TRAINING_BYTES = 4 << 20
SMALLEST_REVISIT = 100
RECORD_URI = "urn:record:"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None,
           date: str) -> bytes:
    """One WARC/1.1 record; without its payload if it refers to another record."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or RECORD_URI + record_id)
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
              f"WARC-Record-ID: <{RECORD_URI}{record_id}>", f"WARC-Date: {date}",
              f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{digest}",
              "Content-Type: application/http; msgtype=response"]
    block = http + payload
    if refers_to is not None:
        block = http
        fields += [f"WARC-Refers-To: <{RECORD_URI}{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head = "\r\n".join([*fields, f"Content-Length: {len(block)}"]).encode()
    return head + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained from the records; where they are too few or too short for
    training, the beginnings of the records themselves, which Zstandard takes as one too."""
    try:
        if len(samples) >= 16:
            return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        pass
    heads = b"".join(s[:512] for s in samples[:16])
    return zstandard.ZstdCompressionDict(heads, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class ArchiveWriter:
    """Writes records to an open binary file; the dictionary comes from the first ones."""

    def __init__(self, out, level: int = 3):
        self.out, self.level = out, level
        self.waiting, self.held, self.compressor = [], 0, None

    def add(self, data: bytes) -> None:
        if self.compressor:
            self.out.write(self.compressor.compress(data))
            return
        self.waiting.append(data)
        self.held += len(data)
        if self.held >= TRAINING_BYTES:
            self._start()

    def _start(self) -> None:
        words = _dictionary(self.waiting)
        frame = zstandard.ZstdCompressor(level=9).compress(words.as_bytes())
        self.out.write(DICTIONARY_MAGIC.to_bytes(4, "little")
                       + len(frame).to_bytes(4, "little") + frame)
        self.compressor = zstandard.ZstdCompressor(level=self.level, dict_data=words)
        for data in self.waiting:
            self.out.write(self.compressor.compress(data))
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self._start()


def read_records(source):
    """(header fields, block) of each record in an open binary file, one at a time."""
    head, words = source.read(8), None
    if head[:4] == DICTIONARY_MAGIC.to_bytes(4, "little"):
        frame = source.read(int.from_bytes(head[4:], "little"))
        words = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(frame))
    else:
        source.seek(0)
    stream = zstandard.ZstdDecompressor(dict_data=words).stream_reader(
        source, read_across_frames=True)
    held = b""
    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            more = stream.read(1 << 16)
            if not more:
                return
            held += more
        fields = dict(x.split(": ", 1) for x in held[:end].decode().split("\r\n")[1:])
        size = end + 4 + int(fields["Content-Length"]) + 4
        parts, n = [held], len(held)
        while n < size:
            parts.append(stream.read(max(1 << 16, size - n)))
            n += len(parts[-1])
            if not parts[-1]:
                raise EOFError("the archive ends within a record")
        held = b"".join(parts)
        yield fields, held[end + 4:size - 4]
        held = held[size:]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` to archives below ``folder``; returns their (path, records).

    Of equal payloads of at least 100 bytes the one with the smallest id is a
    response and the others revisit it; shorter payloads are always
    responses. A null payload is empty; a null URL is replaced by the record's
    own URI. Rows that repeat an id are judged by their own payloads. A row without an id is always a
    response, with an empty record id. An empty table writes no archive.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    digests = pages.select(F.col(id_col).alias("id"), F.sha2(payload, 256).alias("digest"),
                           F.length(payload).alias("size"))
    firsts = (digests.filter(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    revisits = (digests.filter(F.col("size") >= SMALLEST_REVISIT).join(firsts, "digest")
                .filter("id <> first").select(F.col("id").alias("again"), F.col("digest").alias("of"),
                                              F.col("first").cast("string").alias("refers"))
                .distinct())
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
            .join(revisits, (F.col("id") == F.col("again")) & (F.col("digest") == F.col("of")), "left")
            .select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload",
                    "digest", "refers"))

    def write(batches):
        files, root = open_folder(folder)
        path, out, n = f"{root}/{uuid.uuid4().hex}.warc.zst", None, 0
        for batch in batches:
            for r in range(batch.num_rows):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(path, compression=None)
                    archive = ArchiveWriter(out)
                name, url, body, digest, refers = (c[r].as_py() for c in batch.columns)
                archive.add(record(name, url, body, digest, refers, date))
                n += 1
        if out is not None:
            archive.close()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n])],
                                             ["path", "records"])

    # Kept, so that reading the list again doesn't write the archives again.
    return checkpointed(rows.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives, read as a stream.

    Columns: record_id (null if empty), record_type, url, refers_to (a record_id or null),
    payload_bytes, payload_digest (SHA-256 of the full payload, as the header states it) and
    payload (null for revisits).
    """
    names = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest",
             "payload"]

    def bare(uri: str | None) -> str | None:
        return uri and uri[1:-1].removeprefix(RECORD_URI) or None

    def read(batches):
        files, _ = open_folder(folder)
        types = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(),
                 pa.binary())
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with files.open_input_file(path) as source:
                    for fields, block in read_records(source):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        kind = fields["WARC-Type"]
                        rows.append((
                            bare(fields["WARC-Record-ID"]), kind, fields["WARC-Target-URI"],
                            bare(fields.get("WARC-Refers-To")),
                            int(head.rpartition(b"Content-Length: ")[2]),
                            fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                            payload if kind == "response" else None))
                        held += len(block)
                        if held > 8 << 20:
                            yield _batch(rows, types)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows, types)

    def _batch(rows, types):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return archives.select("path").mapInArrow(
        read, "record_id string, record_type string, url string, refers_to string, "
              "payload_bytes long, payload_digest string, payload binary")
