"""WARC archives compressed record by record with a dictionary of their own.

Each file starts with a skippable frame that holds a Zstandard dictionary built from the
file's first records; every record is a frame of its own, so readers can start at any of
them.  Files are written by the tasks that hold the pages, into one shared folder.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.llm.arrow import small_batches
from polarity.llm.storage import written
from polarity.session import work_dir

#: Magic number of the frame that holds the dictionary, little-endian.
DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
DICTIONARY_BYTES = 64 * 1024
#: A file's dictionary is built from its first records, up to so many bytes.
SAMPLE_BYTES = 4 * 1024 * 1024
FILE_BYTES = 256 * 1024 * 1024
#: Shorter payloads are always stored, since a revisit record would save nothing.
REVISIT_BYTES = 100
READ_BYTES = 1024 * 1024
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long")


def _record(page: dict, date: str) -> bytes:
    """One response record, or a revisit record without the payload."""
    payload = (page["html"] or "").encode("utf-8", "replace")
    revisit = page["refers_to"] is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    target = quote(page["url"] or "", safe=":/?#[]@!$&'()*+,;=%~") or f"urn:page:{page['page_id']}"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = http if revisit else http + payload
    head += [f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(head).encode() + body + b"\r\n\r\n"


class _Archive:
    """One file being written; the first records wait until the dictionary is built."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0])
        self.file = system.open_output_stream(path)
        self.waiting: list[bytes] = []
        self.size = 0
        self.compressor: zstandard.ZstdCompressor | None = None

    def add(self, record: bytes) -> None:
        self.size += len(record)
        if self.compressor:
            self.file.write(self.compressor.compress(record))
        else:
            self.waiting.append(record)
            if self.size >= SAMPLE_BYTES:
                self._start()

    def _start(self) -> None:
        try:
            words = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting)
            raw = words.as_bytes()
            self.file.write(DICTIONARY_FRAME + len(raw).to_bytes(4, "little") + raw)
            self.compressor = zstandard.ZstdCompressor(dict_data=words)
        except zstandard.ZstdError:  # too few or too short records for a dictionary
            self.compressor = zstandard.ZstdCompressor()
        for record in self.waiting:
            self.file.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> str:
        if not self.compressor:
            self._start()
        self.file.close()
        return self.path


def payload_digest(html: str) -> Column:
    """SHA-256 of a payload that is long enough to be shared, else null."""
    payload = F.col(html).cast("binary")
    return F.when(F.length(payload) >= REVISIT_BYTES, F.unhex(F.sha2(payload, 256)))


def find_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of payloads that an earlier page already has."""
    digests = written(pages.select("page_id", payload_digest("html").alias("digest"))
                      .where("page_id IS NOT NULL AND digest IS NOT NULL"), "digests")
    first = (digests.groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
             .where("refers_to < last").drop("last"))
    return digests.join(first, "digest").where("page_id != refers_to").distinct()


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive every page and return the ``path`` of each file.

    Reads ``page_id``, ``url`` and ``html`` (null counts as empty).  Pages with equal
    payloads of REVISIT_BYTES or more share the payload of the smallest page_id; the others
    become revisit records.  Files lie in ``folder``, by default a new one under the
    session's checkpoint folder.  A task that runs again writes new files, and only the
    paths of finished tasks are returned.
    """
    folder = folder or work_dir(pages.sparkSession, "warc")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in small_batches(batches):
            for page in batch.to_pylist():
                archive = archive or _Archive(folder)
                archive.add(_record(page, date))
                if archive.size >= FILE_BYTES:
                    yield pa.record_batch({"path": [archive.close()]})
                    archive = None
        if archive:
            yield pa.record_batch({"path": [archive.close()]})

    marked = (pages.select("page_id", "url", "html", payload_digest("html").alias("digest"))
              .join(find_revisits(pages), ["page_id", "digest"], "left").drop("digest"))
    return written(marked.mapInArrow(write, "path string"), "archives")


def _frames(file: io.RawIOBase) -> Iterator[bytes]:
    """The decompressed records of one archive, read piece by piece."""
    data = file.read(8)
    words = None
    if data[:4] == DICTIONARY_FRAME:
        words = zstandard.ZstdCompressionDict(file.read(int.from_bytes(data[4:], "little")))
        data = b""
    reader = zstandard.ZstdDecompressor(dict_data=words) if words else zstandard.ZstdDecompressor()
    frame, parts = reader.decompressobj(), []
    while data := data or file.read(READ_BYTES):
        parts.append(frame.decompress(data))
        data = b""
        if frame.eof:
            yield b"".join(parts)
            data, parts = frame.unused_data, []
            frame = reader.decompressobj()


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = {name: value.removeprefix("<urn:page:").removesuffix(">")
              for name, value in fields.items() if value.startswith("<urn:page:")}
    row = {"page_id": number["WARC-Record-ID"], "record_type": fields["WARC-Type"],
           "refers_to": number.get("WARC-Refers-To")}
    if row["record_type"] == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    row |= {"payload_bytes": size, "payload_digest": digest, "payload": payload}
    return row | {k: None if row[k] in (None, "None") else int(row[k])
                  for k in ("page_id", "refers_to")}


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per record of the files in ``path``.

    The digest and size of a response are those of the payload as read; a revisit states
    those of the payload it refers to.  ``with_payload`` adds the payload itself (empty for
    revisits).
    """
    names = [field.split()[0] for field in RECORDS.split(", ")] + ["payload"] * with_payload
    ddl = RECORDS + ", payload binary" * with_payload
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(),
             "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[dict]) -> pa.RecordBatch:
            return pa.record_batch({n: pa.array([r[n] for r in rows], kinds.get(n, pa.string()))
                                    for n in names})

        for paths in batches:
            for path in paths["path"].to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                rows: list[dict] = []
                with system.open_input_stream(name) as file:
                    for record in _frames(file):
                        row = _parse(record)
                        rows.append(row if with_payload else row | {"payload": None})
                        if len(rows) == 500:
                            yield batch(rows)
                            rows = []
                if rows:
                    yield batch(rows)

    spread = archives.select("path").repartition(
        archives.sparkSession.sparkContext.defaultParallelism, "path")
    return spread.mapInArrow(read, ddl)
