"""Web archives that can be read from the middle.

Pages become WARC records.  A page whose payload another page has too is stored
as a revisit of the one with the smallest id.  Records are grouped into
independent Zstandard frames, and a seek table at the end of each file (itself a
frame that other readers skip) says where every frame starts.  An index gives the
frame of each record and its place inside, so one record costs one frame.

Odd rows: a null payload is empty; a null url gives a record without one; a null
id stays null and is never referred to.  Rows that repeat the smallest id are all
full records.  An empty table makes no files.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import shared_uri, stored
from meterline.session import open_folder

#: Uncompressed bytes after which a frame is closed.
FRAME_BYTES = 1 << 20
#: Bytes of records that a task reads back.
READ_TOGETHER = 16 << 20
SKIPPED_FRAME, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1


@dataclass
class Archive:
    folder: str
    index: DataFrame  # id, file, frame, offset and length inside the frame


def record_bytes(id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    full = refers_to is None
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if full else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'none' if id is None else id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url))
    if not full:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if full else b""
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "\r\n"]).encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in data.decode().split("\r\n")[1:] if line)


def parse_record(data: bytes) -> dict:
    """The fields of one record; raises an error if a payload does not match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: None if fields.get(name, "none>")[-5:] == "none>" else int(fields[name][10:-1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    full = fields["WARC-Type"] == "response"
    if full and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": int(_headers(http)["Content-Length"]),
            "payload_digest": digest, "payload": payload if full else None}


class FrameWriter:
    """Writes records into frames of a file and keeps the seek table."""

    def __init__(self, out):
        self.out, self.open_, self.size, self.frames = out, [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame of the record and its offset there."""
        if self.size and self.size + len(record) > FRAME_BYTES:
            self.end_frame()
        place = len(self.frames), self.size
        self.open_.append(record)
        self.size += len(record)
        return place

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open_))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.open_, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self.end_frame()
        table = np.array(self.frames, "<u4").tobytes() + np.array([len(self.frames)], "<u4").tobytes() + b"\0"
        self.out.write(np.array([SKIPPED_FRAME, len(table) + 4], "<u4").tobytes() + table + np.array([SEEK_TABLE], "<u4").tobytes())
        self.out.close()


class FrameReader:
    """Reads single frames of a file by its seek table."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - 9)
        tail = source.read(9)
        count, magic = int.from_bytes(tail[:4], "little"), int.from_bytes(tail[5:], "little")
        if magic != SEEK_TABLE:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - 8 * count)
        self.frames = np.frombuffer(source.read(8 * count), "<u4").reshape(-1, 2)
        self.starts = np.r_[0, np.cumsum(self.frames[:, 0], dtype=np.int64)]

    def frame(self, number: int) -> bytes:
        self.source.seek(int(self.starts[number]))
        packed = self.source.read(int(self.frames[number, 0]))
        return zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.frames[number, 1]))


def write_archive(pages: DataFrame, id: str = "page_id", url: str = "url", payload: str = "html",
                  least_bytes: int = 0, date: str | None = None) -> Archive:
    """Write all pages into archive files in the shared folder.

    Payloads of at least ``least_bytes`` are stored once."""
    folder = shared_uri(pages.sparkSession, "archive")
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        task = TaskContext.get()
        name, writer = f"pages-{task.partitionId()}-{task.taskAttemptId()}.warc.zst", None
        whole = lambda x: None if pd.isna(x) else int(x)
        for batch in batches:
            rows = []
            for key, address, body, first in zip(batch["id"], batch["url"], batch["payload"], batch["first"]):
                writer = writer or FrameWriter(system.open_output_stream(f"{path}/{name}", compression=None))
                key, first = whole(key), whole(first)
                again = first is not None and first != key and len(body) >= least_bytes
                record = record_bytes(key, address, bytes(body), first if again else None, date)
                rows.append((key, name, *writer.add(record), len(record)))
            yield pd.DataFrame(rows, columns=["id", "file", "frame", "offset", "length"]).astype({"id": "Int64"})
        if writer:
            writer.close()

    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("url"), body.alias("payload"), F.sha2(body, 256).alias("same"))
    firsts = rows.groupBy("same").agg(F.min("id").alias("first"))
    index = stored(rows.join(firsts, "same").select("id", "url", "payload", "first").mapInPandas(
        write, "id long, file string, frame long, offset long, length long"), "archive-index")
    return Archive(folder, index)


def read_archive(archive: Archive, index: DataFrame | None = None) -> DataFrame:
    """The records that the rows of ``index`` point to, all by default."""
    folder = archive.folder

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        name, number = None, None
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                for r in batch.iloc[first:first + 500].itertuples():
                    if r.file != name:
                        reader, name, number = FrameReader(system.open_input_file(f"{path}/{r.file}")), r.file, None
                    if r.frame != number:
                        frame, number = reader.frame(r.frame), r.frame
                    rows.append(parse_record(frame[r.offset:r.offset + r.length]))
                yield pd.DataFrame(rows).astype({"id": "Int64", "refers_to": "Int64"})

    wanted = (index or archive.index).select("file", "frame", "offset", "length")
    tasks = (wanted.agg(F.sum("length")).first()[0] or 0) // READ_TOGETHER + 1  # by what is read, not by the small index
    return wanted.repartition(tasks, "file", "frame").sortWithinPartitions("file", "frame", "offset").mapInPandas(
        read, "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
