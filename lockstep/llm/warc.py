"""Writing web pages to WARC archives and reading archives back, damaged ones included.

Archives are gzip files with one member per record; the reader also takes members that hold many, such as an archive compressed as
a whole, and uncompressed ones. It checks each record's format, length and digests. When
a check fails it looks for the next place where a valid gzip member or (in uncompressed archives) a version line begins, goes on
from there, and reports the bytes in between as a gap, so one damaged record never costs the ones behind it.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm import text as tx

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
MIN_SHARED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 64 << 20
CHUNK = 1 << 20


@dataclass
class Record:
    """One record: its headers (names in lower case), HTTP payload, and place in the file.

    The place of a record that shares its gzip member with others is that of the compressed chunks it was unpacked from.
    """

    headers: dict[str, str]
    payload: bytes
    start: int
    end: int


@dataclass
class Gap:
    """Bytes that no valid record covers, and what was wrong with them."""

    start: int
    end: int
    reason: str


def encode_record(kind: str, record_id: str, url: str, payload: bytes, digest: str, refers_to: str | None = None) -> bytes:
    """One gzip member; a revisit names the record that holds the payload instead of repeating it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    headers = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_id)}>", "WARC-Target-URI": " ".join(url.split()),
               "WARC-Date": "1970-01-01T00:00:00Z", "Page-ID": record_id, "WARC-Payload-Digest": f"sha256:{digest}", "Payload-Length": str(len(payload)),
               "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Type": "application/http; msgtype=response"}
    if kind == "revisit":
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(refers_to))}>", "Refers-To-Page-ID": str(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class Damaged(Exception):
    """Why no more can be read from where the source stands."""


@dataclass
class Source:
    """A file read forward in chunks, keeping only what is not yet settled."""

    stream: object
    data: bytearray = field(default_factory=bytearray)
    start: int = 0
    ended: bool = False

    def more(self) -> bool:
        part = b"" if self.ended else self.stream.read(CHUNK)
        self.ended = not part
        self.data += part
        return bool(part)

    def skip(self, n: int) -> None:
        del self.data[:n]
        self.start += n


def parse_record(data: bytes | bytearray, at: int) -> tuple[dict[str, str], int, int] | str | None:
    """(headers, start and end of the block) of a record; what is wrong with it; or None if more bytes are needed."""
    if not data.startswith(VERSION[:len(data)]):
        return "no version line"
    split = data.find(b"\r\n\r\n")
    if split < 0:  # headers may be long, but no further record begins in them
        return None if data.find(b"\r\n" + VERSION, 1) < 0 else "headers without end"
    lines = bytes(data[:split]).decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdigit():
        return "no content length"
    end = split + 4 + int(headers["content-length"])
    if len(data) < end + 4:
        return None
    if data[end:end + 4] != b"\r\n\r\n":
        return "wrong content length"
    block = data[split + 4:end]
    algorithm, _, digest = headers.get("warc-block-digest", "").partition(":")
    if algorithm == "sha256" and hashlib.sha256(block).hexdigest() != digest.lower():
        return "wrong block digest"
    return headers, split + 4, end


def finish(headers: dict[str, str], block: bytes, start: int, end: int) -> Record | str:
    """The record with its HTTP payload, or what is wrong with that."""
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") != "revisit" and algorithm == "sha256" and hashlib.sha256(payload).hexdigest() != digest.lower():
        return "wrong payload digest"
    return Record(headers, payload, start, end)


def read_member(source: Source) -> Iterator[Record | str]:
    """The records of the gzip member at the front of the source, and what is wrong where there is none; the source moves on behind it.

    The latest record is held back until the next one or the member's checksum has been read, so damage costs it too.
    """
    unpacker, out, fed, held, began = zlib.decompressobj(31), bytearray(), 0, None, source.start
    while not unpacker.eof:
        if fed == len(source.data) and not source.more():
            raise Damaged("cut off")
        chunk, part = source.start + fed, bytes(source.data[fed:fed + CHUNK])
        try:
            out += unpacker.decompress(part)
        except zlib.error as e:
            raise Damaged(f"damaged member ({str(e).partition(':')[0]})") from e
        fed += len(part) - len(unpacker.unused_data)
        while out and (parsed := parse_record(out, 0)) is not None:
            if held is not None:
                yield held
                source.skip(fed)
                fed = 0
            if isinstance(parsed, str):
                held, following = parsed, out.find(VERSION, 1)
                del out[:following if following > 0 else max(1, len(out) - len(VERSION) + 1)]
            else:
                headers, begin, end = parsed
                held = finish(headers, bytes(out[begin:end]), began, source.start + fed)
                del out[:end + 4]
            began = chunk
    if held is not None:
        yield held
    if out or held is None:
        yield "record cut off"
    source.skip(fed)


def read_plain(source: Source) -> Iterator[Record]:
    """The uncompressed record at the front of the source, which moves on behind it."""
    while (parsed := parse_record(source.data, 0)) is None:
        if not source.more():
            raise Damaged("cut off")
    if isinstance(parsed, str):
        raise Damaged(parsed)
    headers, begin, end = parsed
    found = finish(headers, bytes(source.data[begin:end]), source.start, source.start + end + 4)
    if isinstance(found, str):
        raise Damaged(found)
    yield found
    source.skip(end + 4)


def salvage(stream: object) -> Iterator[Record | Gap]:
    """All valid records of an archive in order, and the gaps between them. ``stream`` needs only ``read(n)``."""
    source, gap = Source(stream), None
    while source.data or source.more():
        while len(source.data) < len(VERSION) and source.more():
            pass
        try:
            for found in (read_member if source.data.startswith(MAGIC) else read_plain)(source):
                if isinstance(found, str):
                    gap = gap or (source.start, found)
                    continue
                if gap:
                    yield Gap(gap[0], max(gap[0], found.start), gap[1])
                    gap = None
                yield found
            continue
        except Damaged as e:
            gap = gap or (source.start, str(e))
        at = 1
        while True:  # to the next possible beginning
            starts = [i for i in (source.data.find(MAGIC, at), source.data.find(VERSION, at)) if i >= 0]
            if starts:
                source.skip(min(starts))
                break
            source.skip(max(0, len(source.data) - len(VERSION) + 1))
            at = 0
            if not source.more():
                source.skip(len(source.data))
                break
    if gap:
        yield Gap(gap[0], source.start, gap[1])


def payload_groups(pages: DataFrame, id_column: str, url_column: str, html_column: str) -> DataFrame:
    """(id, url, payload, digest, first) of every page; ``first`` is the smallest id with the same payload, if that is long enough to share."""
    rows = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column).cast("string"), F.lit("")).alias("url"),
                        F.encode(F.coalesce(F.col(html_column).cast("string"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.filter(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
             .agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").select("digest", "first"))
    return rows.join(first, "digest", "left")


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write a record per page into gzip archives under ``folder``, which all executors must reach; returns (file, records).

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is stored as a response and the others refer to
    it. A task writes under a name of its own and renames the file when it is complete, so repeated attempts leave whole files only.
    """
    kind = pages.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        task = TaskContext.get()
        fs, path = pafs.FileSystem.from_uri(folder)
        fs.create_dir(path)
        number, out, count, size = 0, None, 0, 0

        def close() -> pa.RecordBatch:
            out.close()
            name = posixpath.join(path, f"part-{task.partitionId():06d}-{number:04d}.warc.gz")
            fs.move(draft, name)
            return pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

        for batch in batches:
            for at in range(0, len(batch), 100):
                for page in batch.slice(at, 100).to_pylist():
                    if out is None:
                        draft = posixpath.join(path, f"_draft-{task.taskAttemptId()}-{number}")
                        out, count, size = fs.open_output_stream(draft), 0, 0
                    revisit = page["first"] is not None and page["id"] != page["first"]
                    record = encode_record("revisit" if revisit else "response", str(page["id"]), page["url"], page["payload"], page["digest"], page["first"] if revisit else None)
                    out.write(record)
                    count, size = count + 1, size + len(record)
                    if size >= FILE_BYTES:
                        yield close()
                        out, number = None, number + 1
        if out is not None:
            yield close()

    rows = payload_groups(pages, id_column, url_column, html_column).select("id", "url", "payload", "digest", F.col("first").cast(kind))
    return tx.small_batches(rows).mapInArrow(run, "file string, records bigint")


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the archives named in the column ``file``, and a row for each gap.

    Columns: file, start, end (bytes in the file), headers, payload, and gap (NULL for a record, else what was wrong).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())),
                            ("payload", pa.binary()), ("gap", pa.string())])
        for batch in batches:
            for file in batch.column(0).to_pylist():
                fs, path = pafs.FileSystem.from_uri(file)
                rows, held = [], 0
                with fs.open_input_stream(path, compression=None) as stream:
                    for x in salvage(stream):
                        record = isinstance(x, Record)
                        rows.append({"file": file, "start": x.start, "end": x.end, "headers": list(x.headers.items()) if record else None,
                                     "payload": x.payload if record else None, "gap": None if record else x.reason})
                        held += len(x.payload) if record else 0
                        if len(rows) >= 500 or held >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(run, "file string, start bigint, end bigint, headers map<string,string>, payload binary, gap string")
