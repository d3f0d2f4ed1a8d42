"""WARC archives in seekable Zstandard bundles, with an index from records to frames."""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import stored, utf8
from orderlake.session import work_dir

#: Bytes of records, before compression, after which a frame is closed.
FRAME_BYTES = 1 << 20
#: Bytes of a bundle, compressed, after which the next one is begun.
BUNDLE_BYTES = 1 << 30
#: Zstandard's seekable format: a skippable frame holds the seek table, a footer ends it.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
DATE = "1970-01-01T00:00:00Z"
INDEX_ROWS = "page_id long, bundle string, frame int, start int, length int"
RECORD_ROWS = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark finds it in, so that executors open the same one."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified path and the path in it."""
    return fs.FileSystem.from_uri(uri)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's HTTP head alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%')}")
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The last frame of a bundle: compressed and plain size of each frame before it."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + FOOTER.pack(len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int, int]]:
    """Offset, compressed size and plain size of each frame of a bundle."""
    size = file.size()
    frames, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file does not end with a seek table")
    table = file.read_at(8 * frames, size - FOOTER.size - 8 * frames)
    offset, out = 0, []
    for packed, plain in struct.iter_unpack("<II", table):
        out.append((offset, packed, plain))
        offset += packed
    return out


def with_first_copies(pages: DataFrame, page_id: str, url: str, html: str, min_bytes: int) -> DataFrame:
    """Pages with their payload's digest and, for later copies, the smallest page id with that payload."""
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    copied = stored(
        rows.where(F.octet_length("payload") >= min_bytes).groupBy("sha1")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha1", "first"),
        "copied-payloads",
    )
    return rows.join(copied, "sha1", "left").select(
        "page_id", "url", "sha1", F.octet_length("payload").cast("long").alias("size"),
        F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"),
        F.when(F.coalesce(F.col("first") >= F.col("page_id"), F.lit(True)), F.col("payload")).alias("payload"),
    )


def write_archives(
    pages: DataFrame, target: str, page_id: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0
) -> DataFrame:
    """Write a WARC record per page into bundles under ``target`` and return their index.

    Payloads are the pages' text in UTF-8; null is empty.  Of records with equal
    payloads of at least ``min_bytes`` bytes, the one with the smallest page id
    is a response and the others are revisits that refer to it.  A page
    without an id is always a response, and so are repeated rows of the first page.

    Records are grouped into independent Zstandard frames, and a seek table
    ends each bundle, so one record costs one ranged read and one frame.
    ``target`` may be any shared folder that Arrow can open; a path without a
    scheme lies in Spark's default file system.  A bundle appears under its
    final name once it is whole.  Its name holds the task's attempt, so another
    attempt never replaces a bundle that the index describes; the bundles of
    attempts that failed are not in the index and may be deleted.

    The index has ``page_id``, ``bundle``, ``frame``, and ``start`` and
    ``length`` of the record within the frame.  No pages give no bundles.
    """

    target = qualified(pages.sparkSession, target)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        system, folder = file_system(target)
        pack = zstandard.ZstdCompressor(level=3).compress
        number, out, name, temporary = 0, None, "", ""
        frames: list[tuple[int, int]] = []
        frame: list[bytes] = []
        rows: list[tuple] = []
        plain = written = 0

        def close_frame() -> None:
            nonlocal plain, written
            if frame:
                packed = pack(b"".join(frame))
                out.write(packed)
                frames.append((len(packed), plain))
                written += len(packed)
                frame.clear()
                plain = 0

        def close_bundle() -> None:
            nonlocal out, written, number
            if out:
                close_frame()
                out.write(seek_table(frames))
                out.close()
                system.move(temporary, f"{folder}/{name}")
                frames.clear()
                out, written, number = None, 0, number + 1

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "sha1", "size", "refers_to"))
            for page, address, sha1, size, first, payload in zip(*columns, utf8(batch.column("payload"))):
                if out is None:
                    name = f"part-{context.partitionId():06d}-{context.taskAttemptId()}-{number:04d}.warc.zst"
                    temporary = f"{folder}/.{name}"
                    out = system.open_output_stream(temporary, compression=None)
                data = record(page, address, payload, base64.b32encode(sha1).decode(), size, first)
                rows.append((page, name, len(frames), plain, len(data)))
                frame.append(data)
                plain += len(data)
                if plain >= FRAME_BYTES:
                    close_frame()
                if written >= BUNDLE_BYTES:
                    close_bundle()
            yield _batch(rows, INDEX_ROWS)
            rows = []
        close_bundle()

    system, folder = file_system(target)
    system.create_dir(folder, recursive=True)
    return stored(with_first_copies(pages, page_id, url, html, min_bytes).mapInArrow(write, INDEX_ROWS), "warc-index")


def read_archives(index: DataFrame, source: str) -> DataFrame:
    """Read the records that ``index`` names back from the bundles under ``source``.

    Frames are dealt over the tasks and each is read once.  Returns ``page_id``,
    ``url`` (percent-encoded), ``record_type``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` (bare base32 SHA-1) of the whole
    payload, and ``refers_to``.
    """

    source = qualified(index.sparkSession, source)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = file_system(source)
        unpack = zstandard.ZstdDecompressor().decompress
        at, file, table, plain = (None, None), None, [], b""
        for batch in batches:
            rows = []
            for _, bundle, frame, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle != at[0]:
                    file = system.open_input_file(f"{folder}/{bundle}")
                    table = read_seek_table(file)
                if (bundle, frame) != at:
                    offset, packed, size = table[frame]
                    plain = unpack(file.read_at(packed, offset), max_output_size=size)
                    at = (bundle, frame)
                rows.append(parsed(plain[start : start + length]))
                if len(rows) >= 500:
                    yield _batch(rows, RECORD_ROWS)
                    rows = []
            yield _batch(rows, RECORD_ROWS)

    return (
        index.select("page_id", "bundle", "frame", "start", "length")
        .repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "start").mapInArrow(read, RECORD_ROWS)
    )


def parsed(data: bytes) -> tuple:
    """One record as a row of :func:`read_archives`."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"])
    revisit = fields["WARC-Type"] == "revisit"

    def number(name: str) -> int | None:
        digits = fields[name].removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], None if revisit else payload, size,
        fields["WARC-Payload-Digest"].removeprefix("sha1:"), number("WARC-Refers-To") if revisit else None,
    )


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def new_archive_folder(spark) -> str:
    """A new folder for bundles in the shared folder of the session."""
    return work_dir(spark, "warc")
