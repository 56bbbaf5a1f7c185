"""Web archives (WARC) with a two-level capture index.

Pages go to archive files of gzip members, one for each record.  The index holds
a line for each record, sorted by the page's address with its host reversed, so
that a site's pages are neighbours.  Lines are stored in compressed blocks, and a
sparse directory knows each block's first line.  To read a page, a binary search in
the directory finds the block, one in the block finds the line, and the line
says which bytes of which file to read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.llm.storage import staged, whole_groups, with_columns
from trajframe.session import shared_folder

#: An archive file is closed once it has so many bytes.
FILE_BYTES = 1 << 30
#: Lines in a block of the index, at least, and blocks in the directory, about at most.
BLOCK_LINES, MOST_BLOCKS = 3_000, 200_000
#: Records are read in runs that lie within so many bytes of a file, about so many by a task.
RUN_BYTES, RECORDS_PER_TASK = 4 << 20, 5_000
ARCHIVE_DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def capture_key(url: str | None) -> str:
    """An address with its host's labels reversed: ``org,example,www)/path?query``."""
    text = "".join((url or "").split())
    try:
        parts = urlsplit(text)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return text
    if not host:
        return text
    port = "" if port in (None, 80, 443) else f":{port}"
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def index_entry(url: str | None, page: int | None) -> str:
    return f"{capture_key(url)}\t{'' if page is None else f'{page:020d}'}"


def warc_record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record that names the original."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "urn:unknown").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page is not None:
        fields["WARC-X-Page"] = str(page)
    if original is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-X-Refers-To-Page": str(original)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(record's fields, HTTP fields, payload); field names in lower case."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


@dataclass
class Archive:
    """``blocks`` holds (block, first, lines) of the index; ``directory`` the first entry of each block."""

    blocks: DataFrame
    directory: list[str]


def write_archive(pages: DataFrame, folder: str | None = None, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", date: str = ARCHIVE_DATE) -> Archive:
    """Write a record for each page and index them.

    The archive files go to ``folder``, by default a new one in the cluster's
    shared folder.  Of pages with equal payloads, the one with the largest id
    is stored; the others refer to it.  A null page has an empty payload.  Pages
    without an id refer to a copy that has one, if there is any.
    """
    folder = folder or shared_folder(pages.sparkSession, "archive")

    def digest(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([payload_digest((h or "").encode()) for h in batch.column(0).to_pylist()], pa.string())]

    slim = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
    digested = with_columns(slim, ["html"], "digest string", digest)
    keys = staged(digested.select("page", "digest"), "digests")
    originals = keys.groupBy("digest").agg(F.max("page").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1 AND original IS NOT NULL")
    repeats = keys.distinct().join(originals, "digest").where("page IS NULL OR page < original").select(F.col("page").alias("of page"), F.col("digest").alias("of digest"), "original")
    records = digested.join(staged(repeats, "repeats"), F.col("page").eqNullSafe(F.col("of page")) & (F.col("digest") == F.col("of digest")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name, out = "", None
        for batch in batches:
            rows = []
            for page, url, html, own, original in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = gzip.compress(warc_record(page, url, (html or "").encode(), own, original, date), 6, mtime=0)
                rows.append(f"{index_entry(url, page)}\t{name}\t{out.tell()}\t{len(member)}")
                out.write(member)
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string())], ["line"])
        if out is not None:
            out.close()

    lines = staged(records.select("page", "url", "html", "digest", "original").mapInArrow(write, "line string"), "captures")
    return _index(lines, folder)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def _index(lines: DataFrame, folder: str) -> Archive:
    n = lines.count()
    most = max(BLOCK_LINES, -(-n // MOST_BLOCKS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[str] = []

        def block(part: list[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part[0]]), pa.array([folder]), pa.array([zlib.compress("\n".join(part).encode())])], ["first", "folder", "lines"])

        for batch in batches:
            kept += batch.column(0).to_pylist()
            while len(kept) >= 2 * most:
                yield block(kept[:most])
                kept = kept[most:]
        for at in range(0, len(kept), most):
            yield block(kept[at : at + most])

    spread = lines.repartitionByRange(max(1, -(-n // (20 * most))), "line").sortWithinPartitions("line")
    blocks = staged(spread.mapInArrow(pack, "first string, folder string, lines binary"), "index")
    return Archive(blocks, sorted(row[0] for row in blocks.select("first").collect()))


def find_records(archive: Archive, wanted: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(path, at, size) of the records of the wanted pages, found through the index."""
    shared = wanted.sparkSession.sparkContext.broadcast(archive.directory)
    schema = "first string, folder string, lines binary, entry string"

    def choose_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, firsts = [], []
            for url, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                entry = index_entry(url, page) + "\t"
                # Equal entries may begin in the block before the first that starts with them.
                start, end = max(bisect_left(shared.value, entry) - 1, 0), bisect_right(shared.value, entry + "\U0010ffff")
                firsts += dict.fromkeys(shared.value[start:end])
                entries += [entry] * (len(firsts) - len(entries))
            none = pa.nulls(len(firsts))
            yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.string()), none.cast(pa.string()), none.cast(pa.binary()), pa.array(entries, pa.string())], ["first", "folder", "lines", "entry"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["first"]):
            out, lines, folder = [], [], ""
            for row in table.to_pylist():
                if row["entry"] is None:
                    folder, lines = row["folder"], zlib.decompress(row["lines"]).decode().split("\n")
                    continue
                at = bisect_left(lines, row["entry"])
                while at < len(lines) and lines[at].startswith(row["entry"]):
                    name, start, size = lines[at].rsplit("\t", 3)[1:]
                    out.append((f"{folder}/{name}", int(start), int(size)))
                    at += 1
            columns = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["path", "at", "size"])

    asked = wanted.select(F.col(url_column).cast("string"), F.col(id_column).cast("long")).distinct().mapInArrow(choose_block, schema)
    stored = archive.blocks.withColumn("entry", F.lit(None).cast("string"))
    both = stored.unionByName(asked).repartition("first").sortWithinPartitions("first", F.col("entry").asc_nulls_first())
    return both.mapInArrow(search, "path string, at long, size long").distinct()


def read_records(found: DataFrame) -> DataFrame:
    """Read the records at (path, at, size), and nothing else of their files.

    ``payload`` is null for revisits.  Payload size and digest are those of the
    whole payload; a stored one must match its digest.
    """
    schema = "page long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = []
            for name, at, size in zip(*(batch.column(c).to_pylist() for c in ("path", "at", "size")), strict=True):
                if name != path:
                    folder, _, own = name.rpartition("/")
                    store, root = _store(folder)
                    path, file = name, store.open_input_file(f"{root}/{own}")
                record, http, payload = parse_record(gzip.decompress(file.read_at(size, at)))
                digest, kind = record["warc-payload-digest"].removeprefix("sha1:"), record["warc-type"]
                if kind == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"{name}: the payload at {at} does not match its digest")
                page, original = record.get("warc-x-page"), record.get("warc-x-refers-to-page")
                rows.append((page and int(page), record["warc-target-uri"], kind, int(http["content-length"]), digest, original and int(original), payload.decode() if kind == "response" else None))
            types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)], ["page", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])

    found = staged(found, "found")
    tasks = max(1, -(-found.count() // RECORDS_PER_TASK))
    return found.repartition(tasks, "path", F.floor(F.col("at") / RUN_BYTES)).sortWithinPartitions("path", "at").mapInArrow(read, schema)
