"""Web archives: write pages as WARC records, read them back one record at a time.

An archive holds one gzip member per record. The reader is sequential: it
inflates piece by piece, frames each record by its Content-Length and checks
the stored bytes against the record's digests, so its memory does not depend on
the size of an archive or record. It reads archives of any crawler, with all
types of records. Pages with a payload already stored become revisit records
that name the first copy.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premises.llm.common import stored
from premises.session import work_dir

LEAST_SHARED = 100
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 16
GZIP = 31
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A header line longer than this is read in parts.
LONGEST_LINE = 1 << 20
FIELDS = "record_id string, record_type string, target_uri string, payload_bytes long, payload_digest string, refers_to string"
# Names that Hadoop's connectors give to stores, and how Arrow calls the same place.
STORES = (
    (r"file:/+", "/"),
    (r"dbfs:/+", "/dbfs/"),
    (r"s3[an]://", "s3://"),
    (r"wasb(s?)://([^@/]+)@([^./]+)\.blob\.", r"abfs\1://\2@\3.dfs."),
)


def arrow_path(path: str) -> str:
    """The name under which Arrow finds a path that Spark accepts."""
    for pattern, known in STORES:
        path, changed = re.subn(f"^{pattern}", known, path)
        if changed:
            break
    return path


def open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and inner path of a folder in any store, local paths included."""
    try:
        return pyarrow.fs.FileSystem.from_uri(arrow_path(path))
    except pa.ArrowInvalid as error:
        raise ValueError(f"archives cannot be kept in {path!r}: use a local, HDFS, S3, Google or Azure path") from error


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One gzip member. ``first`` is the page whose response holds the payload, None for a response."""
    body = b"" if first is not None else payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    if url:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(body)}"]
    deflate = zlib.compressobj(4, wbits=GZIP)
    return deflate.compress("\r\n".join([*head, "", ""]).encode() + http + body + b"\r\n\r\n") + deflate.flush()


class Members:
    """The inflated bytes of a file of gzip members."""

    def __init__(self, read: Callable[[int], bytes]):
        self.read_raw, self.raw, self.ready = read, b"", bytearray()
        self.inflate, self.begun = zlib.decompressobj(GZIP), False

    def _more(self) -> bool:
        """Inflate another piece; False at the end of the file."""
        if self.inflate.eof:
            self.raw, self.inflate, self.begun = self.inflate.unused_data, zlib.decompressobj(GZIP), False
        piece = self.inflate.unconsumed_tail or self.raw or self.read_raw(READ_BYTES)
        self.raw = b""
        if not piece:
            return False
        self.begun = True
        self.ready += self.inflate.decompress(piece, READ_BYTES)
        return True

    def at_end(self) -> bool:
        """Whether the file ends here, between two members."""
        while not self.ready:
            if not self._more():
                if self.begun:
                    raise ValueError("archive ends within a record")
                return True
        return False

    def line(self, most: int = LONGEST_LINE) -> bytes:
        """The next line with its end, or its first ``most`` bytes."""
        seen = 0
        while (end := self.ready.find(b"\n", seen, most)) < 0 and len(self.ready) < most:
            seen = len(self.ready)
            if not self._more():
                raise ValueError("archive ends within a record")
        end = end + 1 if end >= 0 else most
        line = bytes(self.ready[:end])
        del self.ready[:end]
        return line

    def take(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes in pieces."""
        while length:
            if not self.ready and not self._more():
                raise ValueError("archive ends within a record")
            piece = bytes(self.ready[:length])
            del self.ready[:length]
            length -= len(piece)
            if piece:
                yield piece


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to an empty line; the first of a repeated one counts, and indented lines go on."""
    found, name = {}, ""
    for line in lines:
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name in found:
            found[name] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        found.setdefault(name, value.strip())
    return found


class Digest:
    """Checks bytes against a ``kind:value`` field, the value in hexadecimal, base 32 or base 64."""

    def __init__(self, field: str | None):
        kind, _, self.value = (field or "").partition(":")
        kind = kind.strip().lower().replace("-", "")
        self.sum = hashlib.new(kind) if kind in ("md5", "sha1", "sha256", "sha384", "sha512") else None

    def update(self, piece: bytes) -> None:
        if self.sum:
            self.sum.update(piece)

    def fails(self) -> bool:
        """False also for a missing field or an unknown kind."""
        if not self.sum:
            return False
        raw, value = self.sum.digest(), self.value.strip()
        spelt = (base64.b32encode(raw).decode().rstrip("="), base64.b64encode(raw).decode().rstrip("="))
        return value.lower() != raw.hex() and value.upper().rstrip("=") != spelt[0] and value.rstrip("=") != spelt[1]


def read_records(read: Callable[[int], bytes], keep: Callable[[bytes], object] | None = None) -> Iterator[tuple]:
    """``record_id, record_type, target_uri, payload_bytes, payload_digest, refers_to`` of every record.

    The payload is what follows the HTTP headers, or the whole block of a record
    without them, and its digest the SHA-256 in hexadecimal. A revisit holds no
    payload: its size and digest are those it states, NULL where it states none.
    ``keep`` gets each payload's pieces. Bytes that don't match a digest, or a
    record cut short, raise ValueError. The payload's own digest isn't checked
    if the bytes were stored in transfer coding, which tools treat differently.
    """
    members = Members(read)
    while not members.at_end():
        version = members.line()
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        warc = _headers(iter(members.line, None))
        kind, left = warc.get("warc-type", "").lower(), int(warc["content-length"])
        block, stated = Digest(warc.get("warc-block-digest")), warc.get("warc-payload-digest")
        http = {}

        def block_lines() -> Iterator[bytes]:
            nonlocal left
            while left:
                line = members.line(min(left, LONGEST_LINE))
                left -= len(line)
                block.update(line)
                yield line

        if warc.get("content-type", "").lower().startswith("application/http"):
            lines = block_lines()
            next(lines, None)  # the status or request line
            http = _headers(lines)
        payload, sha, size = Digest(stated), hashlib.sha256(), left
        for piece in members.take(left):
            for part in (block, payload, sha):
                part.update(piece)
            if keep:
                keep(piece)
        whole = kind != "revisit" and "transfer-encoding" not in http and warc.get("warc-segment-number", "1") == "1" and "warc-segment-total-length" not in warc
        if block.fails() or whole and kind != "request" and payload.fails():
            raise ValueError(f"record {warc.get('warc-record-id')} does not match its digest")
        if members.line(2).strip() or members.line(2).strip():
            raise ValueError("record does not end where its length says")
        digest = sha.hexdigest()
        if kind == "revisit":
            length = http.get("content-length", "")
            size, digest = int(length) if length.isdecimal() else None, stated and stated.removeprefix("sha256:")
        yield warc.get("warc-record-id"), kind, warc.get("warc-target-uri"), size, digest, warc.get("warc-refers-to")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record below ``folder``; returns one row ``path, records`` per archive.

    Of pages with equal payloads of LEAST_SHARED bytes or more, the smallest id
    is stored and the others revisit it. A NULL page counts as empty. Only
    archives in the returned table count: a task that runs twice leaves an
    extra file that no row names.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    planned = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("first")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = open_folder(folder)
        store.create_dir(inner, recursive=True)
        out, name, size, records, written = None, "", 0, 0, []
        for batch in batches:
            for values in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{inner}/{name}", compression=None)
                member = record(values[0], values[1], values[2], values[3], values[4])
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    written.append((f"{folder}/{name}", records))
        if out is not None:
            out.close()
            written.append((f"{folder}/{name}", records))
        if written:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*written)], ["path", "records"])

    return stored(planned.mapInArrow(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named in ``path``, each archive read from start to end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in FIELDS.split(", ")]
        kinds = [pa.int64() if f.endswith(" long") else pa.string() for f in FIELDS.split(", ")]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = open_folder(path)
                rows = []
                with store.open_input_stream(inner, compression=None) as stream:
                    for row in read_records(stream.read):
                        rows.append(row)
                        if len(rows) == 5000:
                            yield packed(rows)
                            rows = []
                if rows:
                    yield packed(rows)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(run, FIELDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder and return what reading them back gives.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``: one row
    per page, rows of repeated or missing ids included.
    """
    folder = work_dir(pages.sparkSession, "corpus", f"warc-{uuid.uuid4().hex}")

    def page(urn: str) -> Column:
        return F.nullif(F.regexp_extract(urn, "^<urn:page:(-?[0-9]*)>$", 1), F.lit("")).cast("long")

    return read_archives(write_archives(pages, folder)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
