"""Web archives: WARC records packed in ZIP files, written and read in parallel.

Each task writes ZIP files of its own.  A file has two stored (not compressed)
members: ``archive/data.warc.gz``, one gzip member per WARC record, and
``indexes/index.jsonl``, a line per record with its place.  A reader needs no
extraction: it finds both members through the ZIP directory, reads the index,
and then any record by its byte range.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.storage import written
from clicklake.workspace import run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: A payload of at least so many bytes is stored once.
MIN_SHARED = 1_000
#: Compressed bytes after which a task begins a new archive, and bytes read at once.
ARCHIVE_BYTES, READ_BYTES = 512 << 20, 8 << 20
DATE = "2024-11-01T00:00:00Z"
_LEVEL = 1  # of compression: the fastest
_SALTS = 64

# ---- ZIP directories ----

_END, _END64_PLACE, _END64 = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06"


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """The place and size of each stored member's data in a ZIP file of ``size`` bytes.

    ``file`` needs ``seek`` and ``read``.  Only the directories and the members'
    headers are read, in their 64-bit form where there is one.
    """

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack("<10xHII", tail[end : end + 20])
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        place = read(tail_at + end - 20, 20)
        if place[:4] != _END64_PLACE:
            raise ValueError("the ZIP64 end record is missing")
        record = read(struct.unpack("<8xQ4x", place)[0], 56)
        if record[:4] != _END64:
            raise ValueError("the ZIP64 end record is damaged")
        count, length, start = struct.unpack("<32xQQQ", record)
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("the ZIP directory is damaged")
        method, packed, whole, n_name, n_extra, n_comment, header = struct.unpack(
            "<10xH8xIIHHH8xI", directory[at : at + 46]
        )
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        packed, header = _wide(extra, whole, packed, header)
        if method == 0:
            local = read(header, 30)
            members[name] = (header + 30 + sum(struct.unpack("<26xHH", local)), packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def _wide(extra: bytes, whole: int, packed: int, header: int) -> tuple[int, int]:
    """``packed`` and ``header``, from the ZIP64 field where they don't fit 32 bits."""
    while len(extra) >= 4:
        kind, n = struct.unpack("<HH", extra[:4])
        if kind == 1:
            values = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
            if whole == 0xFFFFFFFF:
                next(values)
            packed = next(values) if packed == 0xFFFFFFFF else packed
            header = next(values) if header == 0xFFFFFFFF else header
            break
        extra = extra[4 + n :]
    return packed, header


# ---- WARC records ----


def _record_id(page_id: int | None, payload: bytes) -> str:
    """A record's id; it tells the page id, or that there is none."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, hashlib.sha1(payload).hexdigest())}>"
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def _page_id(record_id: str | None) -> int | None:
    if record_id is None:
        return None
    number = uuid.UUID(record_id[10:-1]).int
    return None if number >> 64 else number - ((number >> 63) << 64)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """A response with its payload, or a revisit that names the record holding an equal one."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, payload),
        "WARC-Date": DATE,
        "WARC-Target-URI": url and "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": _record_id(refers_to, payload) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"))


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url`` and ``payload``.

    A revisit's payload is null; its size and digest are those it was written with.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {warc['warc-record-id']} is damaged")
    return {
        "page_id": _page_id(warc["warc-record-id"]),
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": digest,
        "record_type": warc["warc-type"],
        "refers_to": _page_id(warc.get("warc-refers-to")),
        "url": warc.get("warc-target-uri"),
        "payload": None if revisit else payload,
    }


# ---- Spark jobs ----


def _file_system(uri: str):
    """The file system of a folder or file that Spark names, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))


def with_originals(pages: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """``page_id``, ``url`` and ``payload`` of each page, and ``refers_to``, the page whose record holds it.

    ``refers_to`` is null for pages that hold their payload themselves: small
    ones, and of equal ones that with the largest id (all of them, if several
    rows have that id; a row without an id only if no equal row has one).
    """
    rows = pages.select(
        "page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.when(F.length("payload") >= min_shared, F.sha1("payload")))
    largest = rows.filter(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.max("page_id").alias("largest"), F.count("*").alias("n")
    )
    # a payload that many pages share is dealt over _SALTS tasks
    salt = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    largest = largest.filter("n > 1").select("digest", "largest", salt.alias("salt"))
    rows = rows.withColumn("salt", F.pmod(F.hash("page_id", "url"), F.lit(_SALTS)))
    joined = rows.join(largest, ["digest", "salt"], "left")
    other = ~F.col("page_id").eqNullSafe(F.col("largest")) & F.col("largest").isNotNull()
    return joined.select("page_id", "url", "payload", F.when(other, F.col("largest")).alias("refers_to"))


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Writes a WARC record for each page below ``folder``; returns the archives' ``path`` and ``size``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  A task that runs again
    writes new files; only the files listed in the result count.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive = None
        for batch in batches:
            refers = batch["refers_to"].astype(object).where(batch["refers_to"].notna(), None)
            ids = batch["page_id"].astype(object).where(batch["page_id"].notna(), None)
            for page_id, url, payload, target in zip(ids, batch["url"], batch["payload"], refers, strict=True):
                archive = archive or _Writer(f"{folder}/{uuid.uuid4().hex}.zip")
                page_id, target = (None if x is None else int(x) for x in (page_id, target))
                archive.add(page_id, warc_record(page_id, url, bytes(payload), target, target is not None))
                if archive.size >= ARCHIVE_BYTES:
                    yield archive.close()
                    archive = None
        if archive:
            yield archive.close()

    rows = with_originals(pages).withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return written(spark, rows.mapInPandas(write, "path string, size long"), "archives")


class _Writer:
    def __init__(self, path: str) -> None:
        self.path = path
        self.files, inner = _file_system(path)
        if self.files.type_name == "local":
            self.files.create_dir(inner.rpartition("/")[0], recursive=True)
        self.out = self.files.open_output_stream(inner)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED, allowZip64=True)
        self.member = self.zip.open(DATA, "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, page_id: int | None, record: bytes) -> None:
        packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31)
        data = packer.compress(record) + packer.flush()
        self.index.append(json.dumps({"page": page_id, "offset": self.size, "length": len(data)}))
        self.member.write(data)
        self.size += len(data)

    def close(self) -> pd.DataFrame:
        self.member.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        size = self.out.tell()
        self.out.close()
        return pd.DataFrame({"path": [self.path], "size": [size]})


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the ``archives`` (``path``, ``size``), with the columns of :func:`parse_record`.

    Records are read in ranges of about ``READ_BYTES``, spread over all tasks,
    however large a file is.
    """

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size in zip(batch["path"], batch["size"], strict=True):
                files, inner = _file_system(path)
                with files.open_input_file(inner) as file:
                    members = zip_members(file, size)
                    (start, _), (index, n) = members[DATA], members[INDEX]
                    file.seek(index)
                    rows = [json.loads(x) for x in file.read(n).decode().splitlines()]
                table = pd.DataFrame({"offset": [r["offset"] for r in rows], "length": [r["length"] for r in rows]})
                runs = table.groupby(table["offset"] // READ_BYTES)
                parts = runs.agg(begin=("offset", "min"), lengths=("length", list))
                yield pd.DataFrame({"path": path, "begin": parts["begin"] + start, "lengths": parts["lengths"]})

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, begin, lengths in batch[["path", "begin", "lengths"]].itertuples(index=False):
                files, inner = _file_system(path)
                with files.open_input_file(inner) as file:
                    file.seek(begin)
                    data = file.read(int(sum(lengths)))
                at, found = 0, []
                for length in lengths:
                    found.append(parse_record(zlib.decompress(data[at : at + length], 31)))
                    at += length
                table = pd.DataFrame(found)
                for column in ("page_id", "refers_to"):
                    table[column] = pd.array([r[column] for r in found], "Int64")
                yield table

    places = archives.mapInPandas(ranges, "path string, begin long, lengths array<long>")
    return places.repartition("path", "begin").mapInPandas(
        records,
        "page_id long, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, url string, payload binary",
    )


def archive_and_read(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """The records of all ``pages``, read back from archives written to a new shared folder."""
    return read_archives(write_archives(spark, pages, run_dir(spark, "web-archives")))
