"""Web archives packed in ZIP files: WARC records written, found and read.

One ZIP file holds a compressed WARC file and an index of its records, both
stored without further compression (the WACZ layout). The reader fetches the
directory at the end of the ZIP file, then the index, and from then on only the
byte ranges of the records it wants: nothing is unpacked, and one large file is
read by many tasks.

Archives are opened with pyarrow's file systems, so they may lie on a shared
disk, S3, GCS or HDFS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.frames import row_nonce, stored
from lexicount.runtime import small_side, staged

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdx"
# An archive is closed once its records have this many compressed bytes, and
# neighbouring records are read together up to this many.
ARCHIVE_BYTES, RANGE_BYTES = 64 * 1024 * 1024, 4 * 1024 * 1024
# What a task reads of the archives, at most about.
TASK_BYTES = 128 * 1024 * 1024
GZIP_LEVEL = 4
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "record_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string"


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a URI or an absolute path."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# Writing


def _headers(first: str, fields: dict[str, str | int | None]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> tuple[bytes, str]:
    """A response with its payload or, with refers_to, a revisit without it;
    and the payload's digest. Length and digest are those of the full payload
    in both."""
    sha1 = digest(payload)
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to else http + payload
    head = _headers("WARC/1.1", {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or record_id), "WARC-Payload-Digest": f"sha1:{sha1}",
        "WARC-Profile": IDENTICAL if refers_to else None, "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    })
    return head + block + b"\r\n\r\n", sha1


class ArchiveWriter:
    """Streams records into one ZIP file."""

    def __init__(self, fs: pyarrow.fs.FileSystem, path: str, date: str) -> None:
        self.date, self.size, self.index = date, 0, []
        self.out = fs.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(WARC_MEMBER, "w", force_zip64=True)
        self.sha256 = hashlib.sha256()

    def add(self, record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> None:
        record, sha1 = warc_record(record_id, url, payload, refers_to, self.date)
        packed = gzip.compress(record, GZIP_LEVEL, mtime=0)
        self.member.write(packed)
        self.sha256.update(packed)
        where = {"url": url or record_id, "digest": f"sha1:{sha1}", "offset": self.size, "length": len(packed),
                 "filename": WARC_MEMBER.rpartition("/")[2]}
        stamp = re.sub(r"\D", "", self.date)[:14]
        self.index.append(f"{re.sub(r'\s', '%20', url or record_id)} {stamp} {json.dumps(where)}\n")
        self.size += len(packed)

    def close(self) -> None:
        self.member.close()
        index = "".join(sorted(self.index)).encode()
        self.zip.writestr(INDEX_MEMBER, index)
        resources = [
            {"path": WARC_MEMBER, "bytes": self.size, "hash": f"sha256:{self.sha256.hexdigest()}"},
            {"path": INDEX_MEMBER, "bytes": len(index), "hash": f"sha256:{hashlib.sha256(index).hexdigest()}"}]
        self.zip.writestr("datapackage.json", json.dumps({"profile": "data-package", "wacz_version": "1.1.1", "resources": resources}))
        self.zip.close()
        self.out.close()


def with_originals(pages: DataFrame) -> DataFrame:
    """record_id, url, html and refers_to of every row of `pages` (page_id,
    url, html).

    Of rows with equal html, that with the largest page_id (any one of several)
    is the original; the others refer to its record. A null html equals an
    empty one, and a null page_id is smaller than any other. Only digests and
    ids are compared and moved for this.
    """
    pages = stored(pages)
    html = F.coalesce("html", F.lit(""))
    name = F.format_string("urn:page:%s:%x", F.coalesce(F.col("page_id").cast("string"), F.lit("")), row_nonce())
    keyed = pages.select(row_nonce().alias("row_key"), name.alias("record_id"), "page_id", F.sha1(html.cast("binary")).alias("sha1"))
    keyed = staged(keyed, "page-digests")
    latest = F.max(F.struct(F.coalesce("page_id", F.lit(-(2**63))), "row_key", "record_id")).alias("latest")
    originals = keyed.groupBy("sha1").agg(latest, F.count("*").alias("n")).where("n > 1")
    originals = staged(originals.select("sha1", F.col("latest.record_id").alias("refers_to")), "repeated-pages")
    again = keyed.join(small_side(originals), "sha1").where("record_id != refers_to")
    again = staged(again.select("row_key", "refers_to"), "revisits")
    rows = pages.select(row_nonce().alias("row_key"), name.alias("record_id"), "url", html.alias("html"))
    return rows.join(small_side(again), "row_key", "left").select("record_id", "url", "html", "refers_to")


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write records (record_id, url, html, refers_to) below `folder`; gives
    the archives: path, n_records.

    Each task writes archives of its own under names that no other attempt
    uses, and only those of successful tasks are listed. An empty table gives no
    archive.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = open_folder(folder)
        fs.create_dir(base, recursive=True)
        attempt, names, sizes, current = TaskContext.get().taskAttemptId(), [], [], None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if current is None:
                    names.append(f"pages-{attempt}-{len(names)}.wacz")
                    current = ArchiveWriter(fs, f"{base}/{names[-1]}", date)
                current.add(row.record_id, row.url, row.html.encode(), row.refers_to)
                if current.size >= archive_bytes:
                    sizes.append(len(current.index))
                    current.close()
                    current = None
        if current is not None:
            sizes.append(len(current.index))
            current.close()
        if names:
            yield pd.DataFrame({"path": [f"{folder}/{n}" for n in names], "n_records": sizes})

    return staged(records.mapInPandas(write, "path string, n_records long"), "archives")


# Reading


def stored_members(file: pyarrow.NativeFile) -> dict[str, tuple[int, int, int]]:
    """Name: (compression method, offset of the data, size) of each member of a
    ZIP file, from its directory alone. Sizes and offsets beyond 4 GB and more
    than 65,535 members come from the ZIP64 fields."""
    size = file.size()
    tail_at = max(0, size - 65_535 - 22 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)  # this one stood in the comment
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        record = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, at, members = file.read_at(length, start), 0, {}
    while at < length:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = at + 46 + n_name
        while extra < at + 46 + n_name + n_extra:
            kind, n = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # 64-bit values, only for those that are full above
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, extra + 4))
                plain, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, offset))
            extra += 4 + n
        local = file.read_at(30, offset)
        members[name] = method, offset + 30 + sum(struct.unpack_from("<HH", local, 26)), packed
        at += 46 + n_name + n_extra + n_comment
    return members


def _index_lines(file: pyarrow.NativeFile, name: str, member: tuple[int, int, int]) -> Iterator[dict]:
    method, at, size = member
    data = file.read_at(size, at)
    data = zipfile.zlib.decompress(data, -15) if method == zipfile.ZIP_DEFLATED else data
    data = gzip.decompress(data) if name.endswith(".gz") else data
    for line in data.splitlines():
        if b"{" in line:
            yield json.loads(line[line.index(b"{") :])


def record_ranges(file: pyarrow.NativeFile) -> list[tuple[int, int]]:
    """(offset, length) of runs of records in an archive. A WARC member that no
    index lists is one run."""
    members = stored_members(file)
    found: dict[str, list[tuple[int, int]]] = {n: [] for n in members if re.search(r"^archive/.*\.warc(\.gz)?$", n)}
    for name in found:
        if members[name][0] != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed again inside the ZIP file, so its records can't be read on their own")
    for name in (n for n in members if re.search(r"^indexes/.*\.cdxj?(\.gz)?$", n)):
        for entry in _index_lines(file, name, members[name]):
            found[f"archive/{entry['filename']}"].append((int(entry["offset"]), int(entry["length"])))
    ranges = []
    for name, places in found.items():
        _, start, size = members[name]
        runs: list[tuple[int, int]] = []
        for at, length in sorted(set(places)) or [(0, size)]:
            if runs and sum(runs[-1]) == at and runs[-1][1] + length <= RANGE_BYTES:
                runs[-1] = runs[-1][0], runs[-1][1] + length
            else:
                runs.append((at, length))
        ranges += [(start + at, length) for at, length in runs]
    return ranges


class _Section(io.RawIOBase):
    """A part of a file, read as it is needed."""

    def __init__(self, file: pyarrow.NativeFile, at: int, length: int) -> None:
        self.file, self.at, self.end = file, at, at + length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self.file.read_at(min(len(buffer), self.end - self.at), self.at)
        buffer[: len(data)] = data
        self.at += len(data)
        return len(data)


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def warc_records(file: pyarrow.NativeFile, at: int, length: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a range of bytes."""
    stream = io.BufferedReader(_Section(file, at, length), 1 << 20)
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = _fields(stream)
            block = stream.read(size := int(fields["content-length"]))
            if len(block) < size:
                raise EOFError("a WARC record ends before its content length")
            yield fields, block


def _record(fields: dict[str, str], block: bytes) -> tuple:
    """The columns of RECORDS and the payload."""
    payload, http = block, {}
    if fields.get("content-type", "").startswith("application/http"):
        stream = io.BytesIO(block)
        stream.readline()
        http = _fields(stream)
        payload = stream.read()
    revisit = fields["warc-type"] == "revisit"
    size = int(http.get("content-length", len(payload))) if revisit else len(payload)
    sha1 = fields.get("warc-payload-digest", "").rpartition(":")[2] if revisit else digest(payload)
    refers_to = fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None
    return fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), size, sha1, refers_to, payload


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of archives (path): record_id, record_type, url,
    payload_bytes, payload_digest, refers_to and, if asked for, payload.

    The digest of a response is computed from what was read; a revisit has no
    payload, and its length and digest are those that it states.
    """

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                fs, name = open_folder(path)
                with fs.open_input_file(name) as file:
                    found = record_ranges(file)
                if found:
                    yield pd.DataFrame({"path": path, "at": [a for a, _ in found], "length": [n for _, n in found]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [*(f.split()[0] for f in RECORDS.split(", ")), "payload"]
        for batch in batches:
            for path, at, length in batch.itertuples(index=False):
                fs, name = open_folder(path)
                with fs.open_input_file(name) as file:
                    rows, held = [], 0
                    for fields, block in warc_records(file, at, length):
                        rows.append(_record(fields, block) if payloads else _record(fields, block)[:-1])
                        held += len(block) * payloads
                        if held > 4 * RANGE_BYTES:
                            yield pd.DataFrame(rows, columns=names[: len(rows[0])])
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=names[: len(rows[0])])

    ranges = staged(archives.select("path").mapInPandas(locate, "path string, at long, length long"), "record-ranges")
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, (ranges.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES)
    return ranges.repartition(tasks, "path", "at").mapInPandas(read, RECORDS + ", payload binary" * payloads)
