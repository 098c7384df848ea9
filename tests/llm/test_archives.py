"""Web archives in ZIP files: written, read back, and made by others."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import zipfile

import pyarrow.fs
import pytest

from lexicount.llm import archives, jobs


def sha1(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pages_come_back(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {name}")
    pages = [(r["page_id"], r["html"] or "") for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    last = {}
    for page_id, html in pages:
        last[html] = max(page_id, last.get(html, page_id))
    expected = [(p, len(h.encode()), sha1(h), *(("response", None) if last[h] == p else ("revisit", last[h]))) for p, h in pages]
    assert sorted(map(tuple, jobs.archive_pages(spark, folder).collect()), key=str) == sorted(expected, key=str)


def test_odd_pages(spark, tmp_path):
    rows = [(1, "http://a b", "x"), (1, "http://a b", "x"), (2, None, "x"), (None, "u", "x"), (3, "u", None), (4, "u", ""),
            (5, "u", "WARC/1.1\r\n\r\n" * 3), (6, "u", "ä" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, record_id string")
    written = archives.write_archives(archives.with_originals(pages), str(tmp_path), archive_bytes=1000)
    found = archives.read_archives(written).collect()
    assert len(found) == len(rows) == written.agg({"n_records": "sum"}).first()[0]
    assert sorted(r["record_type"] for r in found) == ["response"] * 4 + ["revisit"] * 4
    ids = {r["record_id"] for r in found}
    assert len(ids) == len(rows) and {r["refers_to"] for r in found} - ids == {None}
    assert {bytes(r["payload"]).decode() for r in found if r["record_type"] == "response"} == {"x", "", rows[6][2], rows[7][2]}
    none = archives.write_archives(archives.with_originals(pages.limit(0)), f"{tmp_path}/none")
    assert archives.read_archives(none).count() == 0


@pytest.mark.parametrize("wide", [False, True])
@pytest.mark.parametrize("indexed", [False, True])
def test_archives_made_by_others(spark, tmp_path, monkeypatch, wide, indexed):
    """Plain and compressed WARC members, a long comment that looks like a
    directory, and ZIP64 fields forced by lowered limits."""
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    made = [archives.warc_record(f"urn:{i}", "u", b"page %d" % i, None, "2026-01-01T00:00:00Z")[0] for i in range(6)]
    packed = [gzip.compress(r) for r in made[:3]]
    with zipfile.ZipFile(f"{tmp_path}/a.wacz", "w") as out:
        out.writestr("archive/one.warc.gz", b"".join(packed))
        out.writestr("archive/two.warc", b"".join(made[3:]))
        if indexed:  # the second record is not listed, so nobody reads it
            places = [(0, len(packed[0])), (len(packed[0]) + len(packed[1]), len(packed[2]))]
            lines = "".join(f'u 2026 {{"filename": "one.warc.gz", "offset": "{a}", "length": "{n}"}}\n' for a, n in places)
            out.writestr("indexes/index.cdx.gz", gzip.compress(lines.encode()), zipfile.ZIP_DEFLATED)
        out.comment = b"PK\x05\x06" + b"-" * 40
    found = archives.read_archives(spark.createDataFrame([(f"{tmp_path}/a.wacz",)], "path string")).collect()
    expected = {0, 2, 3, 4, 5} if indexed else set(range(6))
    assert {(r["record_id"], bytes(r["payload"])) for r in found} == {(f"urn:{i}", b"page %d" % i) for i in expected}
    assert all(r["payload_digest"] == sha1(bytes(r["payload"]).decode()) for r in found)
    with pyarrow.fs.LocalFileSystem().open_input_file(f"{tmp_path}/a.wacz") as file:
        members = archives.stored_members(file)
        method, at, size = members["archive/two.warc"]
        assert (method, file.read_at(size, at)) == (0, b"".join(made[3:]))
