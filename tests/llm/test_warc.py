"""WARC archives: exact round trip, revisits and byte-range reads, on pages made up for the tests."""

import gzip
import hashlib

import pytest

from georisk.llm import warc
from georisk.llm.warc import read_records, write_archive

LONG, HEAVY = "<p>twice</p>" * 20, "x" * 99
PAGES = [(9, "http://a.example/1", LONG), (3, "http://a.example/é x\r\nWARC-Type: none", LONG), (12, None, LONG), (4, "u", HEAVY),
         (5, "u", HEAVY), (6, "u", None), (7, "u", ""), (8, "u", "É\r\n\r\nWARC/1.1\r\n" * 9), (3, "http://again", LONG),
         (20, "u", "<b>" * 400_000), (21, "u", "y" * 100), (22, "v", "y" * 100)]


@pytest.fixture()
def pages(spark):
    rows = [(i, u, None if h is None else h.encode(), "other") for i, u, h in PAGES]
    return spark.createDataFrame(rows, "record_id long, url string, payload binary, length string").repartition(3)


def test_every_page_comes_back(pages, tmp_path):
    folder = f"file:{tmp_path}/archive"
    index = write_archive(pages, folder)
    got = read_records(index, folder).collect()
    original = {LONG: 3, "y" * 100: 21}
    expected = []
    for i, _, html in PAGES:
        data = (html or "").encode()
        first = original.get(html, i)
        expected.append((i, "response" if first == i else "revisit", None if first == i else first, len(data),
                         hashlib.sha256(data).hexdigest(), data if first == i else None))
    found = [(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
              None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {r.url for r in index.collect()} == {u for _, u, _ in PAGES}


def test_only_selected_ranges_are_read(pages, tmp_path, monkeypatch):
    folder = str(tmp_path / "archive")
    index = write_archive(pages.coalesce(1), folder)
    some = index.where("record_id in (4, 8, 22)")
    assert sorted(r.record_id for r in read_records(some, folder).collect()) == [4, 8, 22]
    rows = index.toPandas().sort_values("offset")
    reads = []

    class Source:
        def __init__(self, file):
            self.file = file

        def seek(self, at):
            self.file.seek(at)

        def read(self, n):
            reads.append(n)
            return self.file.read(n)

    class System:
        def open_input_file(self, path):
            return Source(open(path, "rb"))

    monkeypatch.setattr(warc, "_open", lambda path: (System(), path))
    assert sum(len(f) for f in warc._read_ranges([rows], f"{folder}/files")) == len(PAGES)
    assert reads == [rows["length"].sum()]
    monkeypatch.setattr(warc, "MAX_GAP", -1)
    reads.clear()
    assert sum(len(f) for f in warc._read_ranges([rows], f"{folder}/files")) == len(PAGES) == len(reads)


def test_files_are_plain_warc(pages, tmp_path):
    write_archive(pages, str(tmp_path / "archive"))
    texts = [gzip.decompress(f.read_bytes()) for f in (tmp_path / "archive" / "files").iterdir()]
    assert all(t.startswith(b"WARC/1.1\r\n") and t.endswith(b"\r\n\r\n") for t in texts)
    assert not any(b"\r\nWARC-Type: none" in t for t in texts)


def test_a_damaged_record_is_an_error():
    record = warc.warc_record(1, None, b"text", "0" * 64, None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc.parse_record(record)


def test_no_pages(pages, tmp_path):
    folder = str(tmp_path / "archive")
    assert read_records(write_archive(pages.limit(0), folder), folder).count() == 0
