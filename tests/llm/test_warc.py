"""Archives: exact round trip of every payload, revisits of repeated ones."""

import hashlib
import struct

from shopstream.llm import warc


def test_pages_come_back(spark, tmp_path):
    long, other = "<p>é repeated page</p>" * 80, "<p>other</p>" * 100
    pages = [(i, f"http://host.example/{i}", f"<html>page {i} " + "text " * (i % 400)) for i in range(300)]
    pages += [(1000 + i, "http://host.example/a b\r\nX: 1", long) for i in range(5)]
    pages += [(2000, None, other), (2001, "u", other), (2001, "u", other), (2002, "u", None), (2003, "u", ""),
              (None, "u", other), (None, "v", "no id"), (None, None, long[:-1]), (None, "w", long[:-1]), (2004, "u", "tiny"), (2005, "u", "tiny"), (2006, "u", "x\r\n\r\ny" * 50000)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    archives = warc.write_archives(df, str(tmp_path / "run"))
    (tmp_path / "run" / "leftover.warc.zst").write_bytes(b"from a lost executor")
    found = warc.read_archives(archives, str(tmp_path / "run")).collect()
    payloads = [(p, (html or "").encode()) for p, _, html in pages]
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in found) == \
        sorted((str(p), len(b), hashlib.sha1(b).hexdigest()) for p, b in payloads)
    assert sorted(bytes(r.payload) for r in found if r.page_id is None and r.payload) == \
        sorted([b"no id", long[:-1].encode(), long[:-1].encode()])
    full = {r.page_id: r.payload for r in found if r.record_type == "response"}
    refers = {r.page_id: r.refers_to for r in found if r.record_type == "revisit"}
    assert refers == {**{1000 + i: 1004 for i in range(4)}, 2000: 2001, None: 2001}
    assert all(bytes(full[refers.get(p, p)]) == b for p, b in payloads if p is not None)
    empty = warc.write_archives(df.limit(0), str(tmp_path / "none"))
    assert empty.count() == 0 and warc.read_archives(empty, str(tmp_path / "none")).count() == 0


def test_archive_layout():
    records = [warc.write_record(i, "http://h.example", b"<p>some words</p>" * i, "0" * 40, None) for i in range(1, 300)]
    data = warc.write_archive(records)
    frame, size = struct.unpack_from("<II", data)
    assert frame == 0x184D2A5D and size > 0
    assert list(warc.read_archive(data)) == records
    assert list(warc.read_archive(warc.write_archive(records[:1]))) == records[:1]


def test_folders_lie_where_spark_looks_for_them(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert warc.spark_uri(spark, "/a/b") == warc.spark_uri(spark, "file:/a/b") == "file:///a/b"
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://shared/")
    conf.set("fs.viewfs.mounttable.shared.link./a", "file:///tmp")
    try:
        assert warc.spark_uri(spark, "/a/b") == "viewfs://shared/a/b"
    finally:
        conf.set("fs.defaultFS", before)
