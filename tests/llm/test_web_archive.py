import base64
import gzip
import hashlib

import pytest

from urbansense.llm.web_archive import chunked, parse, read_archives, unchunked, write_archives


@pytest.mark.parametrize("least", [0, 20])
def test_pages_come_back(spark, tmp_path, least):
    pages = [(5, "http://a/ b\r\nx: y", "WARC/1.0\r\n\r\n" * 40), (3, None, None), (9, "u", ""), (4, "u", "é" * 50_000), (2, "u", "é" * 50_000), (7, "u", "\r\n"), (8, "u", "\r\n")]
    pages += [(k, "u", f"<p>{k}</p>" * k * 30) for k in range(100, 130)] + [(120, "u", "<p>120</p>" * 3600)]
    nameless = ["no id", "no id", "long " * 400]
    frame = spark.createDataFrame([*pages, *((None, "u", html) for html in nameless)], "page_id long, url string, html string").repartition(3)
    write_archives(frame, folder := str(tmp_path / "archives"), least_revisit=least, segment_bytes=700)
    found = read_archives(spark, folder).collect()
    assert sorted(bytes(row.payload).decode() for row in found if row.id is None) == sorted(nameless)
    found = [row for row in found if row.id is not None]
    assert len(found) == len(pages)
    texts = {page: (html or "").encode() for page, _, html in pages}
    for row in found:
        text = texts[int(row.id)]
        first = min(page for page in texts if texts[page] == text)
        revisit = len(text) >= least and first != int(row.id)
        assert (row.record_type, row.refers_to) == (("revisit", str(first)) if revisit else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(text), base64.b32encode(hashlib.sha1(text).digest()).decode())
        assert row.payload is None if revisit else bytes(row.payload) == text


def test_framing_and_damage(spark, tmp_path):
    assert unchunked(chunked(b"")) == b"" and unchunked(chunked(b"ab\r\n" * 9000)) == b"ab\r\n" * 9000
    with pytest.raises(ValueError):
        unchunked(b"ff\r\nabc\r\n0\r\n\r\n")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder := str(tmp_path / "none"))
    assert read_archives(spark, folder).count() == 0
    write_archives(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), str(tmp_path / "one"))
    (file,) = [f for f in (tmp_path / "one").glob("part*") if f.stat().st_size > 40]
    ((fields, _),) = parse(gzip.open(file))
    assert fields["warc-type"] == "response" and fields["warc-target-uri"] == "u"
