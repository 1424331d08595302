import base64
import gzip
import hashlib

import pytest

from idstitch.llm import warc


def _pages(spark):
    rows = [
        (5, "http://a.example/ü?q=1", "<p>one</p>"), (2, "http://b.example/", "<p>one</p>"), (3, None, None),
        (4, "http://d.example/\nX: y", ""), (9, "http://e.example/", "é\r\n\r\n" * 50_000), (10, "http://f.example/", "\0"),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string"), rows


@pytest.fixture()
def archive(spark, scratch):
    pages, rows = _pages(spark)
    warc.write_pages(pages.repartition(3), f"{scratch}/a")
    return f"{scratch}/a", rows


def test_round_trip(spark, archive):
    path, rows = archive
    out = {r.record_id: r for r in warc.read_warc(spark, path, verify=True).where("record_type != 'warcinfo'").collect()}
    assert len(out) == len(rows)
    firsts = {}
    for page, _, html in sorted(rows):
        data = (html or "").encode()
        r = out[f"urn:page:{page}"]
        first = firsts.setdefault(data, page)
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        if first == page:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"urn:page:{first}", None)


def test_header_filters_are_pushed_down(spark, archive):
    records = warc.read_warc(spark, archive[0], payload=False)
    found = records.where("record_type = 'response' and target_uri like 'http://b%'").collect()
    assert [(r.record_id, r.payload) for r in found] == [("urn:page:2", None)]
    reader = warc.WarcReader({"path": archive[0]})
    wanted = warc.EqualTo(("record_type",), "revisit")
    assert list(reader.pushFilters([wanted])) == []
    assert sorted(r[0] for p in reader.partitions() for r in reader.read(p)) == ["urn:page:4", "urn:page:5"]


def test_other_archives(spark, archive, scratch):
    """The same records uncompressed, and as ordinary gzip members without lengths."""
    import os

    whole = warc.read_warc(spark, archive[0]).where("record_type != 'warcinfo'").collect()
    os.makedirs(f"{scratch}/plain")
    os.makedirs(f"{scratch}/gz")
    for name in os.listdir(archive[0]):
        data = gzip.open(f"{archive[0]}/{name}").read()
        with open(f"{scratch}/plain/{name[:-3]}", "wb") as out:
            out.write(data)
        with open(f"{scratch}/gz/{name}", "wb") as out:
            for record in data.split(b"WARC/1.1\r\n")[1:]:
                out.write(gzip.compress(b"WARC/1.1\r\n" + record))
    for kind in ("plain", "gz"):
        for payload in (True, False):
            found = warc.read_warc(spark, f"{scratch}/{kind}", payload=payload).where("record_type != 'warcinfo'").collect()
            assert sorted(r[:6] for r in found) == sorted((r[:6] for r in whole)) or not payload
            assert len(found) == len(whole)


def test_no_pages(spark, scratch):
    warc.write_pages(_pages(spark)[0].where("false"), f"{scratch}/none")
    assert warc.read_warc(spark, f"{scratch}/none").where("record_type = 'response'").count() == 0
