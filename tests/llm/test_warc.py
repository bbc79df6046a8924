import hashlib
from base64 import b32encode

import pytest
import zstandard

from stockyard.llm import warc

PAGES = "page_id long, url string, html string, digest string"


@pytest.fixture
def pages(spark, scratch):
    rows = [(i, f"http://example.org/{i}", f"<p>{i % 7} déjà {'x' * (i % 7)}</p>" * 40, "clash") for i in range(200)]
    # made-up odd pages: no html, no url, an address with a line break, repeated rows, no id
    rows += [(300, None, None, None), (301, "a\r\nb: c", "", None), (302, "u", "z" * 3_000_000, None), (302, "u", "z" * 3_000_000, None), (None, "u", "<p>", None)]
    spark.createDataFrame(rows, PAGES).repartition(3).write.parquet(f"{scratch}/pages")
    return spark.read.parquet(f"{scratch}/pages")


def test_round_trip(pages, scratch):
    written = warc.write_archives(pages, f"{scratch}/archives").collect()
    assert sum(r.records for r in written) == pages.count()
    spark = pages.sparkSession
    out = warc.read_archives(spark.createDataFrame(written)).collect()
    want = {}
    for r in pages.collect():
        want.setdefault((r.html or "").encode(), []).append(r.page_id)
    assert sorted(str(r.page_id) for r in out) == sorted(str(r.page_id) for r in pages.collect())
    for payload, ids in want.items():
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        own = [r for r in out if r.payload_digest == digest]
        least = min((i for i in ids if i is not None), default=None)
        assert len(own) == len(ids) and all(r.payload_bytes == len(payload) for r in own)
        (response,) = [r for r in own if r.record_type == "response"]
        assert response.page_id == least and bytes(response.payload) == payload and response.refers_to is None
        assert all(r.refers_to == least and r.payload is None for r in own if r.record_type == "revisit")


def test_small_payloads_are_never_revisits(pages, scratch):
    archives = warc.write_archives(pages, f"{scratch}/archives", least_bytes=1000)
    rows = warc.read_archives(archives).collect()
    assert {r.record_type for r in rows if r.payload_bytes < 1000} == {"response"}
    assert sum(r.record_type == "revisit" for r in rows) > 0
    assert warc.write_archives(pages.limit(0), f"{scratch}/none").count() == 0


def test_each_record_is_a_frame_of_its_own(pages, scratch):
    path = warc.write_archives(pages.where("page_id < 200"), f"{scratch}/archives").first().path
    data = open(path.removeprefix("file:"), "rb").read()
    size = int.from_bytes(data[4:8], "little")
    assert int.from_bytes(data[:4], "little") == 0x184D2A5D
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
    frame = reader.decompressobj()
    record = frame.decompress(data[8 + size :])
    assert record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC/1.1") == 1 and frame.unused_data[:4] == b"\x28\xb5\x2f\xfd"
