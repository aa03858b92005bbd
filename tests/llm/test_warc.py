"""Archives give back every page, and any Zstandard reader can read them."""

import base64
import glob
import hashlib
import random
import struct

import zstandard

from vectorlane.llm import warc


def made_up_pages(n):
    rng = random.Random(8)
    page = lambda: "<html><body class='x'>" + "".join(f"<p>{rng.random()} é漢</p>" for _ in range(rng.randint(1, 30))) + "</body></html>"
    html = [page() for _ in range(n)]
    return [(i, f"http://a.example/{i}", html[rng.randrange(n // 2)] if i % 3 == 0 else html[i]) for i in range(n)]


def check(spark, path, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, path)
    found = warc.read_archives(spark, path).collect()
    assert len(found) == len(rows)
    payloads = {i: (h or "").encode() for i, _, h in rows}
    first = {}
    for i, p in sorted((i, p) for i, p in payloads.items() if i is not None):
        first.setdefault(p, i)
    for r in found:
        p = payloads[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode())
        if first.get(p, r.page_id) == r.page_id:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, p)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", first[p], None)


def test_round_trip_with_dictionary(spark, workdir):
    check(spark, f"{workdir}/a", made_up_pages(300))
    for name in glob.glob(f"{workdir}/a/part-*"):
        data = open(name, "rb").read()
        assert data[:4] == warc.DICTIONARY_FRAME
        size = struct.unpack("<I", data[4:8])[0]
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        assert reader.stream_reader(data, read_across_frames=True).read().startswith(b"WARC/1.1\r\n")


def test_archives_have_a_bounded_size(spark, workdir):
    pages = spark.createDataFrame(made_up_pages(300), "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{workdir}/d", archive_bytes=20_000)
    archives = [open(name, "rb").read() for name in glob.glob(f"{workdir}/d/part-*")]
    assert len(archives) > 2
    assert all(data[:4] == warc.DICTIONARY_FRAME and len(data) < 30_000 + warc.DICTIONARY_BYTES for data in archives)
    assert sorted(row.page_id for row in warc.read_archives(spark, f"{workdir}/d").collect()) == list(range(300))


def test_odd_pages(spark, workdir):
    check(spark, f"{workdir}/b", [(4, None, None), (2, "x\ny", ""), (2, "x", ""), (None, "u", "text"), (9, "u", "text")])
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(empty, f"{workdir}/c")
    assert warc.read_archives(spark, f"{workdir}/c").count() == 0
