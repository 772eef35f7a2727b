import io

import pyarrow as pa
import zstandard

from mediaflow.llm.storage import open_file
from mediaflow.llm.warc_bundles import Bundle, BundleWriter, parse_record, payload_digest, read_bundles, write_bundles


def test_pages_come_back(spark):
    rows = [(1, "http://a/\r\nX: y", "<p>é</p>"), (2, None, None), (3, "http://b", ""), (4, "http://c", "<p>é</p>"), (5, "u", "long " * 900_000),
            (None, "n", "<p>é</p>"), (6, "v", "end\r\n\r\nWARC/1.1"), (6, "v", "end\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, frame int")
    index = write_bundles(pages)
    found = {r.id: r for r in read_bundles(index).collect()}
    assert index.count() == read_bundles(index).count() == len(rows)
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 4), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None),
        6: ("response", None), None: ("response", None)}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), payload_digest(payload))
        assert found[page_id].payload is None or bytes(found[page_id].payload) == payload
    for r in index.collect():  # each record alone, by its frame and offset
        with open_file(r.path) as file:
            headers, _, end = parse_record(Bundle(file).frame(r.frame), r.offset)
        assert headers["WARC-Record-ID"] == f"<urn:page:{'' if r.id is None else r.id}>" and end - r.offset == r.length
    assert write_bundles(pages.limit(0)).count() == 0


def test_any_reader_can_decompress_a_bundle():
    out = io.BytesIO()
    out.close = lambda: None
    writer = BundleWriter(out, frame_bytes=10)
    assert [writer.add(b"12345678"), writer.add(b"ab"), writer.add(b"c")] == [(0, 0), (0, 8), (1, 0)]
    writer.close()
    data = out.getvalue()
    assert zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read() == b"12345678abc"
    assert Bundle(pa.BufferReader(data)).frame(1) == b"c"
