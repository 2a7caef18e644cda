"""The pages and headers here are made up for the tests."""

import gzip
import time
from base64 import b32encode
from hashlib import sha1

from pairwatch.llm import warc

HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Note: a\r\n\r\n"
PAGE = ('<html><head><title>A &amp;\n B</title><script>var t="</p>"</script><style>p{}</style></head><body><p>caf\xe9 <b>au</b>\nlait'
        '<br>1 &lt; 2<!-- no --><div title="a>b">end</div></p><!-- open').encode("latin-1")
RESPONSES = [(HEAD + PAGE, "http://a/"), (None, None), (b"", "x"), (b"no head, a < b", "x\r\ny"), (b"A: b\r\n\r\n" + b"<p>word </p>" * 50_000, "long"),
             (b"S\r\nContent-Type: text/html; charset=nonsense\r\n\r\nhi \xff", "u")]


def test_records_keep_links_headers_digests_and_text(spark, tmp_path):
    rows = [(f"<urn:{i}>", uri, "2024-01-01T00:00:00Z", r, "kept", i) for i, (r, uri) in enumerate(RESPONSES)]
    table = spark.createDataFrame(rows, "record_id string, target_uri string, date string, response binary, block string, n int")
    records = warc.derivatives(table)
    found = {(r.n, r.warc_type): r for r in records.collect()}
    assert len(found) == 2 * len(rows)
    for i in range(len(rows)):
        metadata, text = found[i, "metadata"], found[i, "conversion"]
        assert metadata.refers_to == text.refers_to == f"<urn:{i}>" and metadata.concurrent_to == text.record_id
        for r in (metadata, text):
            assert r.block_digest == "sha1:" + b32encode(sha1(r.block.encode()).digest()).decode()
    source = "sha1:" + b32encode(sha1(PAGE).digest()).decode()
    assert found[0, "metadata"].block.split("\r\n") == [
        "http-status: HTTP/1.1 200 OK", "http-header: Content-Type: text/html; charset=latin-1", "http-header: X-Note: a",
        f"payload-digest: {source}", "title: A & B", ""]
    assert found[0, "conversion"].source_digest == source
    assert [found[i, "conversion"].block for i in (0, 1, 2, 3, 5)] == ["café au lait\n1 < 2\nend", "", "", "no head, a < b", "hi �"]
    assert found[4, "conversion"].block.count("word") == 50_000

    warc.write_warc(records, str(tmp_path / "out"))
    data = b"".join(gzip.decompress(p.read_bytes()) for p in sorted((tmp_path / "out").glob("*.gz")))
    blocks = []
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        blocks.append((fields["WARC-Record-ID"], data[:size].decode()))
        assert data[size:size + 4] == b"\r\n\r\n"
        data = data[size + 4:]
    assert sorted(blocks) == sorted((r.record_id, r.block) for r in found.values())
    assert warc.derivatives(table.limit(0)).count() == 0


def test_titles_take_time_in_proportion_to_the_page():
    for part in ("<title>", "<title ", "<title>a</title", "<TITLE x>"):
        start = time.process_time()
        assert warc.page_title(part * (1_000_000 // len(part))) == ""
        assert time.process_time() - start < 1
    assert warc.page_title("<titles><title lang='x'>a &amp; b</title ><title>c</title>") == "a & b"
