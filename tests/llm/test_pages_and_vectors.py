"""Web page extraction, archives and vector search, on made-up pages and vectors."""

import io

import numpy as np
import pytest

from lockstep.llm import extraction, neighbours, warc
from lockstep.llm.linking import store


@pytest.fixture(scope="module")
def trees():
    body = "".join(f"<p>A paragraph number {i} with several plain words, and then some more.</p>" for i in range(6))
    return extraction.fit_trees([f"<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Title</h1>{body}</article><footer>(c) us</footer></body></html>"])


def test_main_text_without_what_surrounds_it(trees):
    text = [f"This is sentence {i} of the story, which goes on for a while, and ends here." for i in range(8)]
    page = (f"<html><head><title>No</title><style>p {{}}</style></head><body><div class='menu'><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></div>"
            f"<div class='cookie-notice'><p>We use cookies.</p></div><div class='content'><p>{text[0]} &amp; <b>more</b>\n text</p>" + "".join(f"<p>{t}" for t in text[1:]) +
            "</div><div class='comments'><div class='comment'><p>Nice one!</p></div></div><div id='footer'><p>Copyright</p></div><script>var a = '</p>';</script>")
    assert extraction.main_texts([page, "", "<p", "<a '" * 5000], trees)[0] == "\n".join([text[0] + " & more text", *text[1:]])


def test_long_attributes_are_not_text():
    value = "<p>Not text.</p>" * 1000
    for page in (f"<div data-x='{value}' class='story'>Text.</div>", f'<div title=">"><iframe srcdoc="{value}">No</iframe>Text.</div>'):
        elements, blocks = extraction.parse(page)
        assert [e.tag for e in elements] == ["", "div"] and blocks == ["Text."]
    assert extraction.parse("1 < 2 <b 'x>and</b> 3")[1] == ["1 < 2 and 3"]
    for part in ("<a '", "<a \"'", "<a '\"<", "<a x='>\" "):
        extraction.parse(part * 100_000)  # would not end if it took more than linear time


def test_long_declarations_are_not_text():
    for page in ("Text.<!DOCTYPE " + "x" * 9000 + ">", "Text.<?xml " + "y" * 9000, "<![CDATA[" + "z" * 9000 + ">Text."):
        assert extraction.parse(page)[1] == ["Text."]


def test_extraction_takes_null_and_empty_pages(spark, trees):
    pages = spark.createDataFrame([(1, None, None, 1), (2, "u", "", 1), (None, "u", "<br>", 1)], "page_id long, url string, html string, text int")
    assert [r.text for r in extraction.extract(pages, trees).collect()] == ["", "", ""]
    assert extraction.extract(pages.limit(0), trees).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>é</p>" * 50
    pages = spark.createDataFrame([(1, "http://a", long), (2, "http://b", long), (3, None, "short"), (4, "u", "short"), (5, "u", None)], "page_id long, url string, html string")
    files = store(warc.write_archives(pages, f"file://{tmp_path}/archives"), "files")
    rows = {r.headers["page-id"]: r for r in warc.read_archives(files).collect()}
    assert {k: r.headers["warc-type"] for k, r in rows.items()} == {"1": "response", "2": "revisit", "3": "response", "4": "response", "5": "response"}
    assert rows["1"].payload == long.encode() and rows["2"].headers["refers-to-page-id"] == "1" and rows["5"].payload == b""


def test_pages_with_very_long_urls_are_read_back():
    import gzip
    import hashlib
    body = b"made-up page"
    records = [warc.encode_record("response", str(i), "http://a/" + "b" * n, body, hashlib.sha256(body).hexdigest()) for i, n in enumerate((5, 3 << 20, 5))]
    for archive in (b"".join(records), b"".join(map(gzip.decompress, records))):
        found = list(warc.salvage(io.BytesIO(archive)))
        assert [(x.headers["page-id"], x.payload) for x in found] == [(i, body) for i in "012"]


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_record_it_is_in(packed):
    import hashlib
    import zlib
    bodies = [f"page {i} ".encode() * 200 for i in range(6)]
    records = [warc.encode_record("response", str(i), "u", b, hashlib.sha256(b).hexdigest()) for i, b in enumerate(bodies)]
    records = records if packed else [zlib.decompress(r, 31) for r in records]
    damaged = bytearray(b"".join(records))
    start = [sum(map(len, records[:i])) for i in range(7)]
    damaged[start[2] + len(records[2]) // 2] ^= 0xFF
    found = list(warc.salvage(io.BytesIO(bytes(damaged[:start[6] - 9]))))
    assert [x.headers["page-id"] for x in found if isinstance(x, warc.Record)] == ["0", "1", "3", "4"]
    assert [(x.start, x.end) for x in found if isinstance(x, warc.Gap)] == [(start[2], start[3]), (start[5], start[6] - 9)]


def test_an_archive_compressed_as_a_whole_gives_all_its_records():
    # Made-up pages, one of them deliberately corrupted.
    import gzip
    import hashlib
    bodies = [np.random.default_rng(i).bytes(300_000) for i in range(9)]
    records = [gzip.decompress(warc.encode_record("response", str(i), "u", b, hashlib.sha256(b).hexdigest())) for i, b in enumerate(bodies)]
    found = list(warc.salvage(io.BytesIO(gzip.compress(b"".join(records)) + gzip.compress(records[0]))))
    assert [x.payload for x in found] == [*bodies, bodies[0]]
    records[4] = records[4][:-9] + b"changed!!"
    found = list(warc.salvage(io.BytesIO(gzip.compress(b"".join(records)))))
    assert [x.headers["page-id"] if isinstance(x, warc.Record) else "gap" for x in found] == [*"0123", "gap", *"5678"]


def test_neighbours_agree_with_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (3, x[3].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), 5, block_rows=600, block_queries=8).collect()
    hits = 0
    for q in range(0, 1500, 100):
        score = x @ x[q]
        score[q] = -np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert len(own) == 5 and [r.score for r in own] == pytest.approx([score[r.vec_id] for r in own]) and own == sorted(own, key=lambda r: (-r.score, r.vec_id))
        hits += len({r.vec_id for r in own} & set(np.argsort(-score)[:5].tolist()))
    assert hits >= 0.9 * 75 and {r.query_id for r in found} == set(range(0, 1500, 100))
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
