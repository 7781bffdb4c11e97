import gzip
import hashlib
import io

import pytest

from loanflow.llm.main_text import extract_main_text, main_text
from loanflow.llm.warc import read_archives, read_records, record_bytes, write_archives

PROSE = "This is a sentence, with a comma, of an article that is long enough to count as prose for a reader. "


# Pages made up for the tests.
@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav><a href=x>Home</a></nav>", ""), ("plain  words &amp; more", "plain words & more"),
    ("<body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>Ti<b>tle</b></h1><p><b>One<br>two<p>Three</article>"
     "<footer>&copy; me</footer>", "Title One two Three"),
    ("<script>var t='</p>';</script><div id='sidebar'>Side</div><div class='post-content'><p>" + PROSE + "</p><p>Short.</p>"
     "<ul><li>A<li>B</ul></div><div class='comments'><p>" + PROSE * 3 + "</p></div>", PROSE + "Short. A B"),
    ("<article><section><p>" + PROSE * 2 + "</p></section><section><p>End.</p></section><form>Mail</form></article>",
     PROSE * 2 + "End."),
    ("<div><h1>Head</h1><p>" + PROSE + "</p></div></div></p><p>x", "Head " + PROSE.strip()),
    *((f"<{tag}><div class=sidebar>Side</div><div><p>" + PROSE * 3 + "</p></div><form>Mail</form></div></form><p>Imprint</p>", PROSE * 3)
      for tag in ("div class='content has-sidebar'", "div class=with-menu", "div id=no-comments", "form id=page")),
    ("<div class=has-header><main><p>Short.</p></main></div><div class=comments><p>" + PROSE * 3 + "</p></div>", "Short."),
    ("<div class=ad>" + PROSE + "</div><article><p>Short.</p></article>", "Short."),
    *(("<div class=menu>Home</div><div class=page>" + "".join(f"{a}<p>{PROSE * n}{i}</p>{b}" for i, n in enumerate(sizes)) + "</div><ul><li><a>Next</a></ul>"
       "<div class=comments><p>" + PROSE * 9 + "</p></div>", " ".join(f"{PROSE * n}{i}" for i, n in enumerate(sizes)))
      for a, b in (("<div>", "</div>"), ("<div class=row><div class=cell>", "</div></div>"), ("<div><div><div>", "</div></div></div>"))
      for sizes in ((2, 3, 2, 2), (1, 4, 2, 1))),
    ("<div class=row><div><p>Short.</p></div></div><div class=row><div><p>" + PROSE * 9 + "</p></div></div>", "Short. " + PROSE * 9),
    ("<div>" * 3000 + "<p>deep, deep, text", "deep, deep, text"),
])
def test_main_text(html, text):
    assert main_text(html).startswith(text.strip()) if html and html.endswith("x") else main_text(html) == text.strip()


def test_extract_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é é"), (1, "u", "<p>é é"), (None, None, None)],
                                  "page_id long, url string, html string").selectExpr("*", "1 as text")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == [
        (1, "u", "é é", 3), (1, "u", "é é", 3), (None, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    rows = [(i, f"http://example.com/{i}\r\nX: 1", t) for i, t in enumerate(
        ["é" * 500, "é" * 500, "é" * 499, "é" * 499, None, "", "z" * 200_000, "é" * 500])] + [(None, None, "é" * 500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = {r.page_id: r for r in read_archives(write_archives(pages, str(tmp_path / "warc"))).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        revisit = page_id in (0, 1, None)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload
    assert read_archives(write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_damage_is_noticed():
    good = record_bytes(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert [r.payload for r in read_records(io.BytesIO(good * 3))] == [b"payload"] * 3
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(good[:-20])))
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(gzip.compress(gzip.decompress(good).replace(b"payload", b"paylaod")))))
