"""Main text of pages, on rows made up here."""

from __future__ import annotations

from campaignflow.llm.main_text import extract_main_text

# Made-up pages: (html, expected text).
PAGES = [
    (None, ""), ("", ""), ("plain text &amp; more", "plain text & more"),
    ("<script>var t='</p>';</script><article><h1>A  title</h1><p>One &eacute;\n two<br>three<p>Next <b>bo</b>ld</article><footer>foot words here</footer>",
     "A title\nOne é two three\nNext bold"),
    ("<body><nav><a href='/'>Home</a></nav><div class='content'><p>" + "word " * 30 + "</p><div class='ad'>Buy this now</div>"
     "<ul><li>first</li><li>second</li></ul><form>Your mail</form></div><div id='comments'><p>" + "I agree with that. " * 20 + "</p></div></body>",
     ("word " * 30).strip() + "\nfirst\nsecond"),
    ("<article><p>x" + "y" * 200_000 + "</p></article>", "x" + "y" * 200_000), ("<p>unclosed <b", "unclosed"), ("<<>><!-- never closed <p>a</p>", "<<>>"),
]


def test_main_text(spark):
    rows = [(i, "u", page, "clash", 1) for i, (page, _) in enumerate(PAGES)]
    pages = spark.createDataFrame([*rows, rows[3], (None, None, PAGES[3][0], None, None)], "page_id bigint, url string, html string, text string, n_chars int")
    found = extract_main_text(pages).collect()
    assert len(found) == len(PAGES) + 2
    for r in found:
        expected = PAGES[3 if r.page_id is None else r.page_id][1]
        assert (r.text, r.n_chars) == (expected, len(expected)), r.page_id
    assert extract_main_text(pages.limit(0)).count() == 0
