"""Text extraction on small pages. All pages here are made up for the test."""

from cidspark.llm.pages import extract_text, text_blocks

MENU = "home products prices about us contact the team and imprint"


def texts(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    return [(r.page_id, r.text, r.n_chars) for r in extract_text(df).collect()]


def test_article_without_furniture(spark):
    page = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body class='ad-free'><header>Site</header>"
        "<nav><ul><li>a</li></ul></nav><!-- <p>no</p> --><div class='top ad'>Buy <div>now</div></div><article><h1>A &amp; B</h1><p>one\n  <b>t</b>wo<br>3 &lt; 4<p>next &eacute;"
        "<aside>x</aside><div id=comments><p>first!</p></div></article><form>q</form><footer>&copy; me</footer></body></html>"
    )
    text = "A & B\none two 3 < 4\nnext é"
    assert texts(spark, [(1, "http://a.b/c", page)]) == [(1, text, len(text))]


def test_repeated_runs_are_removed_from_open_text_only(spark):
    rows = [(k, "http://h.x/" + str(k), f"<div>{MENU}</div><p>{k} is what only this page says</p>") for k in range(3)]
    rows += [(9, "http://other.x/", f"<div>{MENU}</div>"), (10, "http://h.x/a", f"<article><p>{MENU}</p></article>"), (11, "http://solo.x/", f"<p>{MENU}"), (11, "http://solo.x/", f"<p>{MENU}")]
    got = [t for _, t, _ in sorted(texts(spark, rows))]
    assert got == [f"{k} is what only this page says" for k in range(3)] + [MENU] * 4


def test_copies_of_a_page_keep_their_text(spark):
    page = f"<div>{MENU}</div><p>one story that is long enough to hold several runs of words</p>"
    text = f"{MENU}\none story that is long enough to hold several runs of words"
    rows = [(1, "http://h.x/a", page), (2, "http://h.x/a?utm_source=mail", page.replace("<p>", "<p id=print>")), (3, None, page), (4, None, page)]
    assert [t for _, t, _ in texts(spark, rows)] == [text] * 4
    other = (5, "http://h.x/b", f"<div>{MENU}</div><p>another page</p>")
    assert [t for _, t, _ in sorted(texts(spark, [*rows[:2], other]))] == [text.split("\n")[1]] * 2 + ["another page"]


def test_wrappers_of_an_article_are_kept():
    story = "<article><p>story</p></article>"
    for start in ("<div class='page has-sidebar'>", "<div class='content sidebar'>", "<div id=no-ads role=search>", "<form id=f>"):
        end = "</form>" if "form" in start else "</div>"
        assert text_blocks(f"{start}<div class='ad'>buy</div>{story}{end}") == [("story", True)]
        assert text_blocks(f"<main>{start}{story}{end}</main>") == [("story", True)]
    assert text_blocks("<div class='no-sidebar'>open</div>") == [("open", False)]
    assert text_blocks(f"{story}<div id='comments'><article>first!</article></div><aside><article>more</article></aside>") == [("story", True)]


def test_parts_of_names_mark_furniture():
    story = "".join(f"<div class='{name}'>x</div>" for name in ("comment-list", "cookie-banner", "ad-container", "site-footer", "share_buttons"))
    story = f"<article><p class='no-ads'>a</p>{story}<p class='lead shadow address'>b</p></article><div class='comment-list'><article>first!</article></div>"
    assert text_blocks(story) == [("a", True), ("b", True)]


def test_text_beside_an_article_is_left_out(spark):
    rows = [(1, "u", "<div>Accept all</div><article>story</article>more"), (2, "u", "<article> </article><div>story</div>")]
    assert [t for _, t, _ in sorted(texts(spark, rows))] == ["story", "story"]


def test_left_out_end_tags_lose_no_text():
    def kept(page):
        return [text for text, _ in text_blocks(page)]

    assert kept("<p class='notice'>Text<p>First</p><p>Second</p>") == ["First", "Second"]
    assert kept("<div><p class=ad>buy</div>rest<p class=ad>buy") == ["rest"]
    assert kept("<ul><li class='ad'>buy<ul><li>now</ul><li>First<li class=ad>buy</ul>rest<ul><li>Second</li></ul>") == ["First", "rest", "Second"]
    assert kept("<dl><dt class=ad>buy<dd>First</dl><table><tr><td class=ad>buy<td>Second<tr class=ad><td>buy<tr><td>Third</table>rest") == ["First", "Second", "Third", "rest"]
    assert kept("a<svg class='i'/>b<math />c<svg><path d=''/><text>x</text></svg>d<svg data-u=/i/>x</svg>e<button>f") == ["abcdef"]


def test_odd_pages(spark):
    rows = [(1, None, None), (2, None, ""), (None, "", "plain"), (4, "u", "<nav>never closed <p>text"), (5, "u", "a < b <"), (6, "u", "<p>" + "long " * 50000), (7, "u", "<script>x")]
    assert sorted(texts(spark, rows), key=str) == sorted([(1, "", 0), (2, "", 0), (None, "plain", 5), (4, "never closed\ntext", 17), (5, "a < b <", 7), (6, ("long " * 50000).strip(), 249999), (7, "", 0)], key=str)
    assert texts(spark, []) == []
    assert text_blocks("<p>a</p>b") == [("a", False), ("b", False)]
