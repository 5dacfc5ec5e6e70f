from groundtime.llm.html_text import best_path, main_text, with_main_text

TEXT = "The harbour was quiet, and the boats lay still under a pale sky. " * 4


def page(number, body=""):
    """A made-up page with all kinds of clutter around two paragraphs."""
    return f"""<!DOCTYPE html><html><head><title>T</title><script>var t="</p><article>";</script><style>p{{}}</style></head><body>
    <header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
    <div class="layout-{number}"><div class="post post-{number}" data-x="a > b"><h1>Title &amp; more</h1><!-- hidden <p>no</p> -->
    <p>{TEXT}<b>bold<br>words</b><p>Second&nbsp;paragraph&#33; {body}<div class="ad">Buy now</div><form>Mail <input></form></div>
    <aside>Other stories {TEXT}</aside><section id="comments"><p>{TEXT} first!</p></section></div><footer>&copy; site</footer></body>"""


def expected(body=""):
    return "Title & more\n" + TEXT.strip() + " bold words\nSecond paragraph!" + (f" {body}" if body else "")


def test_page_without_clutter():
    assert main_text(page(1), None) == expected()
    assert best_path(page(12))[0] == "/html/body/div.layout-#/div.post.post-#"
    assert [main_text(s, None) for s in ("", "<p>", "plain  text", "<div>a<div>b</div>c")] == ["", "", "plain text", "a\nb\nc"]


def test_text_beside_a_long_container_is_kept(spark):
    body, lead = "<p>" + TEXT * 20 + "</p>", "A lead of one sentence."
    menu = "<div class='links'><a href='/a'>Elsewhere</a> <a href='/b'>Another place</a></div>"
    want = f"Heading\n{lead}\n{(TEXT * 20).strip()}"
    pages = [
        f"<html><body>{menu}<article><h1>Heading</h1><p>{lead}</p><div>{body}</div></article></body></html>",
        f"<html><body>{menu}<main><h1>Heading</h1><article><div class='lead'>{lead}</div><section>{body}</section></article></main></body></html>",
        f"<html><body><nav>Menu</nav><h1>Heading</h1><p>{lead}</p><div>{body}</div><footer>Site</footer></body></html>",
    ]
    assert [main_text(p, None) for p in pages] == [want] * 3
    assert best_path(pages[0])[0] == "/html/body/article"

    # Most pages of the host have nothing beside the long container.
    bare = f"<html><body>{menu}<article><div>{body}</div></article></body></html>"
    rows = [(i, "http://a.example.com/", pages[0] if i == 0 else bare) for i in range(5)]
    texts = {r.page_id: r.main_text for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {0: want} | dict.fromkeys(range(1, 5), (TEXT * 20).strip())


def test_hosts_agree_on_a_path(spark):
    short = "<html><body><div class='layout-9'><div class='post post-9'>Short.</div></div><div class='other'>" + TEXT + "</div></body></html>"
    rows = [(i, f"https://A.example.com:80/{i}?q", page(i)) for i in range(30)]
    rows += [(50, "http://a.example.com/s", short), (51, "//b.example.com/s", short), (52, None, None), (53, "x", ""), (53, "x", "")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as path", "3 as `Main_Text`")
    out = with_main_text(frame)
    assert out.columns == ["page_id", "url", "html", "host", "path", "main_text"]
    texts = {r.page_id: r.main_text for r in out.collect()}
    assert {texts[i] for i in range(30)} == {expected()}
    assert (texts[50], texts[51], texts[52], texts[53]) == ("Short.", TEXT.strip(), "", "")
    assert out.count() == len(rows)
    assert with_main_text(frame.limit(0)).collect() == []
