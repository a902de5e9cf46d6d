"""The pages here are made up for the tests."""

import time

from footfall.llm.main_text import extract, main_text

PROSE = "The river runs past the old mill, and nobody has counted its stones. It is quiet there, mostly."


def page(body, head="<title>T</title><style>p{}</style>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


def test_article_without_its_surroundings():
    html = page(f"""<header>Site name</header><nav><ul><li><a href="/a">One, two, three.</a></li></ul></nav>
        <div class="cookie-notice">We use cookies, as everyone does. Accept?</div><div class=ad>{PROSE}</div>
        <article><header><h1>Tea &amp; salt</h1></header><script>var t = "</p>";</script><p>{PROSE}<p>Short.
        <div class="advert"><p>{PROSE}</p></div><ul><li>first<li>second</ul><blockquote>5 &lt; 6&nbsp;&eacute;</blockquote>
        <p>a<b>b</b>c<br>d <!-- x > y --> e</p><section id="comments"><p>{PROSE}</p></section></article>
        <aside>{PROSE}</aside><form><p>{PROSE}</p></form><footer>&copy; someone</footer>""")
    assert main_text(html) == "\n".join(["Tea & salt", PROSE, "Short.", "first", "second", "5 < 6 é", "abc d e"])


def test_article_without_semantic_tags():
    html = page(f"""<div id="menu"><a href="/">Home</a></div><div class="layout has-sidebar"><div class="post-content"><h2>Title</h2><p>{PROSE}</p><p>{PROSE}</p><p>End.</p></div>
        <div class="sidebar"><p>{PROSE}</p></div></div><div><a href="/x">more</a></div>""")
    assert main_text(html) == "\n".join(["Title", PROSE, PROSE, "End."])


def test_names_made_from_headings_drop_nothing():
    html = page(f"""<article><h1>Web forms</h1><h2 id="related-work">Related work</h2><p>{PROSE}</p>
        <section id="pagination"><h2>Pagination <a href="#pagination">¶</a></h2><p>{PROSE}</p></section>
        <section id="login-and-sharing"><h2>Login and sharing</h2><p>{PROSE}</p></section><h2><span id="Comments">Comments</span></h2><p>{PROSE}</p>
        <div id="related-links"><h3>You may like</h3><p>{PROSE}</p></div><div id="comments"><h3>12 comments</h3><p>{PROSE}</p></div>
        <div class="site-footer"><p>{PROSE}</p></div></article>""")
    assert main_text(html) == "\n".join(["Web forms", "Related work", PROSE, "Pagination ¶", PROSE, "Login and sharing", PROSE, "Comments", PROSE])


def test_comments_go_whatever_they_are_called():
    for name in ('id="comments"', 'id="user-comments"', 'class="post-comments"', 'class="reader-comments"', 'class="comments content"', 'id="comments" class="wrap"'):
        comments = f"<section {name}><h2>Comments</h2><p>{PROSE}</p></section>"
        assert main_text(page(f"<article><h1>T</h1><p>{PROSE}</p>{comments}</article>")) == f"T\n{PROSE}", name
        assert main_text(page(f"<article><h1>T</h1><p>{PROSE}</p></article>{comments}")) == f"T\n{PROSE}", name


def test_names_that_mislead_in_an_article():
    menu = '<ul class="main-menu"><li><a href="/">Home</a></li><li><a href="/b">Books</a></li></ul>'
    assert main_text(page(f"{menu}<div><h1>T</h1><p>{PROSE}</p><p>{PROSE}</p></div>")) == f"T\n{PROSE}\n{PROSE}"
    dishes = '<table class="menu"><tr><td>Soup</td><td>4</td></tr></table>'
    assert main_text(page(f'<article><div class="banner"><h1>T</h1></div><p>{PROSE}</p>{dishes}{menu}<div class="banner"><p>{PROSE}</p></div></article>')) == f"T\n{PROSE}\nSoup\n4"
    late = f'<section id="cookies"><!-- {"x" * 9000} --><h2>Cookies</h2><p>{PROSE}</p></section>'
    assert main_text(page(f"<article><h1>T</h1>{late}</article>")) == f"T\nCookies\n{PROSE}"


def test_parts_beside_the_longest_element():
    long = " ".join([PROSE] * 8)
    entry = f'<div class="entry">{f"<p>{long}</p>" * 6}</div>'
    lines, menu = [long] * 6, '<div><a href="/">Home</a></div><div><a href="/x">more</a></div>'
    assert main_text(page(f"{menu}<div><h1>Title</h1>{entry}</div>{menu}")) == "\n".join(["Title", *lines])
    assert main_text(page(f"{menu}<div><h1>Title</h1><div>By someone</div>{entry}</div>{menu}")) == "\n".join(["Title", *lines])
    assert main_text(page(f"{menu}<div><h1>Title</h1><div>It begins here.</div>{entry}<div><h2>End</h2><p>It ends here.</p></div></div>{menu}")) == "\n".join(
        ["Title", "It begins here.", *lines, "End", "It ends here."])


def test_text_in_several_articles():
    first, second = (f"<article><h2>{n}</h2><p>{PROSE}</p><p>{PROSE}</p><ul><li>{n} item</li></ul></article>" for n in ("One", "Two"))
    lines = [x for n in ("One", "Two") for x in (n, PROSE, PROSE, f"{n} item")]
    links = '<div><a href="/x">more</a></div>'
    assert main_text(page(f"{links}<h1>Title</h1>{first}{links}{second}{links}")) == "\n".join(["Title", *lines])
    assert main_text(page(f"{links}{first}{links}<div><h3>Three</h3><p>{PROSE}</p><ul><li>last item</li></ul></div>{links}")) == "\n".join(
        [*lines[:4], "Three", PROSE, "last item"])
    assert main_text(page(f"{links}{first}{links}{PROSE}{links}")) == "\n".join([*lines[:4], PROSE])


def test_odd_pages(spark):
    deep = "<div>" * 20_000 + PROSE
    odd = {None: "", "": "", "<": "<", "plain text &amp; no tags": "plain text & no tags", "<p>open <b>tags": "open tags", page(""): "",
           "<article><p>cut off in a tag <a href=\"x": "cut off in a tag", "<p>a</p></div></p><p>b": "a\nb", deep: PROSE}
    start = time.time()
    for html, text in odd.items():
        assert main_text(html) == text, (html or "")[:80]
    assert time.time() - start < 20
    df = spark.createDataFrame([(1, None, "clash"), (1, None, "clash"), (None, f"<p>{PROSE}", None)], "page_id long, html string, text string")
    got = extract(df)
    assert got.columns == ["page_id", "text"] and sorted(r.text for r in got.collect()) == ["", "", PROSE]
    assert extract(df.limit(0)).count() == 0
