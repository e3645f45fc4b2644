"""Article extraction on invented pages of several makes."""

from recoflow.llm.pages import extract_articles, fold, generalise, parse
from tests.llm.samples import text


def page(i, make):
    body = [f"<p>{text(i * 10 + k, 20)} &amp; <b>x</b><br>y</p>" for k in range(1 + i % 4)]
    want = [text(i, 5)] + [text(i * 10 + k, 20) + " & x y" for k in range(1 + i % 4)]
    article = f"<h1>{text(i, 5)}</h1>{''.join(body)}"
    menu = f"<nav><ul><li><a href='/'>{text(-i, 2)}</a><li>About</ul></nav>"
    notice = f"<div class='cookie-notice'>We use {text(-i, 1)}</div>"
    comments = f"<div id=comments><p>{text(-i - 500, 60)}</p></div>"
    form = "<form><label>Mail</label><input name=m><button>Go</button></form>"
    if make == 0:
        html = f"<html><head><title>t</title><script>var a='</p>'</script></head><body>{menu}<article>{article}{form}</article>{comments}<footer>f</footer>"
    else:
        html = (f"<body><div class='top header'>{text(-i, 3)}</div>{notice}<div class='wrap'><div class='content'>{article}"
                f"<div class='share'>Share</div></div><div class='sidebar'><p>{text(-i - 900, 30)}</p></div></div>{comments}</body>")
    return html, "\n\n".join(want)


def test_extracts_articles_of_several_hosts(spark):
    made = [(i, f"https://h{i % 2}.example/{i}", *page(i, i % 2)) for i in range(40)]
    table = spark.createDataFrame([r[:3] for r in made], "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in extract_articles(table).collect()}
    assert found == {r[0]: r[3] for r in made}


def test_keeps_titles_shared_subheadings_and_every_make_of_a_host(spark):
    """One host with two page makes, neither with an article element; a box is the same on all pages of the first."""
    made = []
    for i in range(40):
        body = [text(i * 7 + k, 25) for k in range(1 + i % 3)]
        if i % 4:
            want = [text(i, 4), "Summary", *body]
            html = (f"<div class=content id=post-{i}><h1>{want[0]}</h1><div class=body><h2>Summary</h2>"
                    f"{''.join(f'<p>{b}</p>' for b in body)}</div></div><div class=box><p>Made by us</p><p>in town</p></div>")
        else:
            want = [text(i, 4), *body]
            html = f"<table class=old><tr><td><h3>{want[0]}</h3><td>{''.join(f'<p>{b}</p>' for b in body)}</table>"
        made.append((i, "https://one.example/" + str(i), f"<html><body>{html}</body></html>", "\n\n".join(want)))
    copies = [(100 + i, "https://copy.example/", "<div><h1>One</h1><p>and the same</p></div>", "One\n\nand the same") for i in range(8)]
    table = spark.createDataFrame([r[:3] for r in made + copies], "page_id bigint, url string, html string")
    want = {r[0]: r[3] for r in made + copies}
    assert {r.page_id: r.text for r in extract_articles(table).collect()} == want
    assert {r.page_id: r.text for r in extract_articles(table.repartition(7)).collect()} == want


def test_odd_rows(spark):
    rows = [(1, None, None, 1), (2, "", "", 1), (None, "no url", "plain text", 1), (3, "http://a/", "<p", 1),
            (4, "http://a/", "<p>a<p>b", 1), (4, "http://a/", "<p>a<p>b", 1), (5, "http://b/", "<div>" * 3000 + "deep", 1)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, host int")
    found = [(r.page_id, r.text) for r in extract_articles(table).collect()]
    assert len(found) == len(rows) and found.count((4, "a\n\nb")) == 2
    assert {(1, ""), (2, ""), (None, "plain text"), (5, "deep")} <= set(found)
    assert extract_articles(table.limit(0)).collect() == []


def test_wrapper_has_slots_repeats_and_options():
    pages = ["<h1>a</h1><p>x</p><i>n</i>", "<h1>b</h1><p>x</p><p>y</p><div>extra</div>"]
    wrapper = generalise(*[fold(parse(p)) for p in pages])
    assert [(p[0], p[2], p[3]) for p in wrapper if p[0]] == [("h1", False, False), ("p", True, False), ("div", False, True)]
