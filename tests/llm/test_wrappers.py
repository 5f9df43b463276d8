"""Main text of made-up pages whose articles are known, and the wrappers inferred from them."""

from __future__ import annotations

import random

from aerolake.llm.markup import read_blocks
from aerolake.llm.wrappers import aligned, extract_text, infer_wrappers, page_parts

WORDS = "rain over the harbour, said & wrote; a quiet <market> “opens” again é 日本 after noon".split()


def escaped(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace("“", "&ldquo;").replace("é", "&#233;")


def sentence(rng: random.Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randrange(8, 40)))


def news(rng, lines):
    """An article element with a page header, menus and comments around it; some end tags are missing."""
    body = "".join(f"<p class=c{i}>{escaped(t)}<br>\n" + "</p>" * rng.randrange(2) for i, t in enumerate(lines[1:]))
    advert = "<div class='ad left'><p>Buy now</div>" if rng.random() < 0.5 else ""
    return f"""<!doctype html><head><title>x</title><script>if (a < b) write("</p><article>no")</script></head>
        <header><h1>The Paper</h1></header><nav><ul><li><a href="/a?x=1>2">Home</a><li>Sport</ul></nav>
        <main><article><header><h1>{escaped(lines[0])}</h1><span>By A. Writer</span></header>{advert}{body}
        <form><button>Send</button></form></article>
        <section id="comments"><article class="comment"><p>First! {sentence(rng)}</p></article></section></main>
        <aside><p>Most read</p></aside><footer>&copy; Paper</footer>"""


def blog(rng, lines):
    """Nameless blocks only: a notice that is the same on all pages, and a list of links."""
    links = "".join(f'<li><a href="/{i}">{rng.choice(WORDS)} {i}</a></li>' for i in range(rng.randrange(2, 9)))
    body = "".join(f"<h2>{escaped(lines[i])}</h2><p>{escaped(lines[i + 1])}</p>" for i in range(0, len(lines) - 1, 2))
    return f"<body><div>We use small files to remember you.</div><table><tr><td><ul>{links}</ul><td>{body}</table>"


def lines_of(text: str) -> str:
    return "\n".join(text)


def test_pages_of_three_sites(spark):
    rng = random.Random(2)
    rows, want = [], {}
    for i in range(240):
        site = ("https://news.test/", "http://u@blog.test:80/", "http://blog.test/")[rng.randrange(3)]
        lines = [sentence(rng) for _ in range(rng.choice([2, 4, 8]))]
        rows.append((i, f"{site}{i}", (news if "news" in site else blog)(rng, lines), "old"))
        want[i] = lines_of(lines)
    rows += [(900, None, None, ""), (901, "https://news.test/", "", ""), (902, "no address", "only text &amp; more", ""),
             (903, "https://news.test/x", "<article>" + "<div>" * 5000 + "deep", ""), rows[0]]
    want |= {900: "", 901: "", 902: "only text & more", 903: "deep"}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(9)
    found = extract_text(pages).collect()
    assert sorted(r["page_id"] for r in found) == sorted(r[0] for r in rows)
    for row in found:
        assert row["text"] == want[row["page_id"]], row["page_id"]


def test_wrapper_has_slots_options_and_groups():
    pages = ["<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dt>e<dd>f<dt>g<dd>h</dl><p>x", "<h1>t</h1><dl><dt>i<dd>j</dl>"]
    parts = []
    for page in pages:
        parts = aligned(parts, page_parts(read_blocks(page)))
    assert [p.pattern(len(pages)) for p in parts] == ["h1(#)?", "dl((dt(#) dd(#))+)", "p(#)?"]


def test_one_wrapper_per_site_whatever_the_partitions(spark):
    pages = spark.createDataFrame([("a", f"<div><p>{i}</p></div>") for i in range(200)] + [("b", "<p>x</p>")], "site string, html string")
    for parts in (1, 70):
        found = {r["site"]: r["wrapper"] for r in infer_wrappers(pages.repartition(parts)).collect()}
        assert found.keys() == {"a", "b"}
        assert '["div", 0, 200, ' in found["a"]


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "url string, html string")).count() == 0
