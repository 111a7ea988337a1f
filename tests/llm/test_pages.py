import hashlib
import random

from tambo.llm.page_text import aligned_nodes, aligned_texts, article_slots, extract_text, outline, parse_page, text_blocks
from tambo.llm.warc import archived_pages

PAGES = "page_id long, url string, html string, digest string, host int"


def pages(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], PAGES)


def texts(page):
    tree = parse_page(page)
    return [t for slot in article_slots(tree) or [tree] for t in text_blocks(slot)]


def test_blocks_of_an_article():
    page = """<html><head><title>T</title><style>p > a {}</style></head><body class="home"><header>Site</header>
    <nav><ul><li>Menu</ul></nav><div id="cookie-notice">We use cookies</div>
    <article><header><h1>Head &amp; line</h1></header><p>One  <b>bo</b>ld<br>two<p>Three<span class="ad">Buy</span> four
    <script>var t = "</p>";</script><!-- <p>gone</p> --><aside>Side</aside><form>Name <input></form><ul><li>a<li>b</ul>
    <div class="comments"><p>First!</div></article><footer>End</footer></body></html>"""
    assert texts(page) == ["Head & line", "One bold", "two", "Three four", "a", "b"]
    assert texts(None) == texts("") == texts("<p") [:0] == []
    assert texts("a < b <i>c") == ["a < b c"]


def test_names_do_not_drop_article_text():
    article = "<article><h1>Title</h1><p>The story is told here.</p></article>"
    kept = ["Title", "The story is told here."]
    for around in ("div class='content no-sidebar'", "div class='has-banner'", "div class=banner", "div id=search-result", "form id=page",
                   "div class='legal-text'", "div class='widget'"):
        tag = around.split()[0]
        assert texts(f"<body><div class=menu>Menu</div><{around}>{article}</{tag}><footer>End</footer></body>") == kept, around
    for name in ("entry-header", "header", "masthead", "search-result", "legal-text"):
        assert texts(f"<article><div class='{name}'><h1>Title</h1></div><p>The story is told here.</p></article>") == kept, name
    assert texts("<article class='post comments-open'><h1 class='entry-header'>Title</h1><p>The story is told here.</article>") == kept
    assert texts("<div class='page no-sidebar'><p>The story is told here.</p></div><div class='sidebar'>Side</div>") == kept[1:]
    # Articles in a box beside the text are no main text.
    teaser = "<aside><article>Read more</article></aside><div class='comments'><article>First!</article></div>"
    assert texts(f"<main><p>The story is told here.</p></main>{teaser}") == kept[1:]
    assert texts(f"<div><p>The story is told here.</p></div>{teaser}") == kept[1:]


def test_alignment_skips_inserted_elements():
    page = parse_page("<div><p>new</p><ul><li>x</ul><p>own</p></div><div><h2>Box</h2></div>")
    reference = parse_page("<div><ul><li>x</ul><p>other</p></div><div><h2>Box</h2></div>")
    assert aligned_texts(page, reference) == [(1, 0), (2, 1), (3, 2)]


def test_alignment_matches_as_many_nodes_as_possible():
    def most(a, b):
        if isinstance(a, str) or isinstance(b, str):
            return int(isinstance(a, str) and isinstance(b, str))
        if a.tag != b.tag:
            return 0
        best = {(i, j): 0 for i in range(len(a.children) + 1) for j in range(len(b.children) + 1)}
        for i, one in enumerate(a.children):
            for j, other in enumerate(b.children):
                best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + most(one, other))
        return 1 + best[len(a.children), len(b.children)]

    chance = random.Random(5)

    def part(depth):
        tag = chance.choice(("div", "section", "p"))
        return f"<{tag}>{'a' if tag == 'p' or not depth else ''.join(part(depth - 1) for _ in range(chance.randrange(5)))}</{tag}>"

    for _ in range(200):
        page, reference = (parse_page("".join(part(2) for _ in range(4))) for _ in range(2))
        pairs = aligned_nodes(outline(page)[0], outline(reference)[0])
        assert len(pairs) == most(page, reference)
        assert all(a.tag == b.tag for a, b in pairs)
        in_order = sorted((a.number, b.number) for a, b in pairs)
        assert [b for _, b in in_order] == sorted({b for _, b in in_order})


def test_template_of_a_host_is_no_content(spark):
    rows = [(n, "http://a.example.com/x", f"<div><p>Daily news</p><p>Story {n} is told</p><p>Made by us</p></div>") for n in range(8)]
    rows += [(20, "http://b.example.com/", "<div><p>Daily news</p><p>Alone</p></div>"), (21, None, "<p>No host</p>"),
             (22, "http://a.example.com/y", None), (None, "http://a.example.com/z", ""), (20, "http://b.example.com/", "")]
    found = sorted((r.page_id if r.page_id is not None else -1, r.text) for r in extract_text(pages(spark, rows)).collect())
    assert found == [(-1, ""), *((n, f"Story {n} is told") for n in range(8)), (20, ""), (20, "Daily news Alone"),
                     (21, "No host"), (22, "")]
    assert extract_text(pages(spark, [])).collect() == []


def test_the_slot_of_a_host_is_found_without_marks(spark):
    """Pages whose menus, adverts and footers vary and bear no telling names, made up for this test."""
    def page(n, article):
        return (f"<body><div><ul><li>Menu {n}<li>More {n}</ul></div>{f'<div>Buy {n}</div>' if n % 3 else ''}"
                f"{article}<div>Footer {n}</div></body>")

    told = {n: [f"Title {n}", *[f"Part {part} of story {n} is told at length."[: 60 - n] for part in range(n % 4 + 1)]] for n in range(9)}
    rows = [(n, "http://a.example.com/x", page(n, f"<div><h1>{t[0]}</h1><div>{''.join(f'<p>{p}</p>' for p in t[1:])}</div></div>"))
            for n, t in told.items()]
    # Marked articles outside the slot are teasers.
    rows += [(20 + n, "http://b.example.com/x", f"<body><article><h1>{t[0]}</h1><p>{' '.join(t[1:] * 9)}</p></article>"
              "<div><article>Read more</article></div></body>") for n, t in told.items()]
    rows += [(40, "http://c.example.com/", "<body><div></div></body>")]
    found = {r.page_id: r.text for r in extract_text(pages(spark, rows)).collect()}
    assert found == {**{n: " ".join(t) for n, t in told.items()},
                     **{20 + n: " ".join([t[0], *t[1:] * 9]) for n, t in told.items()}, 40: ""}


def test_archives_round_trip(spark):
    large, tricky = "é" * 60, "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5
    rows = [(3, "http://x/a b", large), (1, None, large), (2, "u", large), (None, "u", large), (4, "u", "small"), (5, "u", "small"),
            (6, "u", None), (7, "u\nv", tricky), (8, "u", tricky), (1, None, large)]
    found = archived_pages(pages(spark, rows)).collect()
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first = {large: 1, tricky: 7}.get(html, page_id)
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(),
                         *(("response", None) if first == page_id else ("revisit", first))))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == {large, tricky, "small", ""}
    assert archived_pages(pages(spark, [])).collect() == []


def test_deeply_nested_pages_are_read(spark):
    """Pages with thousands of nested or unclosed elements, made up for this test."""
    deep = "<div>" * 5000 + "<p>Deep text.</p>" + "</div>" * 5000
    rows = [(n, "https://deep.example/x", f"<body><p>Same.</p>{deep}<p>Other {n}.</p></body>") for n in range(4)]
    rows.append((9, "https://deep.example/y", "<b><i>" * 4000 + "open"))
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(f"Other {n}." in found[n] for n in range(4))
    assert found[9] == "open"
