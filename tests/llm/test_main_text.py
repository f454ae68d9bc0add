"""Extraction from pages made up for the test, and cuts against all labellings."""

import itertools
import random
import re
import time
from html import unescape

import numpy as np

from skyledger.llm import main_text

PLAIN = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="home">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><header><h1>A  title</h1></header><p>First &amp; <b>bo</b>ld&nbsp;text.<br>Next line<p>Unclosed &lt;p&gt; tag é.</p>
<div class="ad">Buy now.</div><form><p>Mail</p><input></form><p>Last.</p><section id="comments"><p>Nice post!</p></section></article>
<aside>More</aside><footer>&copy; me</footer></body></html>"""


def test_surroundings_are_left_out(spark):
    rows = [(1, PLAIN, "x"), (2, None, "x"), (3, "", "x"), (4, "<nav>menu</nav>", "x"), (5, "<article>" + "<p>word</p>" * 20_000, "x"), (1, PLAIN, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = [(r.row.page_id, r.text) for r in main_text.extract_main_text(pages, ["page_id"]).collect()]
    article = "A title First & bold text. Next line Unclosed <p> tag é. Last."
    assert sorted(got) == sorted([(1, article), (1, article), (2, ""), (3, ""), (4, ""), (5, " ".join(["word"] * 20_000))])
    assert main_text.extract_main_text(pages.limit(0), ["page_id"]).collect() == []


def test_articles_of_the_given_pages(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    for r in main_text.extract_main_text(pages, ["page_id"]).collect():
        article = re.search(r"(?s)<article>(.*)</article>", html[r.row.page_id])[1]
        parts = [re.sub("<[^>]*>", "", part) for part in re.split(r"<(?:/?p|br|/?h1|/?ul|/?li|/?div)>", article)]
        assert r.text == " ".join(unescape(" ".join(parts)).split())


def test_pages_without_names_are_cut_by_what_is_learned(spark):
    """Made up for the test: half of the pages name their parts, the others do not."""
    rnd = random.Random(1)
    prose = lambda n: " ".join(" ".join(f"w{rnd.randint(0, 999)}" for _ in range(9)) + "." for _ in range(n))
    menu = "".join(f"<li><a href='#'>m{i}</a></li>" for i in range(8))
    rows = []
    for i in range(200):
        text = [prose(rnd.randint(2, 6)) for _ in range(rnd.randint(2, 6))]
        names = ("nav", "article") if i % 2 else ("div", "div")
        rows.append((i, f"<{names[0]}><ul>{menu}</ul></{names[0]}><{names[1]}>{''.join(f'<p>{t}</p>' for t in text)}</{names[1]}>", " ".join(text)))
    pages = spark.createDataFrame(rows, "page_id long, html string, want string")
    got = main_text.extract_main_text(pages, ["want"]).collect()
    assert sum(r.text == r.row.want for r in got) >= 0.95 * len(rows)


def test_layout_classes_do_not_lose_the_article(spark):
    """Pages made up for the test, whose outer elements have classes that only describe the layout."""
    text = [" ".join(f"Sentence {i} of part {k} has some more words in it." for i in range(6)) for k in range(5)]
    body, menu = "".join(f"<p>{t}</p>" for t in text), "<ul>" + "<li><a href='#'>Go</a></li>" * 8 + "</ul>"
    around = lambda start, end: f"<body><nav>{menu}</nav>{start}{body}{end}<footer>© me</footer></body>"
    plain = [around(f'<div class="{c}"><div>', "</div></div>") for c in ("site has-sidebar", "page no-sidebar", "post comments-open", "elementor-widget")]
    inner = [around('<div class="site has-sidebar"><article>', '</article><div class="ad">Buy now.</div></div>'), around('<main class="no-sidebar">', "</main>")]
    known = [around("<article>", "</article>")] * 20
    pages = spark.createDataFrame(list(enumerate(plain + inner + known)), "page_id long, html string")
    assert [r.text for r in main_text.extract_main_text(pages, ["page_id"]).orderBy("row.page_id").collect()] == [" ".join(text)] * 26


def test_articles_within_marked_parts():
    said = lambda html: [s.named for s in main_text.read_sections(html)]
    assert said('<div class="has-sidebar">a<article>b</article></div>') == [-1, 1]
    assert said('<article>a<div id="comments"><article>b</article></div></article>') == [1, -1]
    assert said("<aside><article>b</article></aside>") == [-1]


def test_tables_in_which_no_page_names_its_parts(spark):
    """Made up for the test: plain div and p pages only."""
    text = " ".join(f"Sentence {i} of this text has some more words in it." for i in range(40))
    menu = "".join(f"<li><a href='#'>m{i}</a></li>" for i in range(8))
    plain = f"<body><div><ul>{menu}</ul></div><div><p>{text}</p><p>{text}</p></div><div><a href='#'>Imprint</a></div></body>"
    pages = spark.createDataFrame([(1, plain), (2, f"<p>{text}</p>")], "page_id long, html string")
    assert [r.text for r in main_text.extract_main_text(pages, ["page_id"]).orderBy("row.page_id").collect()] == [f"{text} {text}", text]


def test_all_named_sections_are_learned_from(spark, monkeypatch):
    """A long page made up for the test: what follows its first hundred sections counts too."""
    page = "<article><p>Some text.</p></article><aside>More</aside>" * 100 + "<footer>End</footer>"
    seen = []
    monkeypatch.setattr(main_text, "fit", lambda x, y: seen.append((len(x), y.sum())))
    main_text.train(spark.createDataFrame([(1, page), (2, "<p>unsaid</p>")], "page_id long, html string"))
    assert seen == [(201, 100)]


START = np.array(main_text.START_WEIGHTS)
SENTENCES = " ".join(f"Sentence {i} of this text has some more words in it." for i in range(40))


def test_pages_wrapped_in_a_form():
    """Made up for the test: older pages put everything into one form; real forms have a few words for each field."""
    search = '<form><p>Search the site</p><input name="q"><input type="hidden"></form>'
    menu = "<nav><a href='#'>Home</a></nav>"
    for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
        page = f'<body><form action="/"><input type="hidden"><input>{menu}{start}<p>{SENTENCES}</p>{search}{end}</form></body>'
        assert main_text.extract(page, START) == SENTENCES
    short = f"<form>{menu}<article><p>One short sentence.</p></article><p>Name</p><input><p>Mail</p><input></form>"
    assert main_text.extract(short, START) == "One short sentence."
    assert main_text.extract(search, START) == ""


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation>E=m</annotation></semantics></math>"
    assert main_text.extract(f"<article><p>We know {formula} by now.</p></article>", START) == "We know E=m by now."


def test_article_of_one_sentence():
    menu = "<ul>" + "<li><a href='#'>Go there</a></li>" * 8 + "</ul>"
    page = f"<body><div>{menu}</div><div><p>The office is closed today.</p></div><footer>© me</footer></body>"
    assert main_text.extract(page, START) == "The office is closed today."
    assert main_text.extract(f"<body><div>{menu}</div><footer>© me</footer></body>", START) == ""


def test_long_pages_take_seconds():
    """Made up for the test: unclosed paragraphs, and many sections that say little."""
    began = time.process_time()
    assert main_text.extract("<article>" + "<p>word" * 50_000, START) == " ".join(["word"] * 50_000)
    rnd = random.Random(5)
    parts = [f"<div>{' '.join(['word'] * rnd.randint(1, 12))}.</div>" + "<div><a href='#'>one two</a></div>" * rnd.randint(0, 2) for _ in range(20_000)]
    main_text.extract("".join(parts), START)
    assert time.process_time() - began < 20


def test_cut_is_the_cheapest():
    rnd = random.Random(2)
    for _ in range(60):
        n = rnd.randint(1, 7)
        content, other = ([rnd.choice([0, rnd.random() * 3]) for _ in range(n)] for _ in range(2))
        edges = [(a, b, rnd.random()) for a in range(n) for b in range(a) if rnd.random() < 0.5]

        def cost(kept):
            return sum(other[k] if kept[k] else content[k] for k in range(n)) + sum(c for a, b, c in edges if kept[a] != kept[b])

        best = min(cost(x) for x in itertools.product([False, True], repeat=n))
        assert abs(cost(main_text.content_side(content, other, edges)) - best) < 1e-6
