"""Operators on web pages, on small made-up rows."""

from __future__ import annotations

import hashlib
import time

import pytest
from pyspark.sql import functions as F

from tributary.llm import main_text, url_filter, web_archive
from tributary.llm.urls import url_key

URLS = [None, "no scheme", "http://a.NET/x?y", "http://www.example.net/en/1#z", "http://example.com/de/",
        "http://notexample.com/de/", "https://m.org/fr/a", "https://casinowin.example.com/en/1",
        "https://dailynews.example.com/en/1", "http://b.net", "ftp://x://y/z"]


def test_rules_and_words_judge_urls(spark):
    model = url_filter.WordModel(url_filter.read_word_costs(), url_filter.examples(url_filter.UNWANTED),
                                 url_filter.examples(url_filter.WANTED))
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    got = [tuple(r)[1:5] for r in url_filter.judge_urls(pages, model).orderBy("page_id").collect()]
    assert got == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "/x", "net/", "block"),
        ("www.example.net", "/en/1", "example.net/en/", "allow"), ("example.com", "/de/", "example.com/de/", "block"),
        ("notexample.com", "/de/", None, "allow"), ("m.org", "/fr/a", "org/fr/", "allow"),
        ("casinowin.example.com", "/en/1", None, "block"), ("dailynews.example.com", "/en/1", None, "allow"),
        ("b.net", "", None, "allow"), ("x:", "//y/z", None, "allow")]
    assert model.segment("cheappills") == ("cheap", "pills")
    assert url_filter.judge_urls(pages.limit(0), model).count() == 0


#: Made-up host names in several languages, none of them a name that the model learns from.
UNWANTED_HOSTS = """royalpokerclub megaslots24 livebettingzone nudecamsnow hotmilfvideos buyviagrafast xanaxshop
adserver7 clicktrackers popunderking paydayloansnow cryptogiveaway keygenworld replicabags sportwettenheute
erotikmarkt sofortkreditportal apuestasdeportivas prestamosrapidos tragamonedasgratis scommessesportive
pillolemiracolo apostasonline emprestimofacil gokkastenspelen bukmacherzy kasynopolska chwilowkidzis
kazinovulkan stavkinasport canlibahissitesi situsjudibola pilulesminceur rencontrescoquines""".split()
ORDINARY_HOSTS = """riverdalelibrary oaktownschool thegardenclub mountainbikereview jazzfestival opendatahub
cityhospital familyrecipes birdwatchers trainspotting essexcounty sussexnews middlesexuniversity adultlearning
soundtracks stadtbibliothek wetterbericht kochrezepte feuerwehrverein bibliothequemunicipale meteolocale
recettesfaciles parisinfo noticiasdehoy recetasdecocina museodelprado ricettedellanonna bibliotecacomunale
prefeituramunicipal gemeentehuis szkolapodstawowa pogodadzis novostigoroda beritaharian""".split()


def test_word_model_knows_names_it_did_not_learn():
    model = url_filter.WordModel(url_filter.read_word_costs(), url_filter.examples(url_filter.UNWANTED),
                                 url_filter.examples(url_filter.WANTED))
    blocked = [sum(model.odds(f"{name}.org", "/") > 0 for name in names) / len(names)
               for names in (UNWANTED_HOSTS, ORDINARY_HOSTS)]
    assert blocked[0] >= 0.8 and blocked[1] <= 0.1


#: A made-up page with all that surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><a href=/>Site</a></header><div id="cookie-notice">We use cookies on this site, many of them.</div>
<div class="wrap"><div class="menu"><a href=1>One</a><a href=2>Two</a></div>
<div class="content"><h1>Head&amp;line</h1><p>First <b>bold</b>
 text &copy; here, long enough to be an article of its own.<p>Short.<ul><li>item one<li>item two</ul>
<form><input name=q> Search</form><p>Last paragraph of the article, which also has <a href=x>a link</a> in it.</div>
<div class="sidebar"><p>Other stories that nobody asked for</p></div>
<div class="comments"><h3>Comments</h3><p>I read the whole article and I disagree with it.</p></div></div>
<footer>&copy; Site</footer></body></html>"""


def test_article_without_its_surroundings():
    want = ("Head&line\n\nFirst bold text \u00a9 here, long enough to be an article of its own.\n\nShort.\n\n"
            "item one\n\nitem two\n\nLast paragraph of the article, which also has a link in it.")
    assert main_text.main_text(PAGE) == want
    assert main_text.main_text(PAGE.replace('<div class="content">', "<article>")
                               .replace("a link</a> in it.</div>", "a link</a> in it.</article>")) == want


#: Made-up prose.
PROSE = ["The river rose by two metres in a single night, and the old gauge by the bridge was lost to the flood.",
         "Nobody had measured so much water there before, although the records go back more than ninety years.",
         "A new gauge now stands on higher ground, where it sends a reading to the office every fifteen minutes."]


def paragraphs(*texts):
    return "".join(f"<p>{t}</p>" for t in texts)


def test_all_articles_of_a_page_without_its_teasers():
    teasers = "".join(f'<div><h3><a href="/{i}">Another story, number {i}</a></h3>More</div>' for i in range(6))
    first, second = (f"<article>{paragraphs(*PROSE[:n])}</article>" for n in (3, 2))
    both = "\n\n".join(PROSE + PROSE[:2])
    for page in (f"{first}{second}", f"{second}{first}", f"<main>{first}{second}<div>{teasers}</div></main>",
                 f"<main>{first}<div>{teasers}</div>{second}</main>"):
        got = main_text.main_text(f"<body>{page}</body>")
        assert sorted(got.split("\n\n")) == sorted(both.split("\n\n"))
    alone = main_text.main_text(f"<body><main><h1>Flood</h1>{first}<div>{teasers}</div></main></body>")
    assert alone == "\n\n".join(["Flood", *PROSE])


def test_names_and_forms_do_not_void_an_article():
    want = "\n\n".join(PROSE)
    assert main_text.main_text(f'<body><form action="/"><div>{paragraphs(*PROSE)}</div></form></body>') == want
    assert main_text.main_text("<body><form><p>Short page.</form></body>") == "Short page."
    page = (f'<body><article><h1>Gauges</h1>{paragraphs(*PROSE)}<section id="related-work"><h2>Related work</h2>'
            f'{paragraphs(*PROSE)}</section><h2 id="search-algorithm">Search</h2>{paragraphs(*PROSE)}</article></body>')
    assert main_text.main_text(page) == "\n\n".join(["Gauges", *PROSE, "Related work", *PROSE, "Search", *PROSE])
    comments = "<li><b>Reader</b><p>I do not agree with that, and nor does my neighbour.</p><a href=x>Reply</a>" * 8
    page = f'<body><div><h1>Flood</h1>{paragraphs(*PROSE)}</div><div class="comments"><ul>{comments}</ul></div></body>'
    assert main_text.main_text(page) == "\n\n".join(["Flood", *PROSE])


def test_comments_go_and_short_sections_stay():
    comment = f'<div id="comments"><h2>Comments</h2>{paragraphs(*PROSE * 4)}</div>'
    page = (f'<body><article><h1>Gauges</h1>{paragraphs(*PROSE)}<section id="related-work"><h2>Related work</h2>'
            f'<p>Others did it before.</p></section><div class="ad">Umbrellas at half price</div>'
            f'<section id="related"><a href=1>Another story</a></section></article>{comment}</body>')
    assert main_text.main_text(page) == "\n\n".join(["Gauges", *PROSE, "Related work", "Others did it before."])


@pytest.mark.parametrize("page", ["<b>" * 20000, "<p>x<b>" * 20000, "<b>x</i>" * 20000, "<div class=menu>x" * 20000,
                                  "<!-- " * 20000, "<a " * 20000, "x<" * 20000])
def test_time_grows_with_the_length_of_a_page(page):
    def seconds(html):
        start = time.process_time()
        main_text.main_text(html)
        return time.process_time() - start

    # Four times the length; quadratic work would take sixteen times as long.
    assert min(seconds(page) for _ in range(2)) < 9 * min(seconds(page[:len(page) // 4]) for _ in range(3)) + 0.1


def test_odd_pages(spark):
    pages = ["", None, "plain text", "<p>", "<div>" * 3000 + "deep", "<article><p>a</article>", "<b>&lt;x"]
    rows = spark.createDataFrame([(i, h, "own", 7) for i, h in enumerate(pages)],
                                 "page_id long, html string, text string, other int")
    got = main_text.extract_main_text(rows).orderBy("page_id").collect()
    assert [r.text for r in got] == ["", "", "plain text", "", "deep", "a", "<x"]
    assert [r.n_chars for r in got] == [len(r.text) for r in got]


def test_archive_round_trip(spark, scratch):
    # Many copies of one payload, one url with many captures, small payloads, nulls, repeated rows.
    pages = [(i, f"http://Host{i % 7}.example.org/p/{i}", f"page {i} " * 20) for i in range(100)]
    pages += [(200 + i, "http://hot.example.org/", "copied " * 30) for i in range(50)]
    pages += [(300, None, None), (301, "", "tiny"), (302, "odd\r\nurl\t\u00e9", "tiny"), (303, "x", "\r\n\r\n" * 40)]
    pages += [(199, "http://z.org", "copied " * 30)] * 2
    captures = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string")
                                          .repartition(5), scratch)
    index = web_archive.build_index(captures, scratch, block_captures=8)
    got = web_archive.look_up(index, captures).collect()
    want = []
    for page_id, url, html in pages:
        raw = (html or "").encode()
        revisit = html == "copied " * 30 and page_id != 199
        want.append((page_id, url or None if url is None else url, "revisit" if revisit else "response",
                     199 if revisit else None, len(raw), hashlib.sha256(raw).hexdigest(), None if revisit else raw))
    key = lambda r: (r[0], r[5])
    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)

    asked = spark.createDataFrame([("http://hot.example.org/",), ("http://unknown.org/",)], "url string")
    found = web_archive.look_up(index, asked.select(url_key(F.col("url")).alias("url_key")))
    assert sorted(r.page_id for r in found.collect()) == list(range(200, 250))


def test_empty_archive(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    captures = web_archive.write_archives(none, scratch)
    assert web_archive.look_up(web_archive.build_index(captures, scratch), captures).count() == 0
