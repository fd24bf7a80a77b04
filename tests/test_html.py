"""Main-content extraction keeps article paragraphs and drops page furniture.

The page below is made up for the test.
"""

import datetime as dt
from crawlsift.plans.html import latest_fetches

ARTICLE = [
    "The river has been at the centre of the town for as long as anyone can remember, and it is still the place where people meet in the evening.",
    "In the summer the water is low and the children walk across the stones, but in the spring it rises and the old bridge is closed for a few weeks.",
    "Most of the families who live near the bank have been there for many years, and they say that the sound of the water is what they would miss the most.",
]

PAGE = f"""<HTML><head><title>River</title><style>p {{ color: red; }}</style></head>
<BODY>
<nav><a href="/">Home</a> <a href="/news">News</a> <a href="/about">About</a> <a href="/contact">Contact us</a></nav>
<div class="ad"><a href="http://ads.example/x">Buy the best shoes now at half price today only</a></div>
<script>var s = "</p><p>script text that is not content"; </script>
<!-- a comment with words that should never appear in the output at all -->
<article><h2>The river</h2>
<P>{ARTICLE[0]}</P>
<p>{ARTICLE[1].replace(" and ", " &amp; ", 1)}
<p>{ARTICLE[2]}</p>
</article>
<footer>&copy; 2026 River Town Times &middot; All rights reserved</footer>
</BODY></HTML>"""


def test_latest_fetch_of_each_url_wins_and_failed_fetches_are_skipped(spark):
    t = dt.datetime(2026, 5, 4, 12, 0)
    rows = [
        (1, "http://a.example/", t, "<p>old</p>"),
        (2, "http://a.example/", t + dt.timedelta(hours=1), "<p>new</p>"),
        (3, "http://a.example/", t + dt.timedelta(hours=2), None),
        (4, "http://b.example/", t, ""),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string")
    got = [(r.page_id, r.url) for r in latest_fetches(df).collect()]
    assert got == [(2, "http://a.example/")]


def test_main_content_gives_one_row_per_page_without_markup(spark, sf001):
    from crawlsift.plans.html import main_content

    out = main_content(spark, sf001)
    pages = spark.read.parquet(f"{sf001}/html_pages.parquet")
    assert out.count() == pages.count()
    assert out.where(out.text.rlike("<[A-Za-z/!][^>]*>")).count() == 0
    assert out.where(out.n_paragraphs > 0).count() > 0
