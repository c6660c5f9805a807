"""Card splitting and field extraction on made-up pages, and a plain-Python re-check of
the extraction rules on the sample fetch log."""

import os
import re

import pyarrow as pa
from pyspark.sql import functions as F

from leadforge.operators import crawl, extract, html_cards
from leadforge import rules

# A made-up listing page: nested cards, a script and a comment holding <article>,
# entities, an unclosed <p>, void tags and a page-level time element.
PAGE = """<html><head><title>Deals &amp; rounds | Dealwire</title>
<meta property="article:published_time" content=" 2024-06-01T09:00:00Z ">
<script>var s = "<article>not a card</article>";</script></head>
<body><time datetime="2024-05-05"></time><img src=x.png><br>
<article><h2>Acme Pay - Funding</h2><span class="tag">Payments</span>
<time datetime="2024-06-20T01:00:00+05:30"></time><a href="/story/acme">Read</a>
<p>Bengaluru firm raises $12 Mn in Series A led by Alpha and Beta. More soon.</article>
<!-- <article>hidden</article> -->
<article><h3><b>Beta</b>&nbsp;<i>Labs</i> | DEALWIRE </h3>
<a href=" https://other.example/x ">x</a><p>Raised &#8377; 50 Cr, investors include: Gamma, Delta and Zeta.
Seed round in New Delhi. Published 5 March 2024.</p>
<article><a>no href</a><p>inner card text</p></article></article>
</body></html>"""


def cards_of(spark, html, base="https://dealwire.example/funding", source="dealwire"):
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    cards = html_cards.split_cards(pages)
    cards = cards.withColumn("base_url", F.lit(base)).withColumn("source", F.lit(source))
    return extract.extract_fields(cards, ["dealwire", "capitalbrief"]).orderBy("card_pos")


def test_cards_and_fields(spark):
    rows = cards_of(spark, PAGE).collect()
    assert [r["tag"] for r in rows] == ["article", "article", "article"]
    first, second, inner = rows
    assert first["_name"] == "Acme Pay"
    assert first["_amount"] == "$ 12 Mn"
    assert first["_round"] == "Series A"
    assert first["_sector"] == "Payments"
    assert first["_investors"] == "Alpha, Beta"
    assert first["_city"] == "Bengaluru"
    assert first["_date"] == "2024-06-20T01:00:00+05:30"
    assert first["_url"] == "https://dealwire.example/story/acme"
    assert second["name_raw"] == "BetaLabs| DEALWIRE"
    assert second["_name"] == "BetaLabs"
    assert second["_amount"] == "₹ 50 Cr"
    assert second["_investors"] == "Gamma, Delta, Zeta"
    assert second["_round"] == "Seed"
    assert second["_city"] == "Delhi"
    assert second["_url"] == "https://other.example/x"
    assert second["_date"] == "2024-05-05"
    assert "inner card text" in second["card_text"]
    assert inner["_url"] == "https://dealwire.example/funding"
    assert inner["_name"] == "Deals & rounds"
    assert inner["_sector"] == "Unknown"


def test_fallback_cards_and_bad_pages(spark):
    html = '<div class="Story-Card"><h2>One</h2><div class="RESULT"><h2>Two</h2></div></div><section class="x">no</section>'
    rows = cards_of(spark, html).collect()
    assert [(r["tag"], r["_name"]) for r in rows] == [("div", "One"), ("div", "Two")]
    assert cards_of(spark, "<html><body>Request blocked.</body></html>").count() == 0
    assert cards_of(spark, "<<<>>><article").count() >= 0


def _py_first_word(text, words, default):
    for w in words:
        if re.search(r"(?<![\w])" + re.escape(w) + r"(?![\w])", text, re.IGNORECASE):
            return w
    return default


def _py_investors(text):
    low = text.lower()
    for trig in rules.INVESTOR_TRIGGERS:
        idx = low.find(trig)
        if idx < 0:
            continue
        tail = text[idx + len(trig):]
        m = re.search(r"[.\n]", tail)
        chunk = tail[: m.start()] if m else tail
        chunk = re.sub(r"\s+", " ", chunk.strip(" \t:-"))
        parts = [p.strip() for p in re.split(r",|\band\b", chunk, flags=re.IGNORECASE)]
        parts = [p for p in parts if p]
        if parts:
            return ", ".join(parts)
    return "Unknown"


def test_rules_match_plain_python_on_sample_pages(spark, sf_small):
    pages = spark.read.parquet(os.path.join(sf_small, "fetched_pages.parquet"))
    sources = spark.read.parquet(os.path.join(sf_small, "news_sources.parquet"))
    fields = crawl.page_cards(pages, sources).select("card_text", "_round", "_city", "_investors").collect()
    assert fields, "the sample fetch log has cards"
    for r in fields:
        assert r["_round"] == _py_first_word(r["card_text"], rules.ROUNDS, "Undisclosed")
        assert r["_city"] == _py_first_word(r["card_text"], rules.CITIES, "Unknown")
        assert r["_investors"] == _py_investors(r["card_text"])


def test_crawl_fallback(spark):
    sources = spark.createDataFrame(
        [("p", "primary", "https://p.example/f"), ("s", "secondary", "https://s.example/f")], "source string, role string, base_url string"
    )
    log = [(1, 10, "p", "https://p.example/f", n, st, None) for n, st in enumerate([200, 500, 403, 200, 200], start=1)]
    pages = spark.createDataFrame(log, "run_id long, page_id long, source string, base_url string, page_num int, status int, html string")
    pages = pages.withColumn("page_id", F.col("page_num").cast("long") + 100)
    stats = crawl.crawl_stats(pages).collect()[0]
    assert (stats["attempted"], stats["successful"], stats["failed"], stats["blocked"]) == (3, 1, 1, 1)
    assert crawl.source_fallback(pages, sources).collect()[0]["chosen_source"] == "s"

    def run_with(n_cards):
        body = "".join(f"<article><h2>C{i}</h2></article>" for i in range(n_cards))
        rows = [(2, 200, "p", "https://p.example/f", 1, 200, body)]
        df = spark.createDataFrame(rows, "run_id long, page_id long, source string, base_url string, page_num int, status int, html string")
        return crawl.source_fallback(df, sources).collect()[0]["chosen_source"]

    assert run_with(4) == "s"
    assert run_with(5) == "p"


def test_sql_table_function(spark):
    html_cards.register_sql_function(spark)
    spark.createDataFrame([(1, PAGE)], "page_id long, html string").createOrReplaceTempView("made_up_pages")
    rows = spark.sql(
        "SELECT page_id, c.card_pos, c.h2 FROM made_up_pages, LATERAL split_cards(html) c ORDER BY c.card_pos"
    ).collect()
    assert [(r["card_pos"], r["h2"]) for r in rows] == [(0, "Acme Pay - Funding"), (1, None), (2, None)]


def card_batches(n_pages=300):
    """What one Arrow batch of made-up pages becomes: each page has two cards and much markup."""
    html = "<article>one</article>" + "<br>" * 5000 + "<article>two <b>{}</b></article>"
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(n_pages)), "html": [html.format(k) for k in range(n_pages)], "run_id": [k * 7 for k in range(n_pages)]})
    return list(html_cards._cards_of_batches(("run_id",))(iter([pages])))


def test_cards_of_a_large_batch_are_handed_over_in_parts():
    parts = card_batches()
    assert max(p.num_rows for p in parts) < 150 and sum(p.num_rows for p in parts) == 600
    rows = [r for p in parts for r in p.to_pylist()]
    assert all(r["run_id"] == r["page_id"] * 7 for r in rows)


def test_cards_keep_their_positions_across_parts():
    parts = card_batches()
    assert len(parts) > 1
    assert [(r["page_id"], r["card_pos"], r["tag"]) for p in parts for r in p.to_pylist()] == [(k, pos, "article") for k in range(300) for pos in (0, 1)]


def test_card_texts_are_whole_across_parts():
    parts = card_batches()
    assert len(parts) > 1
    assert [r["card_text"] for p in parts for r in p.to_pylist()] == [text for k in range(300) for text in ("one", f"two {k}")]
