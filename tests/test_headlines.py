import datetime as dt

from pyspark.sql import functions as F

from relaydesk.functions import text as X
from relaydesk.operators.asof import asof_latest
from tests.helpers import table_df

LEXICON_CASES = {
    "Quarterly profit and growth beat forecasts": 2,
    "Profit, profit and more PROFIT": 1,
    "Shares gain after the vote": 2,
    "Engine failure grounds the fleet": 0,
    "Chair said nothing to the news desk": 2,
    "Lawsuit follows layoff scandal": -3,
    "scandal loss lawsuit drop failure layoff": -5,
    "surge profit gain growth success new": 7,
}


def test_lexicon_cases(spark):
    df = spark.createDataFrame([(t,) for t in LEXICON_CASES], "t string")
    got = {r.t: r.s for r in df.select("t", X.lexicon_score(F.col("t")).alias("s")).collect()}
    assert got == LEXICON_CASES


def test_asof_matches_brute_force(spark):
    base = dt.datetime(2026, 3, 1)
    pages = [(i, f"C{i % 3}", base + dt.timedelta(minutes=37 * i), "u", "") for i in range(60)]
    pages.append((100, "C1", base + dt.timedelta(minutes=37 * 10), "u", ""))  # same time as page 10: tie
    reqs = [(1000 + j, f"C{j % 4}", base + dt.timedelta(minutes=53 * j)) for j in range(50)]
    left = spark.createDataFrame(reqs, "seq long, company string, received_at timestamp")
    right = table_df(spark, "news_pages", pages)
    got = {r.seq: r.page_id for r in asof_latest(left, right, "company", "received_at", "fetched_at", ["page_id"],
                                                 ["page_id"], "seq", bucket_seconds=600).collect()}
    for seq, company, t in reqs:
        cands = [(f, p) for p, c, f, _, _ in pages if c == company and f <= t]
        assert got[seq] == (max(cands)[1] if cands else None), seq


def _etree_candidates(html):
    """Independent extraction for well-formed pages: strip scripts, styles, comments and
    the doctype with regexes, then walk the tree with xml.etree."""
    import html as htmllib
    import re
    import xml.etree.ElementTree as ET
    body = re.sub(r"<!DOCTYPE[^>]*>", "", html, flags=re.I)
    body = re.sub(r"<!--.*?-->", "", body, flags=re.S)
    body = re.sub(r"<(script|style)\b[^>]*>.*?</\1>", "", body, flags=re.S | re.I)
    body = re.sub(r"&(?!#?\w+;)", "&amp;", body)
    body = re.sub(r"&(?!amp;|lt;|gt;|quot;|apos;|#)(\w+);", lambda m: htmllib.unescape(m.group(0)), body)
    root = ET.fromstring(body)
    out = []

    def walk(el, in_article):
        tag = el.tag.lower()
        if tag == "h3" or (tag == "a" and in_article):
            out.append((tag, re.sub(r"[ \t\r\n\f]+", " ", "".join(el.itertext()))))
        for child in el:
            walk(child, in_article or tag == "article")
    walk(root, False)
    return out
