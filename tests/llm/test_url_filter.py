import random

from pyspark.sql import functions as F

from tunekeep.llm.url_filter import (SITE_RULES, Combinations, SiteRules, judge_urls, labelled_pages, mine_combinations,
                                     split_url)


def plain_rule(url):
    """The longest fitting rule, by trying each."""
    host, path, _ = split_url(url)
    fits = [(len(h + p), h + p, verdict) for h, p, verdict in SITE_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def test_rules_equal_trying_each(spark):
    draw = random.Random(3)
    hosts = ["com", "a.com", "example.com", "EXAMPLE.com", "www.example.com", "x.www.example.com", "notexample.com", "net",
             "b.net", "org", "", "com.", ".com", "a.net:80"]
    urls = [f"{draw.choice(['http', 'https', ''])}://{draw.choice(hosts)}{draw.choice(['', '/', '/en', '/en/', '/en/1', '/es/2?x=/fr/', '/fr/#top', '?a', '#b'])}"
            for _ in range(500)] + [None, "", "no address", "a://b://c", "http://" + "x." * 50_000 + "com/"]
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(urls)], "page_id long, url string, host string")
    got = judge_urls(pages, SITE_RULES, Combinations([])).collect()
    assert {(r.page_id, r.rule, r.verdict) for r in got} == {
        (k, rule, verdict or "allow") for k, (rule, verdict) in enumerate(map(plain_rule, urls))}
    assert {(r.host, r.path) for r in got if urls[r.page_id] in (None, "", "no address")} == {("", "")}
    assert judge_urls(pages.limit(0), SITE_RULES, Combinations([])).count() == 0


def test_equally_long_rules():
    assert SiteRules([("b.c", "/", "allow"), ("c", "/ab", "block")]).longest("b.c", "/ab") == ("b.c/", "allow")


def made_up_pages(count, seed):
    """Addresses of which those with both a lottery host and a bonus path are unwanted, but for a few."""
    draw, rows = random.Random(seed), []
    for _ in range(count):
        lottery, bonus = draw.random() < 0.3, draw.random() < 0.3
        host = f"{draw.choice(['lottery', 'luck']) if lottery else draw.choice(['news', 'shop', 'blog'])}{'-' if lottery else '.'}{draw.randrange(50)}.example"
        url = f"https://{'lottery.' if lottery else ''}{host}/{'bonus' if bonus else draw.choice(['about', 'item'])}/{draw.randrange(10**6)}?ref={draw.randrange(9)}"
        rows.append((url, int((lottery and bonus) != (draw.random() < 0.03))))
    return rows


def test_combinations_tell_pages_not_learnt_from(spark):
    learnt = spark.createDataFrame(made_up_pages(4000, 1) + [(None, 1), ("x", None), ("https://a.b/", 7)], "url string, unwanted int")
    found = mine_combinations(learnt)
    held = made_up_pages(1000, 2)
    pages = spark.createDataFrame([(k, url) for k, (url, _) in enumerate(held)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, (), found).collect()}
    assert sum((got[k] == "block") == bad for k, (_, bad) in enumerate(held)) >= 950
    # Neither part is enough alone.
    assert all(len(c) > 1 for own in found.by_part.values() for c in own)
    assert not mine_combinations(learnt.limit(0)).by_part and not mine_combinations(learnt.withColumn("unwanted", F.lit(0))).by_part


def test_labels_reach_the_pages_that_show_their_document(spark):
    pages = spark.createDataFrame([("https://a.b/en/7?p=9",), ("https://a.b/8.html#3",), ("https://a.b/9/",), ("https://a.b/7x/c",), (None,)], "url string")
    labels = spark.createDataFrame([(7, 1, 1), (8, 0, None), (9, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert sorted(tuple(r) for r in labelled_pages(pages, labels).collect()) == [
        ("https://a.b/8.html#3", 1), ("https://a.b/9/", 0), ("https://a.b/en/7?p=9", 1)]
