"""Allow or block pages by their address alone.

Rules that people set come first.  Where none fits, association rules decide:
frequent combinations of address parts, mined with FP-growth from labelled
pages, that occur almost only in unwanted ones.
"""

from __future__ import annotations

import re
import string

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekeep.operators.staging import staged

# Host, path and verdict of the rules set by hand.  A rule also covers all subdomains of its host.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Share of labelled pages that must be unwanted and hold a combination.
LEAST_SUPPORT = 0.002
# Share of unwanted pages among those with a combination, drawn towards the overall share by PRIOR pages.
LEAST_CONFIDENCE = 0.6
PRIOR = 10
# Frequent parts of one address that are mined, rarest first: combinations double with each.
MOST_PARTS = 16
UNWANTED = "unwanted"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: str | None) -> tuple[str, str, str]:
    """Host (A-Z in lower case), path, and what follows it; all empty for a null or an address without ``://``."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return host.translate(LOWER), path, rest[len(host) + len(path):]


def url_parts(url: str | None) -> set[str]:
    """The labels of the host and the words of path and query, each marked by its place."""
    host, path, query = split_url(url)
    return ({f"host {word}" for word in re.split(r"[.-]", host) if word}
            | {f"path {word}" for word in re.findall(r"\w+", path)} | {f"query {word}" for word in re.findall(r"\w+", query)})


class SiteRules:
    """Rules set by hand, found by host."""

    def __init__(self, rules):
        self.by_host: dict[str, list] = {}
        for host, path, verdict in rules:
            self.by_host.setdefault(host, []).append((path, verdict))

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, as text, and its verdict; of equally long ones that with the longer host."""
        found = (-1, -1, None, None)
        while True:
            for start, verdict in self.by_host.get(host, ()):
                if path.startswith(start):
                    found = max(found, (len(host) + len(start), len(host), host + start, verdict), key=lambda rule: rule[:2])
            if "." not in host:
                return found[2:]
            host = host.partition(".")[2]


class Combinations:
    """Mined combinations of parts, each listed under one of its parts."""

    def __init__(self, combinations: list[frozenset[str]]):
        self.by_part: dict[str, list[frozenset[str]]] = {}
        for combination in sorted(combinations, key=lambda c: (len(c), sorted(c))):
            # One that holds a shorter one adds nothing.
            if not self.fit(combination):
                self.by_part.setdefault(min(combination), []).append(combination)

    def fit(self, parts) -> bool:
        return any(combination <= parts for part in parts for combination in self.by_part.get(part, ()))


def mine_combinations(labelled: DataFrame) -> Combinations:
    """Combinations of address parts that tell unwanted pages.

    ``labelled`` has ``url`` and ``unwanted`` (0 or 1); rows with another value or
    without parts are ignored, repeated rows count each.  Parts that occur in just
    the same addresses are mined as one.  The number of combinations depends on
    the least support, not on the size of the table.
    """
    def listed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("url"), batch.column("unwanted"),
                                              pa.array([sorted(url_parts(url)) for url in batch.column("url").to_pylist()],
                                                       pa.list_(pa.string()))], names=["url", "unwanted", "parts"])

    rows = staged(labelled.select("url", F.col("unwanted").cast("int").alias("unwanted")).filter("unwanted in (0, 1)")
                  .mapInArrow(listed, "url string, unwanted int, parts array<string>").filter(F.size("parts") > 0), "url-parts")
    total, bad = rows.agg(F.count("*"), F.coalesce(F.sum("unwanted"), F.lit(0))).first()
    if not bad:
        return Combinations([])
    code, low = F.xxhash64("url"), F.lit((1 << 28) - 1)
    places = [F.sum(F.shiftrightunsigned(code, shift).bitwiseAND(low)) for shift in (0, 28)]
    frequent = (rows.select(F.explode("parts").alias("part"), "url", "unwanted").groupBy("part")
                .agg(F.count("*").alias("n"), F.sum("unwanted").alias("bad"), F.array(*places).alias("where"))
                .filter(F.col("bad") >= LEAST_SUPPORT * total).orderBy("n", "part").collect())
    first = {}
    for row in frequent:
        first.setdefault((row.n, *row["where"]), row.part)
    order = {part: place for place, part in enumerate(first.values())}

    def chosen(batches):
        for batch in batches:
            baskets = [sorted((part for part in parts if part in order), key=order.get)[:MOST_PARTS] + [UNWANTED] * unwanted
                       for parts, unwanted in zip(batch.column("parts").to_pylist(), batch.column("unwanted").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(baskets, pa.list_(pa.string()))], names=["items"])

    baskets = staged(rows.mapInArrow(chosen, "items array<string>"), "baskets")
    rules = FPGrowth(minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(baskets).associationRules
    hits = F.col("support") * total
    sure = (hits + PRIOR * bad / total) / (hits / F.col("confidence") + PRIOR) >= LEAST_CONFIDENCE
    return Combinations([frozenset(row.antecedent) for row in
                         rules.filter((F.element_at("consequent", 1) == UNWANTED) & sure).select("antecedent").collect()])


def judge_urls(pages: DataFrame, rules, combinations: Combinations) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` set by hand that fits best (or null) and the ``verdict`` of every row.

    ``pages`` has ``page_id`` and ``url``, other columns are ignored.  Without a
    fitting rule, a page is blocked if its address holds a mined combination.
    """
    def judged(batches):
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path, _ = split_url(url)
                rule, verdict = site.longest(host, path)
                rows.append((host, path, rule, verdict or ("block" if combinations.fit(url_parts(url)) else "allow")))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    site = SiteRules(rules)
    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(
        judged, "page_id long, host string, path string, rule string, verdict string")


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Addresses of pages that show a labelled document: its id is the last number in their path.

    Toxic documents and those of low quality are unwanted.
    """
    shown = F.try_to_number(F.regexp_extract(F.regexp_extract("url", r"^[^?#]*", 0), r"/([0-9]{1,18})[^0-9/]*/?$", 1), F.lit("9" * 18))
    known = labels.groupBy("doc_id").agg(F.max(((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")).alias("unwanted"))
    return pages.select("url", shown.cast("long").alias("doc_id")).join(known, "doc_id").select("url", "unwanted")


def filtered_pages(spark, base_dir: str) -> DataFrame:
    """Verdicts on every address of the ``pages`` table."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return judge_urls(pages, SITE_RULES, mine_combinations(labelled_pages(pages, labels)))
