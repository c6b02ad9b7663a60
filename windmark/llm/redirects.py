"""URL filtering that follows redirects: aliases of a blocked page are blocked too.

Written rules decide first.  For addresses without a rule, pages that redirect to each
other or name each other as canonical form one group, found as connected components.
A group with an explicitly allowed address is allowed; else, with a blocked one,
blocked; else allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.llm.common import durable, read_table
from windmark.llm.urls import canonical_url, resolved_url_udf, url_host, url_path
from windmark.operators.components import connected_components

# (verdict, host and start of the path).  The longest rule that fits decides.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
# Rules become one expression; a list of another order of size would need a join.
MAX_RULES = 1000

# Where a page says what its address should be: a canonical link or an immediate refresh.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule for the host or a domain above it; null if none fits."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules")
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_aliases(pages: DataFrame) -> DataFrame:
    """``url, target`` for pages (``url, html``) that name another address as theirs.

    Targets may be relative to the page.  Pages without an address or such a link give no row.
    """
    html = pages.where("url is not null").select("url", F.explode(F.array(
        F.when(F.lower("html").contains("canonical"), F.regexp_extract("html", CANONICAL, 1)),
        F.when(F.lower("html").contains("refresh"), F.regexp_extract("html", REFRESH, 1)))).alias("target"))
    return html.where("target != ''").select("url", resolved_url_udf()("url", "target").alias("target"))


def judge_urls(pages: DataFrame, aliases: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``aliases`` has ``url, target``: redirects and canonical links.  Addresses count as one
    if their canonical forms are equal.  Addresses that are null or have no ``://`` have
    an empty host and path, no rule and no aliases, and are allowed.  Repeated rows come
    back as often as they occur.
    """
    judged = lambda df: (df.withColumns({"host": url_host("url"), "path": url_path("url"), "page": canonical_url("url")})
                         .withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules)))
    edges = durable(aliases.select("url", "target"))
    ends = edges.select(F.explode(F.array("url", "target")).alias("url"))
    groups = connected_components(edges.select(canonical_url("url").alias("src"), canonical_url("target").alias("dst")))
    own = judged(pages.select("page_id", "url"))

    known = own.select("page", "own").unionByName(judged(ends).select("page", "own")).where("own is not null and page is not null")
    explicit = known.groupBy("page").agg(F.bool_or(F.col("own.verdict") == "allow").alias("allowed"))
    grouped = explicit.join(groups, F.col("page") == F.col("node"), "left").withColumn("group", F.coalesce("component", "page"))
    decided = grouped.groupBy("group").agg(F.bool_or("allowed").alias("allowed"))

    members = own.join(groups, F.col("page") == F.col("node"), "left").withColumn("member_of", F.coalesce("component", "page"))
    inherited = F.when(F.col("allowed") == F.lit(False), "block").otherwise("allow")
    return (members.join(decided, F.col("member_of") == F.col("group"), "left")
            .select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", inherited).alias("verdict")))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's address, by its rule or its aliases."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, page_aliases(pages))
