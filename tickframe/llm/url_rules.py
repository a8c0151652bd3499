"""Allow and block rules for web addresses, carried over to their aliases.

A rule names a host with its subdomains and the start of a path, such as
``example.com/shop/``.  Pages that no rule fits take the decision of the pages
that they are aliases of: addresses that differ only in what servers ignore,
and addresses joined by redirects and canonical links, directly or through
others.  Rules also fit the targets of links that aren't pages themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The declared canonical address of a page, and the target of its redirect.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
#: Query parameters that only say where a visitor came from.
TRACKING = r"(?<=[?&])(utm_[^=&#]*|ref|gclid|fbclid)=[^&#]*&?"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for null and where there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address without what servers ignore: scheme, a leading ``www.``,
    tracking parameters, fragment and last slash.  Null without a host."""
    query = F.regexp_extract(url, r"(?s)\A[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), r"[?&]\z", "")
    address = F.concat(F.regexp_replace(host_of(url), r"\Awww\.", ""), F.regexp_replace(path_of(url), r"/\z", ""), query)
    return F.when(host_of(url) != "", address)


def link_target(url: Column, target: Column) -> Column:
    """A link found on the page ``url`` as a full address."""
    site = F.concat(F.lit("http://"), host_of(url))
    return (F.when(target.contains("://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target != "", F.concat(site, F.regexp_replace(path_of(url), r"[^/]*\z", ""), target)))


def located(url: Column) -> Column:
    """An address's host and path, and the address without what servers ignore."""
    return F.struct(host_of(url).alias("host"), path_of(url).alias("path"), plain_address(url).alias("address"))


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, action)`` for the addresses that a rule fits, with
    the longest such rule; of two actions for one rule, allow wins.

    The host and each of its parent domains are looked up, so the join is on
    equal keys; Spark broadcasts the rules only while they are small.
    """
    split = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(split)),
                          lambda i: F.array_join(F.slice(split, i, F.size(split)), "."))
    known = rules.select("rule", "action", F.substring_index("rule", "/", 1).alias("domain"),
                         F.expr("substr(rule, instr(rule, '/'))").alias("start"))
    return (addresses.select("host", "path", F.explode(parents).alias("domain")).join(known, "domain")
            .where(F.col("path").startswith(F.col("start")))
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), F.col("action") == "allow", "rule", "action")).alias("best"))
            .select("host", "path", "best.rule", "best.action"))


def judge_pages(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
                html: str = "html") -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row per row of ``pages``.

    ``rules`` has the columns ``rule`` (a host, a slash and the start of a
    path) and ``action`` (``allow`` or ``block``).  A page that a rule fits gets
    the action of the longest.  Any other page is blocked when one of its
    aliases is blocked and none is explicitly allowed; otherwise it is allowed.
    A page with a null or broken url has an empty host, no aliases and is
    allowed.  Repeated rows are judged alike.
    """
    address = F.col(url)
    seen = materialize(pages.select(
        F.col(page_id).alias("page_id"), host_of(address).alias("host"), path_of(address).alias("path"),
        plain_address(address).alias("address"),
        F.array(*(located(link_target(address, F.regexp_extract(html, pattern, 1)))
                  for pattern in (CANONICAL, REDIRECT))).alias("targets")))
    ruled = fitting_rules(seen.select("host", "path").where("host != ''").distinct(), rules)
    judged = materialize(seen.join(ruled, ["host", "path"], "left"))
    links = judged.select(F.col("address").alias("a"), F.explode("targets.address").alias("b"))
    joined = connected_components(links).withColumnRenamed("node", "address")
    targets = judged.where("address is not null").select(F.inline("targets")).where("address is not null").distinct()
    fitted = targets.join(fitting_rules(targets.select("host", "path").distinct(), rules), ["host", "path"])
    decided = judged.where("action is not null").select("address", "action").union(fitted.select("address", "action")).groupBy("address").agg(
        F.bool_or(F.col("action") == "allow").alias("allowed"))
    groups = judged.select("address").union(targets.select("address")).where("address is not null").distinct().join(joined, "address", "left").select(
        "address", F.coalesce("component", "address").alias("component"))
    settled = groups.join(decided, "address").groupBy("component").agg(F.bool_or("allowed").alias("allowed"))
    by_alias = groups.join(settled, "component").select("address", "allowed")
    verdict = F.coalesce("action", F.when(~F.col("allowed"), "block").otherwise("allow"))
    return judged.join(by_alias, "address", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"))
