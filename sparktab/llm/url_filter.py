"""URL filter: rules on hosts and paths, and block decisions that reach a page's aliases.

Addresses are aliases when they differ only in what leaves the page the same
(scheme, ``www.`` or ``m.``, fragment, query, ``.html``, a closing slash), or
when pages declare it: a canonical link or a redirect joins two addresses,
and connected components carry that on over any number of steps.
Everything is DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.llm.components import connected_components
from sparktab.llm.storage import fresh_name, materialise

# Addresses that a page names as its canonical form or redirects to.
CANONICAL_LINK = r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
BASE_ADDRESS = r"""(?i)<base\b[^>]*\bhref=["']?([^"'\s>]+)"""
REDIRECT = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)"""
_ORIGIN = r"^[^:/?#]+://[^/?#]*"  # scheme and host of an address


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path from its slash up to the query or fragment; empty for null or without ``://``."""
    return F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), r"^[^/?#]*([^?#]*)", 1)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used; plans stay small."""
    return F.transform(F.array(value), use)[0]


def _without_dots(path: Column) -> Column:
    """A path whose ``.`` and ``..`` segments are followed."""
    def follow(done: Column, part: Column) -> Column:
        above = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))  # the first is what stands before the first slash
        return F.when(part == "..", above).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), follow), "/")).otherwise(path)


def resolved(base: Column, target: Column) -> Column:
    """The full address of a link that may be relative to ``base``."""
    return _once(base, lambda b: _once(target, lambda t: _once(_joined(b, t), _tidy)))


def _joined(base: Column, target: Column) -> Column:
    folder = F.regexp_extract(path_of(base), "^(?s:.*)/", 0)
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(base, "^[^:/?#]+:", 0), target))
            .when(target.startswith("/"), F.concat(F.regexp_extract(base, _ORIGIN, 0), target))
            .when(target.rlike("^([?#]|$)"), F.concat(F.regexp_extract(base, "^[^?#]*", 0), target))
            .otherwise(F.concat(F.regexp_extract(base, _ORIGIN, 0), F.when(folder == "", "/").otherwise(folder), target)))


def _tidy(full: Column) -> Column:
    start = F.regexp_extract(full, _ORIGIN, 0)
    return F.when(start == "", full).otherwise(F.concat(start, _once(path_of(full), _without_dots), F.regexp_extract(full, r"(?s)[?#].*", 0)))


def alias_key(url: Column) -> Column:
    """What addresses of the same page share; null without a host."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(\.html?|/+)$", "")
    return F.when(host != "", F.concat(host, path))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(length, rule, action) of the longest rule that fits, else null.

    A rule ``host/path`` fits its host and all subdomains where the path
    starts with the rule's.  Of two rules with one text, ``block`` counts.
    """
    fitting = []
    for action, rule in rules:
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(action).alias("action"))))
    return F.array_max(F.array(*fitting, F.lit(None).cast("struct<length:int,rule:string,action:string>")))


def judge(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url", html_col: str = "html",
          links: DataFrame | None = None) -> DataFrame:
    """``pages`` with host, path, rule and verdict (columns of these names are replaced).

    ``rules`` are pairs of ``allow`` or ``block`` and ``host/path``.  A page
    that a rule fits gets the rule's verdict.  Any other page is blocked if
    a rule blocks one of its aliases and none explicitly allows one; without
    any decision, or without an address, it is allowed.  ``links`` adds known
    redirects as columns ``source`` and ``target``.  Relative targets are
    resolved as browsers do.
    """
    url = F.col(url_col)
    made = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in made]
    alias, barred, longest = (fresh_name(pages, n) for n in ("_alias", "_blocked", "_longest"))
    targets = F.concat(*[F.regexp_extract_all(html_col, F.lit(pattern), F.lit(1)) for pattern in (CANONICAL_LINK, REDIRECT)])
    base = resolved(url, F.regexp_extract(html_col, BASE_ADDRESS, 1))
    found = (pages.select(url.alias("source"), base.alias("base"), F.explode(targets).alias("target"))
             .select("source", resolved(F.col("base"), F.col("target")).alias("url")))
    declared = [found.select(alias_key(F.col("source")).alias("a"), alias_key(F.col("url")).alias("b"), "url")]
    if links is not None:
        links = links.select("source", resolved(F.col("source"), F.col("target")).alias("target"))
        declared.append(links.select(alias_key(F.col("source")).alias("a"), alias_key(F.col("target")).alias("b"), F.col("target").alias("url")))
        declared.append(links.select(alias_key(F.col("source")).alias("a"), alias_key(F.col("target")).alias("b"), F.col("source").alias("url")))
    known = declared[0]
    for more in declared[1:]:
        known = known.union(more)
    known = materialise(known.where("a is not null and b is not null"), "page-links")
    roots = connected_components(known, "a", "b").withColumnRenamed("node", "alias")

    addresses = pages.select(url.alias("url")).union(known.select("url"))
    ruled = addresses.select(alias_key(F.col("url")).alias("alias"), longest_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["action"].alias("action"))
    per_alias = materialise(ruled.where("alias is not null").groupBy("alias").agg(
        F.bool_or(F.coalesce(F.col("action") == "allow", F.lit(False))).alias("allowed"),
        F.bool_or(F.coalesce(F.col("action") == "block", F.lit(False))).alias("blocked")), "alias-decisions")
    grouped = materialise(per_alias.join(roots, "alias", "left").withColumn("root", F.coalesce("root", "alias")), "alias-groups")
    decided = grouped.groupBy("root").agg(F.bool_or("allowed").alias("any_allowed"), F.bool_or("blocked").alias("any_blocked"))
    blocked = materialise(grouped.join(decided.where("any_blocked and not any_allowed").select("root"), "root")
                          .select(F.col("alias").alias(alias), F.lit(True).alias(barred)), "blocked-aliases")

    own = pages.select(*kept, host_of(url).alias("host"), path_of(url).alias("path"),
                       longest_rule(host_of(url), path_of(url), rules).alias(longest), alias_key(url).alias(alias))
    verdict = F.coalesce(F.col(longest)["action"], F.when(F.col(barred), F.lit("block")), F.lit("allow"))
    return own.join(blocked, alias, "left").select(*kept, "host", "path", F.col(longest)["rule"].alias("rule"), verdict.alias("verdict"))
