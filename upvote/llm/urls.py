"""URL filters whose block decisions reach every alias of a blocked page.

A page's own rule decides it: the longest allow or block rule that fits.  Pages
that no rule fits take the decision of their aliases: addresses that differ
only in scheme, mobile or www prefix, tracking parameters, fragment or ending,
and pages tied together by redirects and canonical links, however long the
chain.  An explicit allow is never overturned by an alias.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upvote.llm.components import connected_components
from upvote.llm.rows import free_name

ALLOW, BLOCK = "allow", "block"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>"""


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """Host with A-Z in lower case; empty for a null address or one without ``://``."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path up to a query or fragment; empty for a null address or one without ``://``."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def same_page(url: Column) -> Column:
    """One spelling for addresses that show the same page, null if there is no host."""
    host = F.regexp_replace(url_host(url), r"^(?:www|m|mobile|amp)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(url_path(url), r"(?:/index)?(?:\.html?)?/*$", "")
    query = F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, r"(?i)(^|&)(?:utm_\w+|ref|fbclid|gclid)=[^&]*", ""), "^&", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def link_target(to: Column, host: Column, path: Column) -> Column:
    """Full address of a link on the page at ``host`` and ``path``; null for a link to no page, such as ``mailto:``."""
    name = F.regexp_extract(to, r"^[^?#]*", 0)
    folder = F.regexp_replace(path, r"[^/]*$", "")
    full = F.when(name.startswith("/"), name).when(name == "", path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), name))
    parts = F.aggregate(F.split(F.regexp_replace(full, "^/", ""), "/"), F.array().cast("array<string>"), lambda kept, part: (
        F.when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))))
    here = F.concat(F.lit("http://"), host, F.lit("/"), F.array_join(parts, "/"), F.regexp_extract(to, r"[?#].*", 0))
    return (F.when(to.startswith("//"), F.concat(F.lit("http:"), to)).when(to.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), to)
            .when(~to.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), here))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule is a host and a path, such as ``example.org/es/``; it fits that host and
    its subdomains where the path starts with the rule's.  Of equally long
    rules an allow wins.
    """
    order = sorted(rules, key=lambda r: (-len(r[1]), r[0] != ALLOW, r[1]))
    fits = []
    for verdict, rule in order:
        rule_host, _, rule_path = rule.partition("/")
        fit = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """Judge every page: adds ``host``, ``path``, ``rule``, ``verdict`` and ``alias_blocked``.

    ``rules`` is a policy list of (``allow`` or ``block``, rule) pairs.  Links
    between pages are read from canonical tags and refresh redirects in the
    page.  A page that neither a rule nor an alias decides is allowed, and so
    is one whose address is null or has no ``://``.  Every row is kept, repeats
    too; existing columns of the added names are replaced.
    """
    url = F.col(url_col)
    added = ("host", "path", "rule", "verdict", "alias_blocked")
    own = matching_rule(url_host(url), url_path(url), rules)
    seen = pages.select(F.xxhash64(same_page(url)).alias("page"), own["verdict"].alias("verdict"),
                        same_page(url).isNotNull().alias("known"), url_host(url).alias("host"), url_path(url).alias("path"), F.col(html_col).alias("html"))
    tag = F.concat(F.regexp_extract("html", _CANONICAL, 0), F.lit(" "), F.regexp_extract("html", _REFRESH, 0))
    links = (seen.where(F.col("known") & F.col("html").rlike(r"(?i)canonical|http-equiv=.?refresh"))
             .select("page", "host", "path", F.explode(F.regexp_extract_all(tag, F.lit(r"""(?i)(?:href=|url=)["']?([^"'>\s]+)"""), 1)).alias("to"))
             .withColumn("to", link_target(F.col("to"), F.col("host"), F.col("path"))))
    edges = links.select("page", F.xxhash64(same_page(F.col("to"))).alias("to"), same_page(F.col("to")).isNotNull().alias("ok")).where("ok")
    groups = connected_components(edges, "page", "to")
    blocked = (seen.where((F.col("verdict") == BLOCK) & F.col("known")).select("page").distinct()
               .join(groups, F.col("page") == F.col("node"), "left")
               .select(F.coalesce("component", "page").alias("component")).distinct())
    reached = (blocked.join(groups, "component", "left").select(F.coalesce("node", "component").alias("blocked_page")).distinct())
    pages = pages.drop(*added)
    page, reached_page = free_name(pages, "page"), free_name(pages, "blocked_page")
    reached = reached.withColumnRenamed("blocked_page", reached_page)
    marked = (pages.withColumns({page: F.when(same_page(url).isNotNull(), F.xxhash64(same_page(url)))})
              .join(reached, F.col(page) == F.col(reached_page), "left"))
    return (marked.withColumns({"host": url_host(url), "path": url_path(url), "rule": own["rule"],
                                "alias_blocked": F.col(reached_page).isNotNull()})
            .withColumn("verdict", F.coalesce(own["verdict"], F.when(F.col("alias_blocked"), BLOCK).otherwise(ALLOW)))
            .drop(page, reached_page))
