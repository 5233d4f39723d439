"""URL filtering that follows pages to their aliases.

A rule decides the pages it fits. Redirects, canonical links and spellings of
one address make pages equivalent; a page that no rule fits takes the decision
of its equivalents, where an explicit allow outranks any block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components

# Parameters that tell where a visitor came from.
_TRACKING = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower_ascii(c: Column) -> Column:
    return F.translate(c, _CAPITALS, _CAPITALS.lower())


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in small letters."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_address(url: Column) -> Column:
    """One spelling for the addresses under which a site serves the same page.

    Scheme, fragment, a leading ``www.`` or ``m.``, a closing slash, an ``.html``
    ending and the parameters of ``_TRACKING`` do not distinguish pages; the rest
    of the query does. Null where there is no host.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(\.html?|/+)$", "")
    query = F.split(F.regexp_extract(url, r"(?s)://[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.filter(query, lambda p: (p != "") & ~p.rlike(_TRACKING)), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def resolved(target: Column, url: Column) -> Column:
    """The address that a link ``target`` on the page ``url`` leads to.

    Queries and fragments of ``target`` stay; a target with another scheme than
    ``scheme://``, such as ``mailto:``, gives null.
    """
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    path = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    folder = F.regexp_extract(url_path(url), r"(?s)^(.*/)", 1)
    full = F.when(path.startswith("/"), path).when(path == "", url_path(url)) \
            .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    # "." stays in the folder and ".." leaves it; both close with a slash at the end.
    parts = F.split(F.regexp_replace(full, r"/(\.\.?)$", "/$1/"), "/")
    kept = F.aggregate(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), F.array().cast("array<string>"),
        lambda done, part: F.when(part == ".", done)
                            .when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                            .otherwise(F.concat(done, F.array(part))))
    rest = F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    # A target without path and query stays on the page, whose query it keeps.
    own = F.regexp_extract(url, r"(?s)://[^?#]*(\?[^#]*)", 1)
    rest = F.when((path == "") & ~rest.startswith("?"), F.concat(own, rest)).otherwise(rest)
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
             .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
             .when(target.startswith("//"), F.concat(F.lit("http:"), target))
             .when(site != "", F.concat(site, F.lit("/"), F.array_join(kept, "/"), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) of canonical links and redirects written in the pages' HTML."""
    link = F.regexp_extract("html", r"""(?i)<link\s[^>]*rel=["']?canonical["']?[^>]*>""", 0)
    refresh = F.regexp_extract("html", r"""(?i)<meta\s[^>]*http-equiv=["']?refresh["']?[^>]*>""", 0)
    targets = F.array(F.regexp_extract(link, r"""(?i)href=["']?([^"'\s>]+)""", 1),
                      F.regexp_extract(refresh, r"""(?i)url=["']?([^"'\s>]+)""", 1))
    return pages.select("url", F.explode(targets).alias("target")).where("target <> ''")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]],
                links: DataFrame) -> DataFrame:
    """Allow or block every page.

    ``pages`` has ``page_id`` and ``url``. ``rules`` is a short list of
    (verdict, host, path): a rule fits its host and all subdomains where the
    page's path starts with the rule's; the longest fitting rule wins.
    ``links`` has the redirect and canonical edges as (``url``, ``target``); a
    relative target counts from its url, and one without a host is no edge.
    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (null if none fits) and ``verdict``. Without a rule the verdict is that of
    the equivalent pages: allow if a rule allows one of them, else block if a
    rule blocks one, else allow. Null or malformed addresses have an empty
    host and path and no equivalents; repeated rows each get a row.
    """
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, on, under in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(under)
        rule = F.when(fits, F.lit(on + under)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    judged = (pages.select("page_id", "url", url_host(F.col("url")).alias("host"),
                           url_path(F.col("url")).alias("path"))
                   .withColumns({"rule": rule, "own": verdict,
                                 "node": F.xxhash64(canonical_address(F.col("url"))),
                                 "named": host != ""}))
    # The hash of a null is a number, so edges without an address go before it.
    ends = links.select(canonical_address(F.col("url")).alias("a"),
                        canonical_address(resolved(F.col("target"), F.col("url"))).alias("b")) \
                .where("a is not null and b is not null")
    group = components(ends.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")))
    judged = (judged.join(group, "node", "left")
                    .withColumn("group", F.when(F.col("named"), F.coalesce("component", "node"))))
    passed_on = (judged.where("own is not null").groupBy("group")
                       .agg(F.min("own").alias("passed_on")))  # 'allow' sorts before 'block'
    return (judged.join(passed_on, "group", "left")
                  .select("page_id", "host", "path", "rule",
                          F.coalesce("own", "passed_on", F.lit("allow")).alias("verdict")))
