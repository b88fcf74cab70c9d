"""URL rules whose block decisions follow redirects and canonical links."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.common import cut_lineage
from carestar.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
AZ = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for all URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, AUTHORITY, 1), F.lit("")), AZ, AZ.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, AUTHORITY, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits (allow wins a tie), else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict == ALLOW)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges ``a``, ``b`` from pages to the URL that a canonical link or a meta refresh names.

    Relative targets are completed from the page's own URL. Pages without one and links to other
    schemes, such as mail addresses, or to a place on the same page are left out.
    """
    tag = r"(?is)<{}\b[^>]*\b{}\s*=\s*[\"']?{}\b[^>]*>"
    value = r"(?is)\b{}\s*=\s*(?:\"\s*{}([^\"]*)\"|'\s*{}([^']*)'|{}([^\s\"'>]+))"

    def attribute(of: Column, name: str, before: str = "") -> Column:
        pattern = value.format(name, before, before, before)
        return F.trim(F.concat(*[F.regexp_extract(of, pattern, i) for i in (1, 2, 3)]))

    canonical = attribute(F.regexp_extract(html, tag.format("link", "rel", "canonical"), 0), "href")
    refresh = attribute(F.regexp_extract(html, tag.format("meta", "http-equiv", "refresh"), 0), "content", r"[\d.]*\s*[;,]\s*url\s*=\s*[']?")
    has_link = F.col(html).rlike("(?i)canonical|http-equiv") & F.col(url).isNotNull()
    found = pages.where(has_link).select(F.col(url).alias("a"), F.explode(F.array(canonical, refresh)).alias("b"))
    found = found.withColumn("b", F.replace("b", F.lit("&amp;"), F.lit("&"))).where("b <> '' and b not like '#%'")
    scheme = F.regexp_extract("a", r"(?s)^(.*?)://", 1)
    site = F.concat(scheme, F.lit("://"), F.regexp_extract("a", AUTHORITY, 1))
    path = path_of(F.col("a"))
    target = (
        F.when(F.col("b").contains("://"), F.col("b"))
        .when(F.col("b").startswith("//"), F.concat(scheme, F.lit(":"), "b"))
        .when(F.col("b").startswith("/"), F.concat(site, without_dots(F.col("b"))))
        .when(F.col("b").startswith("?"), F.concat(site, path, "b"))
        .when(~F.col("b").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat(
            site, without_dots(F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)", 1), "b")))))
    return found.select("a", target.alias("b")).where("b is not null and a <> b")


def without_dots(path: Column) -> Column:
    """An absolute path, query included, without its ``.`` and ``..`` steps."""
    steps = F.split(F.regexp_extract(path, r"(?s)^/([^?#]*)", 1), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", up(done)).when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    return F.concat(F.lit("/"), F.array_join(walked, "/"), F.regexp_extract(path, r"(?s)^[^?#]*(.*)$", 1))


def url_verdicts(
    pages: DataFrame,
    rules: list[UrlRule],
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """One row per page: ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    A page's own rule decides. A page without one takes the decision of its aliases:
    all URLs connected over canonical links, refreshes and ``redirects`` (optional edges ``a``, ``b``)
    are one address. If a rule blocks one of them and none is explicitly allowed, the page is
    blocked; otherwise it is allowed. NULL URLs and URLs without ``://`` have an empty
    host and path and no aliases.
    """
    links = page_links(pages, url, html)
    if redirects is not None:
        links = links.unionAll(redirects.select("a", "b"))
    aliases = connected_components(links).select(F.col("node").alias("_url"), "component")
    own = rule_for(host_of(F.col("_url")), path_of(F.col("_url")), rules)["verdict"]
    judged = aliases.withColumn("own", own).groupBy("component").agg(
        F.max(F.col("own") == ALLOW).alias("allowed"), F.max(F.col("own") == BLOCK).alias("blocked"))
    blocked = judged.where("blocked and not coalesce(allowed, false)").select("component")
    blocked = cut_lineage(aliases.join(blocked, "component").select("_url"))
    named = pages.select(id_col, F.col(url).alias("_url")).select(
        "*", host_of(F.col("_url")).alias("host"), path_of(F.col("_url")).alias("path"))
    ruled = named.withColumn("_own", rule_for(F.col("host"), F.col("path"), rules))
    followed = ruled.join(blocked.withColumn("_blocked", F.lit(True)), "_url", "left")
    alias_verdict = F.when(F.col("_blocked"), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return followed.select(
        id_col, "host", "path", "_own.rule", F.coalesce(F.col("_own.verdict"), alias_verdict).alias("verdict"))
