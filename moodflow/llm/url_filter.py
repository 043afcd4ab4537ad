"""Allow and block lists for web pages that also hold for the pages' aliases.

A rule names a host and the start of a path.  It fits the host itself and all
its subdomains; of several fitting rules the longest decides.  A page that no
rule fits is blocked if a blocked address stands for the same page: pages name
their aliases by canonical links and by redirects.  Addresses joined by such
links, over any number of steps, form a component, and one blocked address
blocks all of it but those that a rule allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.components import components
from moodflow.llm.tables import table, with_ids, written

# Host, start of the path, and verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
# Comments and scripts may hold tags that are none.
_NOT_MARKUP = r"(?is)<!--.*?-->|<script\b.*?</script|<style\b.*?</style"
_TAG = r"(?i)<(?:link|meta)\s[^>]*>"
# A refresh names seconds, then the address.
_REFRESH = r"""(?i)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)"""


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for null and for an address without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty for null and for an address without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def node_of(url: Column) -> Column:
    """A digest that is equal for spellings of one address; null for null.

    The case of scheme and host, the fragment, and a lone ``/`` as path make no difference.
    """
    site = F.translate(F.regexp_extract(url, "^(.*?://[^/?#]*)", 1), _UPPER, _LOWER)
    rest = F.regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    return F.sha2(F.concat(site, F.regexp_replace(rest, r"^(?=\?|$)", "/")), 256)


def _attribute(tag: Column, name: str) -> Column:
    quoted = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
    return F.trim(F.replace(F.regexp_replace(quoted, r"""^["']|["']$""", ""), F.lit("&amp;"), F.lit("&")))


def _resolved(url: Column, target: Column) -> Column:
    """``target`` as a full address, seen from the page at ``url``; ``..`` in a path stays as it is."""
    scheme = F.substring_index(url, "://", 1)
    site = F.concat(scheme, F.lit("://"), host_of(url))
    return (
        F.when(target.rlike(_SCHEME), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path_of(url), target))
        .otherwise(F.concat(site, F.regexp_replace(path_of(url), r"[^/]*$", ""), target))
    )


def page_aliases(pages: DataFrame) -> DataFrame:
    """Addresses that pages (``url, html``) name as their own: ``from_url, to_url``.

    Read are canonical links and refreshes that redirect.  Pages without an
    address name none.
    """
    marked = pages.where(F.col("url").contains("://") & F.col("html").rlike("(?i)canonical|refresh"))
    markup = F.regexp_replace("html", _NOT_MARKUP, "")
    tags = marked.select("url", F.explode(F.regexp_extract_all(markup, F.lit(_TAG), F.lit(0))).alias("tag"))
    tag = F.col("tag")
    canonical = _attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
    refresh = _attribute(tag, "http-equiv").rlike("(?i)^refresh$")
    target = F.when(canonical, _attribute(tag, "href")).when(
        refresh, F.trim(F.regexp_extract(_attribute(tag, "content"), _REFRESH, 1))
    )
    named = tags.select("url", target.alias("target")).where("target != '' and not startswith(target, '#')")
    return named.select(F.col("url").alias("from_url"), _resolved(F.col("url"), F.col("target")).alias("to_url"))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Rules as a table: ``host, path, verdict``."""
    rows = [F.struct(*(F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), rule))) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of each ``host, path`` that any rule fits: ``host, path, rule, verdict``.

    Every place is looked up by the ends of its host and the starts of its
    path, in just the sizes that rules have.  Of equally long rules one that
    allows decides.
    """
    sizes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct()
    keys = [
        F.struct(
            F.substring_index("host", ".", -size["labels"]).alias("rule_host"),
            F.substring("path", 1, size["chars"]).alias("rule_path"),
        )
        for size in sizes.collect()
    ]
    if not keys:
        return places.select("host", "path", F.lit("").alias("rule"), F.lit("").alias("verdict")).limit(0)
    named = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule), F.col("verdict") == "allow", rule)
    return (
        places.distinct()
        .select("host", "path", F.inline(F.array_distinct(F.array(*keys))))
        .join(named, ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(rule.alias("rule"), "verdict"), rank).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Nodes of all addresses in ``links`` (``from_url, to_url``) that are joined to a blocked one."""
    ends = {c: F.struct(node_of(F.col(c)).alias("node"), host_of(F.col(c)).alias("host"), path_of(F.col(c)).alias("path")) for c in links.columns}
    links = written(links.select(*(end.alias(c) for c, end in ends.items())), "page-links")
    nodes = links.select(F.inline(F.array(*links.columns)))
    blocked = nodes.join(fitting_rules(nodes.select("host", "path"), rules).where("verdict = 'block'"), ["host", "path"])
    joined = components(links.select(F.col("from_url.node").alias("a"), F.col("to_url.node").alias("b")))
    member = nodes.select("node").distinct().join(joined, "node", "left")
    member = written(member.select("node", F.coalesce("component", "node").alias("component")), "aliases")
    return with_ids(member, with_ids(member, blocked.select("node").distinct()).select("component").distinct()).select("node")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every page (``page_id, url, html``).

    ``redirects`` may add redirects known from elsewhere (``from_url,
    to_url``).  Returns one row per input row with ``host, path, rule,
    verdict``.  ``rule`` is null if none fits; such a page is blocked if it
    is an alias of a blocked address and else allowed.  A null or incomplete
    address has an empty host and path, fits no rule and has no aliases.
    """
    links = page_aliases(pages.select("url", "html"))
    if redirects is not None:
        links = links.union(redirects.select("from_url", "to_url"))
    links = links.where("instr(from_url, '://') > 0 and instr(to_url, '://') > 0")
    url = F.col("url")
    placed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), node_of(url).alias("node"))
    blocked = blocked_aliases(links, rules).withColumn("blocked", F.lit(True))
    return (
        placed.join(fitting_rules(placed.select("host", "path"), rules), ["host", "path"], "left")
        .join(blocked, "node", "left")
        .select(
            "page_id", "host", "path", "rule",
            F.coalesce("verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"),
        )
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page by the standing rules."""
    return judge_pages(table(spark, folder, "pages"), rule_table(spark))
