"""Allow or block pages using URL rules that propagate to each page's aliases.

Redirects and canonical links identify two URLs as the same page. Connected components over those
edges propagate a verdict to every URL of the page, regardless of chain length. Everything here is
a DataFrame expression; no Python runs on the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.llm.urls import (
    normalize_url,
    ascii_lower,
    extract_alias_targets,
    extract_host,
    extract_path,
    resolve_url,
)
from probeloom.operators.connectivity import connected_components
from probeloom.operators.groups import join_lookup
from probeloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, alias_rule) for each (page_id, url, html) row.

    `rules` follows `RULE_SCHEMA`. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest matching rule sets the verdict and is reported in
    `rule`, with ties resolved to allow.

    A page with no matching rule inherits the verdict of its aliases: the URLs, crawled or not,
    connected to it by canonical links, meta refresh tags and the optional `redirects` (url,
    target). An allowed alias takes precedence over a blocked one, and `alias_rule` names the
    deciding rule. Pages are allowed by default.

    A URL that is null or has no '://' has an empty host and path, no aliases, and is allowed. Null
    html has no links. Null and duplicate ids pass through, other columns are ignored, and empty
    input returns no rows. A rule without a path covers the whole host; one without a host is
    ignored.
    """
    rules = _validate_rules(rules)
    url = F.coalesce("url", F.lit("")).alias("url")
    page_links = materialize(
        pages.select(
            "page_id", url, extract_alias_targets(F.col("html")).alias("links")
        )
    )
    links = page_links.select("url", F.explode("links").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    endpoints = normalize_url(F.col("url")), normalize_url(F.col("target"))
    resolved = links.withColumn("target", resolve_url(F.col("url"), F.col("target")))
    edges = materialize(resolved.select(*endpoints).toDF("node", "other")).dropna()

    linked_urls = edges.select(F.explode(F.array("node", "other")).alias("url"))
    urls = materialize(
        _with_best_rule(page_links.select("url").union(linked_urls).distinct(), rules)
    )
    verdicts = materialize(_with_alias_rule(urls, connected_components(edges)))
    is_allowed = F.coalesce("own.allows", "alias.allows", F.lit(True))
    return join_lookup(page_links, verdicts, ["url"], "left").select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        F.col("own.name").alias("rule"),
        F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        F.when(F.col("own").isNull(), F.col("alias.name")).alias("alias_rule"),
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    error = F.raise_error(F.lit(f"a rule's action is '{ALLOW}' or '{BLOCK}'"))
    allows = F.when(
        F.col("action").isin(ALLOW, BLOCK), F.col("action") == ALLOW
    ).otherwise(error)
    suffix = ascii_lower(F.col("host"))
    prefix = F.coalesce("path", F.lit(""))
    grouped = rules.groupBy(suffix.alias("suffix"), prefix.alias("prefix"))
    return materialize(
        grouped.agg(F.max(allows).alias("allows")).filter("suffix != ''")
    )


def _with_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (url, own, node) for distinct URLs; `own` is the best rule's (allows, name) or null.

    Each URL is expanded to the host suffixes and path prefix lengths used by the rules, so
    matching is an equi-join regardless of how many rules a host has.
    """
    max_depth = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    lengths = materialize(
        rules.select("suffix", F.length("prefix").alias("length")).distinct()
    )
    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    rule = F.struct("allows", F.concat("suffix", "prefix").alias("name"))
    parsed = urls.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    hosts = parsed.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
    candidates = join_lookup(hosts, lengths, ["suffix"]).withColumn(
        "prefix", F.left("path", "length")
    )
    best_matches = (
        join_lookup(candidates, rules, ["suffix", "prefix"])
        .groupBy("url")
        .agg(
            F.max(F.struct(F.length(rule["name"]), rule.alias("rule")))["rule"].alias(
                "own"
            )
        )
    )
    return urls.join(best_matches, "url", "left").withColumn(
        "node", normalize_url(F.col("url"))
    )


def _with_alias_rule(urls: DataFrame, components: DataFrame) -> DataFrame:
    """Return (url, own, alias) for URLs that match a rule directly or through an alias."""
    members = join_lookup(
        urls.filter("node IS NOT NULL"), materialize(components), ["node"], "left"
    )
    members = members.select(
        "url", "own", F.coalesce("component", "node").alias("component")
    )
    alias_rules = (
        members.filter("own IS NOT NULL")
        .groupBy("component")
        .agg(F.max("own").alias("alias"))
    )
    return join_lookup(members, materialize(alias_rules), ["component"]).drop(
        "component"
    )
