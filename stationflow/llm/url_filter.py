"""Apply URL allow/block rules to web pages and propagate blocks to their aliases, using only DataFrame functions.

Redirects and canonical links indicate that two URLs serve the same content, so each connected component of these links
is a group of aliases. One blocked URL blocks its whole component, except for URLs that a rule explicitly allows.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from stationflow.llm.page_links import (
    normalize_url,
    extract_aliases,
    extract_host,
    extract_path,
    resolve_url,
)
from stationflow.operators.components import connected_components
from stationflow.operators.joins import broadcast_if_small, skew_join
from stationflow.runtime import materialize

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate each page against `rules` of (action, host, path), where the action is "allow" or "block".

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest rule wins, and
    "allow" wins ties. An unmatched page is blocked if a rule blocks one of its aliases, which need not be in `pages`,
    and is allowed otherwise. Aliases come from the `html` and from `redirects`, a table of two URL columns.

    Returns `page_id`, `host`, `path`, `rule` (host and path; null if none matches), `verdict` and `blocked_alias`
    (the smallest blocked URL in the component, if the block was inherited) for each row.

    A URL that is null or lacks :// has an empty host and path and no aliases. Null html declares no aliases, and long
    html is searched in full. Duplicate rows get the same verdict. Rules with no host or an unknown action are ignored,
    and a null rule path matches every path.
    """
    page_aliases = materialize(
        pages.select("page_id", "url", extract_aliases("html").alias("aliases"))
    )
    links = page_aliases.select("url", explode("aliases").alias("alias"))
    links = links.select("url", resolve_url(col("url"), col("alias")).alias("alias"))
    links = materialize(links if redirects is None else links.union(redirects))
    edges = links.select(
        normalize_url("url").alias("one"), normalize_url("alias").alias("other")
    ).dropna()
    components = connected_components(edges, native=True).toDF("address", "class")

    linked_urls = links.select(
        explode(array("url", "alias")).alias("url"), lit(False).alias("is_page")
    ).distinct()
    urls = page_aliases.select(
        "page_id", "url", lit(True).alias("is_page")
    ).unionByName(linked_urls, allowMissingColumns=True)
    urls = urls.withColumns(
        {
            "host": extract_host("url"),
            "path": extract_path("url"),
            "address": normalize_url("url"),
        }
    )
    urls_with_rules = skew_join(
        urls, _best_matching_rules(urls, rules), ["host", "path"], "left"
    )
    urls_with_rules = skew_join(urls_with_rules, components, "address", "left")
    urls_with_rules = materialize(
        urls_with_rules.withColumn("class", coalesce("class", "address"))
    )

    blocked_components = (
        urls_with_rules.filter(col("action") == BLOCK)
        .groupBy("class")
        .agg(F.min("url").alias("blocked_alias"))
    )
    alias_verdict = when(isnotnull("blocked_alias"), BLOCK).otherwise(ALLOW)
    return skew_join(
        urls_with_rules.filter("is_page"), blocked_components, "class", "left"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("action", alias_verdict).alias("verdict"),
        when(isnull("action"), col("blocked_alias")).alias("blocked_alias"),
    )


def _best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `action` for each host and path that matches any rule.

    Each URL looks up its host suffixes, then its path prefixes at the lengths used by that domain's rules. Both are
    equi-joins, which avoids a cross product of pages and rules for hosts that have many of either.
    """
    rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        translate("host", ascii_uppercase, ascii_lowercase).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "action",
    )
    rules = materialize(
        rules.groupBy("domain", "prefix").agg(F.min("action").alias("action"))
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    host_suffixes = array_distinct(
        array(*[substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    probes = urls.select("host", "path", explode(host_suffixes).alias("domain")).join(
        broadcast_if_small(prefix_lengths), "domain"
    )
    probes = probes.withColumn("prefix", left("path", "length"))
    matches = probes.join(broadcast_if_small(rules), ["domain", "prefix"])
    rule = concat("domain", "prefix")
    best_match = F.min(struct(-length(rule), "action", rule.alias("rule")))
    return (
        matches.groupBy("host", "path")
        .agg(best_match.alias("best"))
        .select("host", "path", "best.rule", "best.action")
    )
