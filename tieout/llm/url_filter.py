"""Rule-based URL filtering that propagates blocks to URL aliases.

Redirects and canonical links group URLs into connected components. If a rule blocks any member,
whether crawled or only linked to, all members are blocked unless a rule explicitly allows them.
Allow rules do not propagate; otherwise a page could bypass a block by linking to an allowed URL.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    nullif,
    sequence,
    sha2,
    size,
    split,
    startswith,
    struct,
    transform,
    unhex,
    when,
)

from tieout.llm.addresses import (
    extract_alias_links,
    strip_scheme_and_fragment,
    lower_ascii,
    normalize_url,
    resolve_url,
    url_host,
    extract_url_path,
)
from tieout.llm.corpus import join_lookup, let, enrich_with_lookup
from tieout.operators.graphs import connected_components
from tieout.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`filter_urls` from a short (verdict, host, path) list."""
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``alias_rule`` and the ``verdict``.

    ``alias_rule`` is the lexicographically first rule that blocks a URL in the page's component.
    The verdict comes from ``rule``. If no rule matches, the page is blocked when it has an
    ``alias_rule`` and allowed otherwise.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML yields
    no links. Duplicate pages get the same verdict, cycles are safe, and empty input gives empty
    output.

    Args:
        pages: ``page_id``, ``url`` and ``html``.
        rules: ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains when
            its path is a prefix of the URL's path. The longest match wins, and allow rules win
            ties. Rules with a null field are ignored.
        redirects: optional ``url`` and ``location`` of the redirects seen by the crawler.
    """
    url, location = col("url"), col("location")
    links = pages.select(
        url, explode_outer(extract_alias_links(col("html"))).alias("location")
    )
    if redirects is not None:
        links = links.union(redirects.select("url", "location"))
    target = when(location.isNotNull(), let(resolve_url(url, location), normalize_url))
    links = materialize(
        links.select(
            strip_scheme_and_fragment(url).alias("url"),
            normalize_url(url).alias("a"),
            target.alias("b"),
        )
    )
    components = connected_components(
        links.select(_url_node_id("a").alias("a"), _url_node_id("b").alias("b"))
    )

    # A page's own rule is matched on its raw URL. That usually equals the normalized URL, so both
    # are evaluated in one pass. A non-normalized variant forms a singleton component with no pages.
    url_variants = array(nullif("url", "a"), "a", "b")
    distinct_urls = links.select(explode(url_variants).alias("url")).dropna().distinct()
    members = enrich_with_lookup(
        distinct_urls, components, row_id="url", node=_url_node_id("url")
    )
    members = materialize(
        members.withColumn("root", coalesce("root", _url_node_id("url")))
    )
    rule_matches = materialize(
        _best_rules(members, rules).select(_url_node_id(url), "root", "rule", "verdict")
    )
    blocked_components = (
        rule_matches.where(col("verdict") == BLOCK)
        .groupBy("root")
        .agg(F.min("rule").alias("alias_rule"))
    )
    aliases = join_lookup(members, blocked_components, ["root"], "url").select(
        _url_node_id("url"), "alias_rule"
    )

    enriched = pages.withColumns({"host": url_host(url), "path": extract_url_path(url)})
    enriched = enrich_with_lookup(
        enriched,
        rule_matches.drop("root"),
        row_id="page_id",
        node=_url_node_id(strip_scheme_and_fragment(url)),
    )
    enriched = enrich_with_lookup(
        enriched, aliases, row_id="page_id", node=_url_node_id(normalize_url(url))
    )
    inherited_verdict = when(col("alias_rule").isNull(), ALLOW).otherwise(BLOCK)
    return enriched.withColumn("verdict", coalesce("verdict", inherited_verdict))


def _url_node_id(url: Column | str) -> Column:
    """Hash a URL of any length to a fixed-size node id."""
    return unhex(sha2(url, 256).substr(1, 32)).alias("node")


def _best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return distinct rows whose ``url`` matches a rule, with the best ``rule`` and ``verdict``.

    Rules are matched with an equi-join on host suffixes, which scales to any number of rules.
    """
    suffix = lower_ascii(col("host"))
    rules = materialize(
        rules.where(col("verdict").isin(ALLOW, BLOCK))
        .where("host != '' and path is not null")
        .select(suffix.alias("suffix"), col("path").alias("prefix"), "verdict")
        .withColumn("rule", concat("suffix", "prefix"))
    )
    [max_labels] = rules.agg(F.max(size(split("suffix", r"\.")))).first()
    depths = sequence(lit(1), lit(max_labels or 1))
    suffixes = transform(
        depths, lambda depth: call_function("substring_index", "host", lit("."), -depth)
    )
    candidates = urls.withColumns(
        {"host": url_host(col("url")), "path": extract_url_path(col("url"))}
    ).withColumn("suffix", explode(array_distinct(suffixes)))
    priority = struct(length("rule"), col("verdict") == ALLOW, "rule", "verdict")
    return (
        join_lookup(candidates, rules, ["suffix"], "url")
        .where(startswith("path", "prefix"))
        .groupBy(*urls.columns)
        .agg(F.max(priority).alias("best"))
        .select(*urls.columns, "best.rule", "best.verdict")
    )
