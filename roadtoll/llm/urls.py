"""Filter pages with URL allow/block rules and propagate blocks to page aliases.

Redirects and canonical links indicate that two addresses serve the same content. The connected
components of these links form alias groups. Blocking one address blocks every address in its group
unless a rule explicitly allows it. Only built-in Spark functions are used.

An *address* is a normalized URL: its host, path and query, without the scheme or fragment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from roadtoll.llm.documents import lower_ascii, text_or_empty
from roadtoll.llm.groups import join_lookup, with_group_totals
from roadtoll.llm.stars import star_components
from roadtoll.storage import stash

# Rule tables up to this size are broadcast; larger ones use a salted shuffle join.
BROADCAST_RULE_BYTES = 32 << 20

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
_ADDRESS = r"^([^/?]*)([^?]*)"
_LEADING_DOTS = r"^(?:\.\.?(?:/|$))*+"
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_TARGET = r"""\s*=\s*["']?\s*([^"'\s>]+)"""
_CANONICAL = (
    r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref""" + _TARGET
)
_REFRESH = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl""" + _TARGET
)
# Subdomain prefixes that usually mirror a site, and query parameters used only for tracking.
_MIRROR_PREFIX = r"^(?:www|m)\.(?=[^/?]*\.)"
_TRACKING_PARAMS = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. ``rules`` has
    ``host``, ``path`` and ``verdict`` (allow or block). A rule matches URLs on its host and all
    subdomains by path prefix. The longest rule takes precedence, and ties resolve to allow. Rules
    without a host or a valid verdict are ignored; a null path matches every path.

    A page with no matching rule is allowed unless its ``alias_group`` contains a blocked address,
    in which case the smallest such address is reported as ``blocked_via``. A page is linked to its
    canonical URL, its meta refresh target, and its own address without the mirror prefix or
    tracking parameters. ``redirects`` can supply extra ``url`` and ``location`` pairs, for example
    from a crawl log. Links may pass through addresses not in ``pages``; rules apply to those too.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed.
    Null HTML yields no links. Duplicate input rows are preserved.
    """
    parsed = stash(_parse_pages(pages), "urls")
    edges = parsed.select("address", explode("targets"))
    if redirects is not None:
        redirect_links = redirects.select(
            _normalize_url(text_or_empty("url")).alias("address"), "location"
        )
        edges = edges.union(
            redirect_links.select("address", _resolve_link(text_or_empty("location")))
        )
    alias_groups = star_components(edges.toDF("a", "b").where("a != '' AND b != ''"))
    alias_groups = alias_groups.toDF("address", "alias_group")

    addresses = parsed.select("address").unionByName(
        alias_groups, allowMissingColumns=True
    )
    addresses = addresses.groupBy("address").agg(
        coalesce(F.min("alias_group"), "address").alias("alias_group")
    )
    rule_matches = stash(_with_rules(addresses, rules), "ruled_addresses")
    blocked_address = when(col("ruling") == "block", col("address"))
    verdict_lookup = with_group_totals(
        rule_matches, ["alias_group"], ["address"], least=blocked_address
    )
    return join_lookup(parsed, verdict_lookup, ["address"], ["page_id"]).selectExpr(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        "coalesce(ruling, if(group_least IS NULL, 'allow', 'block')) AS verdict",
        "nullif(alias_group, '') AS alias_group",
        "if(ruling IS NULL, group_least, NULL) AS blocked_via",
    )


def _normalize_url(url: Column) -> Column:
    host, path, query = (regexp_extract(url, _URL, group) for group in (1, 2, 3))
    return concat(lower_ascii(host), path, query)


def _host_and_path() -> list[Column]:
    return [regexp_extract("address", _ADDRESS, group) for group in (1, 2)]


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's URL and extract the addresses of its aliases into ``targets``."""
    host, path = _host_and_path()
    links = array(
        *(regexp_extract("markup", pattern, 1) for pattern in (_CANONICAL, _REFRESH))
    )
    resolved_links = transform(
        links, lambda link: _resolve_link(replace(link, lit("&amp;"), lit("&")))
    )
    clean_address = regexp_replace(
        regexp_replace("address", f"{_MIRROR_PREFIX}|{_TRACKING_PARAMS}", ""),
        "[?&]$",
        "",
    )
    return pages.select(
        "page_id",
        "url",
        _normalize_url(text_or_empty("url")).alias("address"),
        regexp_replace(text_or_empty("html"), _COMMENT_OR_SCRIPT, "").alias("markup"),
    ).select(
        "page_id",
        "url",
        "address",
        host.alias("host"),
        path.alias("path"),
        array_append(resolved_links, clean_address).alias("targets"),
    )


def _resolve_link(link: Column) -> Column:
    """Resolve ``link`` against the page's ``address``; return null if it isn't a link to a page."""
    host, path = _host_and_path()
    link_path, query = (
        regexp_extract(link, "^([^?#]*)([^#]*)", group) for group in (1, 2)
    )
    return (
        when(
            link.rlike(r"(?i)^(?:https?:)?//"),
            _normalize_url(regexp_replace(link, "^//", "://")),
        )
        .when(link.rlike(r"^(?:[\w+.-]+:|#|$)"), None)
        .when(link_path == "", concat(host, path, query))
        .when(link.startswith("/"), concat(host, link_path, query))
        .otherwise(concat(host, _resolve_relative_path(path, link_path), query))
    )


def _resolve_relative_path(path: Column, relative_path: Column) -> Column:
    """Resolve ``relative_path`` against ``path``, applying leading ``.`` and ``..`` segments."""
    parent_levels = regexp_count(
        regexp_extract(relative_path, _LEADING_DOTS, 0), lit(r"\.\.")
    )
    segments = split(path, "/")
    base_segments = F.slice(
        segments, 1, greatest(size(segments) - 1 - parent_levels, lit(1))
    )
    return concat_ws(
        "/", base_segments, regexp_replace(relative_path, _LEADING_DOTS, "")
    )


def _with_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each address's best matching ``rule`` and its ``ruling``, both null if none matches.

    Each address is looked up once per distinct prefix length in its domain's rules, rather than
    once per rule.
    """
    rules = rules.select(
        lower_ascii(col("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
        "verdict",
    ).where("domain != '' AND verdict IN ('allow', 'block')")
    estimated_bytes, max_labels = rules.selectExpr(
        "coalesce(sum(octet_length(domain || prefix) + 64), 0)",
        "coalesce(max(size(split(domain, '[.]'))), 1)",
    ).first()

    def left_join_rules(
        df: DataFrame, lookup: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if estimated_bytes <= BROADCAST_RULE_BYTES:
            return df.join(broadcast(lookup), join_keys, "left")
        return join_lookup(df, lookup, join_keys, ["address"], keep_unmatched=True)

    host, path = _host_and_path()
    domains = [
        substring_index("host", ".", -n_labels) for n_labels in range(1, max_labels + 1)
    ]
    candidates = addresses.withColumns({"host": host, "path": path}).withColumn(
        "domain", explode(array_distinct(array(*domains)))
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    candidates = left_join_rules(candidates, prefix_lengths, ["domain"]).withColumn(
        "prefix", left("path", "length")
    )
    precedence_sql = "struct(-length(rule) AS rank, verdict AS ruling, rule)"
    return (
        left_join_rules(
            candidates,
            rules.withColumn("rule", concat("domain", "prefix")),
            ["domain", "prefix"],
        )
        .groupBy("address", "alias_group")
        .agg(expr(f"min({precedence_sql}) FILTER (WHERE rule IS NOT NULL) AS best"))
        .select("address", "alias_group", "best.rule", "best.ruling")
    )
