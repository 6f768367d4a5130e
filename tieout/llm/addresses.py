"""Column expressions for URLs and HTML alias tags (canonical links and meta refreshes)."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    transform,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Matches a URL with a lower-case host, no user info, port or trailing dot, and a non-empty path.
_SIMPLE_HOST_PATTERN = r"^[^:]*://[a-z0-9.-]*[a-z0-9]/"
# Comments and scripts are matched only to skip the tags inside them. The "<" is factored out of
# the alternation; otherwise every branch would be tried at every character of the page.
_ALIAS_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|script\b.*?(?:</script|\z)"
    r"|((?:link|meta)\s(?=[^<>]*?(?:canonical|refresh))[^<>]*+)>)"
)


def url_host(url: Column) -> Column:
    """Extract the host (first ``://`` to ``/``, ``?`` or ``#``), ASCII lower-cased; '' if absent."""
    return lower_ascii(_part(url, 1))


def extract_url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _part(url, 2)


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_scheme_and_fragment(url: Column) -> Column:
    """Return the URL from its first ``://`` up to the fragment; empty if it has no ``://``."""
    return regexp_extract(url, "://[^#]*", 0)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal; null if it has no host.

    Removes the scheme, user info, default port, trailing host dot, dot segments and fragment.
    Most URLs only need the scheme and fragment stripped, so a fast path skips parsing them.
    """
    host = regexp_replace(url_host(url), r"^.*@|\.?(?::(?:80|443))?$", "")
    path = when(extract_url_path(url) == "", "/").otherwise(
        _remove_dot_segments(extract_url_path(url))
    )
    rebuilt_url = when(host != "", concat(lit("://"), host, path, _part(url, 3)))
    is_simple = url.rlike(_SIMPLE_HOST_PATTERN) & ~url.contains("/.")
    return when(is_simple, strip_scheme_and_fragment(url)).otherwise(rebuilt_url)


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve a possibly relative link against ``base_url``."""
    origin = concat(lit("://"), _part(base_url, 1))
    base_dir = coalesce(
        regexp_substr(extract_url_path(base_url), lit("(?s)^.*/")), lit("/")
    )
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z\d+.-]*:"), link)
        .when(link.startswith("//"), concat(lit(":"), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, extract_url_path(base_url), link))
        .when(link.startswith("#") | (link == ""), base_url)
        .otherwise(concat(origin, base_dir, link))
    )


def extract_alias_tags(html: Column) -> Column:
    """Extract the contents of each link or meta tag containing ``canonical`` or ``refresh``."""
    return array_remove(regexp_extract_all(html, lit(_ALIAS_TAG_PATTERN), 1), "")


def extract_alias_links(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refreshes."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)\bcanonical\b"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_url_pattern = r"""(?i)^[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"), refresh_url_pattern, 1
        )
        return when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )

    return array_compact(transform(extract_alias_tags(html), extract_target))


def _part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1
    )
    return replace(btrim(raw_value, lit("\"' \t\r\n")), lit("&amp;"), lit("&"))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        dot_segment_cases = when(segment == "/..", parent).when(segment == "/.", acc)
        return dot_segment_cases.otherwise(concat(acc, segment))

    segments = regexp_extract_all(
        regexp_replace(path, r"(/\.\.?)$", "$1/"), lit("/[^/]*"), 0
    )
    return when(
        path.contains("/."), aggregate(segments, lit(""), apply_segment)
    ).otherwise(path)
