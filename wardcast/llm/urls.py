"""Column expressions for parsing URLs and extracting canonical and redirect links from HTML."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    trim,
    when,
)

# Tracking query parameters, which don't affect the page that is served.
TRACKING_PARAMS = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|msclkid)=[^&]*&?"
IGNORED_HTML = r"(?is)<!--.*?(?:-->|\z)|<(script|style|noscript)\b.*?(?:</\1|\z)"


def _part(text: Column, pattern: str) -> Column:
    return regexp_extract(coalesce(text, lit("")), pattern, 1)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(_part(url, "://([^/?#]*)"), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or lacks ``://``.
    """
    return _part(url, "://[^/?#]*([^?#]*)")


def normalise_url(url: Column) -> Column:
    """Strip the scheme, fragment and tracking parameters. Return null if the URL has no host."""
    query = regexp_replace(_part(url, "://[^?#]*([^#]*)"), TRACKING_PARAMS, "")
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    host = nullif(extract_host(url), lit(""))
    return concat(host, path, regexp_replace(query, r"[?&]\z", ""))


def extract_declared_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""
    cleaned_html = regexp_replace(html, IGNORED_HTML, "")
    tags = regexp_extract_all(cleaned_html, lit(r"(?i)<(?:link|meta)\s[^<>]*>"), 0)

    def extract_target(tag: Column) -> Column:
        refresh_url = _part(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=)?\s*['"]?([^'"]*)""",
        )
        raw_target = when(
            _extract_attribute(tag, "rel").rlike(r"(?i)(?:^|\s)canonical(?:\s|$)"),
            _extract_attribute(tag, "href"),
        ).when(lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh_url)
        return trim(replace(raw_target, lit("&amp;"), lit("&")))

    return F.filter(transform(tags, extract_target), lambda target: target != "")


def _extract_attribute(tag: Column, name: str) -> Column:
    value_pattern = r"""(?<=")[^"]*|(?<=')[^']*|[^\s>]*"""
    return _part(tag, rf"""(?i)\s{name}\s*=\s*["']?({value_pattern})""")


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to produce an absolute URL."""
    origin, directory = _part(base, "(?s)^(.*?://[^/?#]*)"), _part(
        extract_path(base), "(?s)^(.*)/"
    )
    prefix = (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(reference.startswith("//"), _part(base, "^([^:]*:)"))
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), _part(base, "^([^?#]*)"))
        .when(reference.startswith("#"), _part(base, "^([^#]*)"))
        .otherwise(concat(origin, directory, lit("/")))
    )
    return concat(prefix, reference)


def remove_dot_segments(url: Column) -> Column:
    """Resolve ``.`` and ``..`` segments in the URL's path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        resolved = when(segment == "..", parent).when(segment == ".", acc)
        return resolved.otherwise(array_append(acc, segment))

    segments = split(regexp_replace(extract_path(url), r"(/\.\.?)\z", "$1/"), "/")
    path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    resolved_url = concat(
        _part(url, "(?s)^(.*?://[^/?#]*)"), path, _part(url, "(?s)://[^?#]*(.*)")
    )
    return when(url.contains("/."), resolved_url).otherwise(url)
