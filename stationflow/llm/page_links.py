"""Column expressions for parsing URLs and extracting page aliases (canonical links and meta refresh redirects)."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

# Comments and scripts are matched only so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*:"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first :// up to /, ?, # or the end. Empty if missing."""
    return translate(
        _extract_or_empty(url, r"://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from after the host up to ?, # or the end. Empty if missing."""
    return _extract_or_empty(url, r"://[^/?#]*([^?#]*)")


def normalize_url(url: Column | str) -> Column:
    """Normalize a URL, dropping the scheme and fragment as they do not identify the page. Null if it has no host."""
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(
        nullif(extract_host(url), lit("")),
        path,
        _extract_or_empty(url, r"://[^?#]*([^#]*)"),
    )


def extract_aliases(html: Column | str) -> Column:
    """Extract the distinct, unresolved targets of a page's canonical links and meta refresh redirects."""
    targets = transform(
        array_remove(regexp_extract_all(html, lit(_TAG_PATTERN)), ""),
        _extract_alias_target,
    )
    return array_distinct(F.filter(targets, lambda target: target != ""))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against `base` to get an absolute URL."""
    absolute = (
        when(reference.rlike(rf"\A{_SCHEME_PATTERN}"), reference)
        .when(
            reference.startswith("//"),
            concat(_extract_or_empty(base, rf"\A({_SCHEME_PATTERN})"), reference),
        )
        .when(reference.startswith("/"), concat(_extract_origin(base), reference))
        .when(
            reference.startswith("?"),
            concat(_extract_origin(base), extract_path(base), reference),
        )
        .when(reference.startswith("#"), base)
    )
    return absolute.otherwise(_resolve_relative_path(base, reference))


def _extract_or_empty(text: Column | str, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))


def _extract_origin(url: Column) -> Column:
    return _extract_or_empty(url, r"(?s)\A(.*?://[^/?#]*)")


def _resolve_relative_path(base: Column, reference: Column) -> Column:
    """Resolve a relative path against the base URL's directory, collapsing `.` and `..` segments."""
    path = concat(
        _extract_or_empty(extract_path(base), r"(?s)\A/(.*/)"),
        _extract_or_empty(reference, r"\A([^?#]*)"),
    )
    segments = array_remove(
        split(regexp_replace(path, r"(\A|/)(\.\.?)\z", "$1$2/"), "/"), "."
    )
    return concat(
        _extract_origin(base),
        aggregate(segments, lit(""), _apply_path_segment),
        _extract_or_empty(reference, r"(?s)([?#].*)"),
    )


def _apply_path_segment(path: Column, segment: Column) -> Column:
    return when(segment == "..", _extract_or_empty(path, r"(?s)\A(.*)/")).otherwise(
        concat_ws("/", path, segment)
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = _extract_or_empty(
        tag, rf"""(?i)[\s"']{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)"""
    )
    return replace(btrim(value, lit("\"' \t\r\n")), lit("&amp;"), lit("&"))


def _extract_alias_target(tag: Column) -> Column:
    is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(\A|\s)canonical(\s|\z)"
    )
    is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
        "refresh"
    )
    refresh_target = _extract_or_empty(
        _extract_attribute(tag, "content"), r"""(?is)[;,]\s*(?:url\s*=\s*)?["']?(.*)"""
    )
    return when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refresh_target
    )
