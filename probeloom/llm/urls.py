"""Column expressions for parsing URLs and extracting canonical and meta refresh links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link(?=[^<>]*?\srel\s*=\s*["']?canonical\b)\s[^<>]*>"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TAG = r"""(?i)<meta(?=[^<>]*?\shttp-equiv\s*=\s*["']?refresh\b)\s[^<>]*>"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first '://' up to '/', '?' or '#', else ''."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to '?' or '#', or '' if the URL has no '://'."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, user info, default port and fragment. Return null if there is no host."""
    host = F.regexp_replace(extract_host(url), r"(?s)\A.*@|\.?(?::(?:80|443))?\z", "")
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.lit("://"), F.nullif(host, F.lit("")), path, _extract_url_part(url, 3)
    )


def extract_alias_targets(html: Column) -> Column:
    """Return the first canonical link and meta refresh targets, ignoring comments and scripts."""
    markup = F.regexp_replace(html, _INERT_MARKUP, "")
    targets = [
        F.regexp_extract(F.regexp_extract(markup, tag, 0), target, 1)
        for tag, target in (
            (_CANONICAL_TAG, _CANONICAL_TARGET),
            (_REFRESH_TAG, _REFRESH_TARGET),
        )
    ]
    unescaped = F.array(
        *(F.replace(target, F.lit("&amp;"), F.lit("&")) for target in targets)
    )
    has_tag = html.rlike(r"<(?i:link|meta)\s[^<>]*?(?i:canonical|refresh)")
    return F.when(has_tag, F.array_remove(unescaped, ""))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against the `base` URL. Return null for schemes such as mailto."""
    origin = F.concat(F.lit("://"), extract_host(base))
    base_dir = F.coalesce(
        F.regexp_substr(extract_path(base), F.lit(r"(?s)\A.*/")), F.lit("/")
    )
    path = F.regexp_extract(reference, r"\A[^?#]*", 0)
    full_path = (
        F.when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(F.concat(base_dir, path))
    )
    query_and_fragment = F.substr(reference, F.length(path) + 1)
    return (
        F.when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(reference.startswith("#"), base)
        .otherwise(
            F.concat(origin, _remove_dot_segments(full_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)
