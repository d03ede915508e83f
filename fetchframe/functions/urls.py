"""Parsing, building and resolving URLs. URLs are not normalized unless otherwise documented."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fetchframe.functions.columns import ColumnOrName, as_column, built_once, let
from fetchframe.protocol import URL_ORIGIN, URL_PARTS

_SCHEME_AUTHORITY_PATTERN = r"\A(?:[^:/?#]+:)?(?://[^/?#]*)?"


def is_valid_url(url: ColumnOrName) -> Column:
    """Return whether the URL contains ``://``. Nulls propagate to allow predicate pushdown."""
    return as_column(url).contains("://")


def is_web_url(url: ColumnOrName) -> Column:
    """Return whether the URL starts with ``http://`` or ``https://``."""
    return as_column(url).rlike(r"\Ahttps?://")


def url_origin(url: ColumnOrName) -> Column:
    """Return the text before the first ``/`` after ``://``; null for an invalid URL."""
    return F.regexp_substr(url, F.lit(URL_ORIGIN))


def url_path(url: ColumnOrName) -> Column:
    """Return everything after the origin, defaulting to ``/``; null for an invalid URL."""
    suffix = F.regexp_extract(url, URL_ORIGIN + "/?(.*)", 1)
    return F.when(is_valid_url(url), F.concat(F.lit("/"), suffix))


def without_fragment(url: ColumnOrName) -> Column:
    """Strip the URL fragment, starting at the first ``#``."""
    return F.substring_index(url, "#", 1)


def percent_encode(text: ColumnOrName) -> Column:
    """Encode every UTF-8 byte outside ``A-Za-z0-9-._~`` as ``%XX``."""
    encoded = F.url_encode(text)
    # Spark uses HTML form encoding, which differs from RFC 3986 for these three characters.
    for form_encoding, rfc_encoding in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_encoding), F.lit(rfc_encoding))
    return encoded


def form_encode(pairs: ColumnOrName) -> Column:
    """Encode name-value pairs as ``a=1&b=2`` for a query string or form body."""
    items = F.transform(
        pairs,
        lambda pair: F.concat_ws(
            "=", percent_encode(pair["name"]), percent_encode(pair["value"])
        ),
    )
    return F.array_join(items, "&")


@built_once
def url_with_params(url: ColumnOrName, pairs: ColumnOrName) -> Column:
    """Append encoded pairs to the very end of a URL, using ``&`` if it already contains ``?``."""
    separator = F.when(as_column(url).contains("?"), "&").otherwise("?")
    return F.when(
        F.size(pairs) > 0, F.concat(url, separator, form_encode(pairs))
    ).otherwise(as_column(url))


def resolve_url(base: ColumnOrName, target: ColumnOrName) -> Column:
    """Resolve ``target`` against ``base`` per RFC 3986 section 5.2, dropping its fragment."""
    target = as_column(target)
    parts = F.struct(_url_parts(base).alias("base"), _url_parts(target).alias("target"))
    resolved = let(
        parts, lambda parsed: _resolve_url_parts(parsed["base"], parsed["target"])
    )
    # Fast path: most links are HTTP(S) URLs or absolute paths without dot segments, so skip parsing.
    use_fast_path = target.rlike(r"\A(?:https?://|/(?!/))") & ~target.contains("/.")
    origin = F.when(
        target.startswith("/"), F.regexp_extract(base, _SCHEME_AUTHORITY_PATTERN, 0)
    ).otherwise("")
    return F.when(use_fast_path, F.concat(origin, without_fragment(target))).otherwise(
        resolved
    )


def extract_hrefs(html: ColumnOrName) -> Column:
    """Extract the values between ``<a href="`` and the next quote, unresolved and in page order."""
    return F.regexp_extract_all(html, F.lit('<a href="([^"]*)"'))


@built_once
def page_links(url: ColumnOrName, html: ColumnOrName) -> Column:
    """Return a page's resolved HTTP(S) links in page order, including duplicates."""
    return F.filter(
        F.transform(extract_hrefs(html), lambda href: resolve_url(url, href)),
        is_web_url,
    )


def _url_parts(url: ColumnOrName) -> Column:
    return F.array(*(F.regexp_extract(url, URL_PARTS, group) for group in (1, 2, 3, 4)))


def _resolve_url_parts(base: Column, target: Column) -> Column:
    base_scheme, base_authority, base_path, base_query = (base[i] for i in range(4))
    scheme, authority, path, query = (target[i] for i in range(4))
    has_scheme_or_authority = F.concat(scheme, authority) != ""
    base_dir = F.when((base_authority != "") & (base_path == ""), "/").otherwise(
        F.regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    full_path = F.when(has_scheme_or_authority | path.startswith("/"), path).otherwise(
        F.concat(base_dir, path)
    )
    base_path_with_query = F.concat(
        base_path, F.when(query == "", base_query).otherwise(query)
    )
    return F.concat(
        F.when(scheme == "", base_scheme).otherwise(scheme),
        F.when(has_scheme_or_authority, authority).otherwise(base_authority),
        F.when(~has_scheme_or_authority & (path == ""), base_path_with_query).otherwise(
            F.concat(let(full_path, _remove_dot_segments), query)
        ),
    )


def _remove_dot_segments(path: Column) -> Column:
    stripped_path = F.regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", "")
    terminated_path = F.regexp_replace(stripped_path, r"/\.\.?\z", "$0/")
    segments = F.regexp_extract_all(terminated_path, F.lit("/[^/]*|[^/]+"), 0)

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    normalized_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), ""
    )
    return F.when(path.rlike(r"(?:\A|/)\."), normalized_path).otherwise(path)
