"""URL handling as column expressions.

URLs are split with regular expressions rather than ``parse_url`` so that relative, scheme-less
and malformed values behave predictably: a value without ``scheme://`` has no host at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Public site and admin hosts of the catalog; every generated URL starts with one of these.
SITE = "https://site.example.org"
ADMIN = "https://admin.example.org"
# Host names that count as the public site, compared lower-case.
SITE_HOSTS = ("site.example.org", "www.site.example.org")

SCHEME_RE = r"^([A-Za-z][A-Za-z0-9+.-]*):"
AUTHORITY_RE = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"
PATH_RE = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
EDGE_SLASHES_RE = r"^/+|/+$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def url_scheme(u) -> Column:
    """Lower-cased scheme, or NULL when the value has none."""
    return F.nullif(F.lower(F.regexp_extract(_c(u), SCHEME_RE, 1)), F.lit(""))


def url_host(u) -> Column:
    """Lower-cased host of ``scheme://host/...`` without user info or port; '' when absent."""
    authority = F.regexp_extract(_c(u), AUTHORITY_RE, 1)
    return F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", ""))


def url_path(u) -> Column:
    """Path of an absolute URL, without query and fragment; '' when absent."""
    return F.regexp_extract(_c(u), PATH_RE, 1)


def strip_slashes(p) -> Column:
    return F.regexp_replace(_c(p), EDGE_SLASHES_RE, "")


# Characters trimmed as white space: blank, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_space(s) -> Column:
    """Trim white space of every kind (not only blanks) from both ends."""
    return F.trim(_c(s), F.lit(WHITE_SPACE))


def is_http(u) -> Column:
    return url_scheme(u).isin("http", "https")


def is_site_url(u) -> Column:
    """True for http(s) URLs on the public site host; look-alike hosts are not the site."""
    return F.coalesce(is_http(u) & url_host(u).isin(*SITE_HOSTS), F.lit(False))


def site_path(u) -> Column:
    """Path of a site URL with edge slashes removed ('' is the home page); NULL off the site."""
    return F.when(is_site_url(u), strip_slashes(url_path(u)))


def grapher_slug(u) -> Column:
    """Chart slug of a site URL whose path starts with /grapher/; NULL otherwise or when empty."""
    path = url_path(u)
    slug = F.regexp_extract(path, r"^/grapher/([^/?#]*)", 1)
    return F.when(is_site_url(u) & path.startswith("/grapher/") & (slug != ""), slug)


def is_bot(user_agent) -> Column:
    """Automated traffic: a user agent naming a bot, spider or crawler, or a curl client."""
    ua = F.lower(_c(user_agent))
    return ua.contains("bot") | ua.contains("spider") | ua.contains("crawl") | _c(user_agent).startswith("curl/")


def normalized_origin_path(origin) -> Column:
    """Site path named by a chart's origin URL, or NULL when it names no page of the site.

    The trimmed value is read as a site path when it starts with '/', gets ``https://`` when it has
    no scheme separator, and must then be an http(s) URL on the site host.  Query and fragment are
    dropped and edge slashes stripped; an empty path names no page.
    """
    t = strip_space(_c(origin))
    absolute = (
        F.when(t.startswith("/"), F.concat(F.lit(SITE), t))
        .when(~t.contains("://"), F.concat(F.lit("https://"), t))
        .otherwise(t)
    )
    path = strip_slashes(url_path(absolute))
    return F.when(is_site_url(absolute) & (path != ""), path)
