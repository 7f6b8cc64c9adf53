"""Column expressions for extracting hosts and base domains.

The rules are deliberately string-based so that they accept any input. They do not use the Public
Suffix List (``shop.co.test`` gives ``co.test``) and leave ports and user info in the host.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract,
    replace,
    substr,
    substring_index,
    when,
)

# Schemes stripped from URLs. Only lowercase schemes are matched.
WEB_SCHEMES = ("http://", "https://")

# Generic subdomain prefixes that do not identify the site.
HOST_PREFIXES = ("www.", "m.", "login.", "accounts.")

# URL path keywords that identify the page flow, in order of precedence.
FLOW_KEYWORDS = {
    "reset": ("reset", "forgot", "recover"),
    "signup": ("signup", "register"),
    "login": ("login", "signin"),
}


def strip_prefix(value: Column, prefixes: Sequence[str]) -> Column:
    """Remove the first matching prefix, if any."""
    candidates = (
        when(value.startswith(prefix), substr(value, lit(len(prefix) + 1)))
        for prefix in prefixes
    )
    return coalesce(*candidates, value)


def url_host(url: Column) -> Column:
    """Return the lowercased host between the optional HTTP(S) scheme and the first slash."""
    return lower(substring_index(strip_prefix(url, WEB_SCHEMES), "/", 1))


def extract_url_path(url: Column) -> Column:
    """Return the lowercased path, including the query string but not the leading slash."""
    return lower(regexp_extract(strip_prefix(url, WEB_SCHEMES), "(?s)/(.*)", 1))


def classify_page_flow(path: Column) -> Column:
    """Classify a lowercased path by keyword as ``reset``, ``signup``, ``login`` or ``other``."""
    matches = (
        when(reduce(or_, map(path.contains, keywords)), flow)
        for flow, keywords in FLOW_KEYWORDS.items()
    )
    return coalesce(*matches, lit("other"))


def last_two_labels(host: Column) -> Column:
    """Return the last two dot-separated labels, including empty ones."""
    return substring_index(host, ".", -2)


def base_domain(host: Column) -> Column:
    """Return the last two labels, or the full host if either is empty. Used by global reports."""
    suffix = last_two_labels(host)
    return when(suffix.startswith(".") | suffix.endswith("."), host).otherwise(suffix)


def is_plain_domain(domain: Column) -> Column:
    """Return whether the domain has a dot and only lowercase letters, digits, dots and hyphens."""
    return domain.rlike(r"\A[a-z0-9-]*+\.[a-z0-9.-]*+\z")


def strict_base_domain(domain: Column) -> Column:
    """Return the last two labels if ``is_plain_domain``, else null. Used by country reports."""
    return when(is_plain_domain(domain), last_two_labels(domain))


def label_count(domain: Column) -> Column:
    """Count the dot-separated labels in the domain."""
    return octet_length(domain) - octet_length(replace(domain, lit("."))) + 1


def last_labels(domain: Column, n_labels: Column) -> Column:
    """Return the last ``n_labels`` labels of the domain."""
    return call_function("substring_index", domain, lit("."), -n_labels)
