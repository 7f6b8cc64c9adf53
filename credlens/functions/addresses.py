"""Column expressions for parsing email and IP addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, substring_index, when

from credlens.functions.text import is_non_empty
from credlens.settings import UNKNOWN

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def email_provider(address: Column) -> Column:
    """Return the email domain; null unless there is exactly one ``@`` with text on both sides."""
    return when(address.rlike(r"\A[^@]++@[^@]++\z"), substring_index(address, "@", -1))


def ip_network(address: Column) -> Column:
    """Return the /24 network of an IPv4 address, ``UNKNOWN`` if missing, or ``OTHER`` otherwise."""
    return (
        when(~is_non_empty(address), UNKNOWN)
        .when(
            address.rlike(_IPV4), concat(substring_index(address, ".", 3), lit(".0/24"))
        )
        .otherwise("OTHER")
    )


def extract_ip_prefix(address: Column) -> Column:
    """Return the first two IPv4 or IPv6 groups (roughly one ISP's range), or '' if unmatched."""
    return regexp_extract(address, r"\A[^.:]++[.:][^.:]++", 0)
