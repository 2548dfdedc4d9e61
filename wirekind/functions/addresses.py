"""MAC and IP address expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirekind.functions.sql import quoted
from wirekind.functions.text import WHITE_SPACE

_CANONICAL_MAC_PATTERN = r"\A[0-9a-f]{2}(?::[0-9a-f]{2}){5}\z"
_BARE_MAC_PATTERN = r"\A" + "([0-9a-f]{2})" * 6 + r"\z"


def normalize_mac(column: str) -> Column:
    """Normalize a MAC address to lowercase, colon-separated form, or return null if it is invalid.

    Case and whitespace are ignored, and octets may be separated by colons, hyphens or nothing.
    Captured addresses are nearly always canonical already, so they take a fast path of one regex match.
    """
    mac = quoted(column)
    cleaned = (
        f"regexp_replace(translate({mac}, 'ABCDEF-', 'abcdef:'), r'{WHITE_SPACE}', '')"
    )
    delimited = (
        f"regexp_replace({cleaned}, r'{_BARE_MAC_PATTERN}', '$1:$2:$3:$4:$5:$6')"
    )
    return F.expr(
        f"if({mac} RLIKE r'{_CANONICAL_MAC_PATTERN}', {mac}, regexp_substr({delimited}, r'{_CANONICAL_MAC_PATTERN}'))"
    )


def format_ip_address(column: str) -> Column:
    """Format an IPv6 address of 32 hex digits per RFC 5952. Dotted IPv4 addresses pass through unchanged."""
    address = quoted(column)
    groups = rf"':' || regexp_replace(lower({address}), r'000(.)|00(..)|0(...)|(....)', '$1$2$3$4:')"
    # Replace the longest run of two or more zero groups with a double colon, choosing the first on ties.
    zero_run_cases = (
        f"WHEN contains({groups}, '{':0' * length}:') THEN '{':0' * length}:'"
        for length in range(8, 1, -1)
    )
    compressed = f"coalesce(array_join(split({groups}, CASE {' '.join(zero_run_cases)} END, 2), '::'), {groups})"
    mapped_ipv4 = " || '.' || ".join(
        f"conv(substring({address}, {position}, 2), 16, 10)"
        for position in range(25, 33, 2)
    )
    return F.expr(rf"""
        CASE WHEN contains({address}, '.') THEN {address}
             WHEN startswith(lower({address}), '{"0" * 20}ffff') THEN '::ffff:' || {mapped_ipv4}
             ELSE regexp_replace({compressed}, r'\A:(?!:)|(?<!:):\z', '') END""")
