"""Expressions that encode protocol numbers, TCP flags and protocol stacks as 0/1 indicators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirekind.functions.sql import quoted
from wirekind.functions.text import OUTER_WHITE_SPACE
from wirekind.schema import ICMP, IGMP, TCP, UDP

# Map each indicator column to the protocol number, flag bit or stack tokens that set it.
PROTOCOL_NUMBERS = {"is_icmp": ICMP, "is_igmp": IGMP, "is_tcp": TCP, "is_udp": UDP}
TCP_FLAG_BITS = {
    "tcp_fin": 1,
    "tcp_syn": 2,
    "tcp_rst": 4,
    "tcp_psh": 8,
    "tcp_ack": 16,
    "tcp_urg": 32,
}
STACK_TOKENS = {
    "is_ssdp": ("ssdp",),
    "is_tls": ("tls", "ssl"),
    "is_dns": ("dns",),
    "is_icmp": ("icmp",),
}

_SIMPLE_HEX_PATTERN = r"\A0x[0-9a-f]{1,15}\z"
_SIGNED_64_BIT_HEX_PATTERN = r"(?i)\A0x0*([0-7]?[0-9a-f]{1,15})\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+\z"


def protocol_indicators(column: str) -> dict[str, Column]:
    """Return indicator columns for the IP protocol number, which may also be a string such as ``6.0``."""
    protocol_number = f"try_cast({quoted(column)} AS double)"
    return {
        name: _indicator(f"{protocol_number} = {protocol}")
        for name, protocol in PROTOCOL_NUMBERS.items()
    }


def parse_tcp_flags(column: str) -> Column:
    """Parse hex (``0x0012``) or decimal (``18``) TCP flags into an integer. Null or invalid values become 0."""
    text = f"CAST({quoted(column)} AS string)"
    stripped = f"regexp_replace({text}, r'{OUTER_WHITE_SPACE}', '')"
    digits = f"""
        CASE WHEN {text} IS NULL THEN NULL
             WHEN {text} RLIKE r'{_SIMPLE_HEX_PATTERN}' THEN conv(substring({text}, 3), 16, 10)
             WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN {text}
             WHEN {stripped} RLIKE r'{_DECIMAL_PATTERN}' THEN {stripped}
             ELSE conv(regexp_extract({stripped}, r'{_SIGNED_64_BIT_HEX_PATTERN}', 1), 16, 10) END"""
    return F.expr(f"coalesce(try_cast({digits} AS bigint), 0)")


def tcp_flag_indicators(column: str) -> dict[str, Column]:
    """Return indicator columns for the six standard flag bits in the output of ``parse_tcp_flags``."""
    return {
        name: _indicator(f"({quoted(column)} & {bit}) != 0")
        for name, bit in TCP_FLAG_BITS.items()
    }


def normalize_protocol_stack(column: str) -> Column:
    """Lowercase a protocol stack and wrap it in colons so that every token is delimited on both sides."""
    return F.expr(f"concat(':', lower({quoted(column)}), ':')")


def stack_indicators(column: str) -> dict[str, Column]:
    """Return indicator columns for whole tokens in ``normalize_protocol_stack`` output: ``dns`` does not match ``mdns``."""
    return {
        name: _indicator(
            " OR ".join(f"contains({quoted(column)}, ':{token}:')" for token in tokens)
        )
        for name, tokens in STACK_TOKENS.items()
    }


def _indicator(condition: str) -> Column:
    return F.expr(f"if({condition}, 1Y, 0Y)")
