"""IPv4 address matching and classification expressions.

Matching is deliberately loose (four groups of one to three ASCII digits, the
leftmost match, no boundary or range check), while validation and the private
ranges follow Python's ``ipaddress`` module.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated groups of one to three ASCII digits; greedy, leftmost.
LOOSE_IPV4 = r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})"

# One decimal part from 0 to 255 without a leading zero ("0" alone is fine).
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
STRICT_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

# Ranges Python 3.13's ipaddress module reports as private, as
# (first address, last address) pairs. 192.0.0.9 and 192.0.0.10 are carved out
# of 192.0.0.0/24, so that block appears as three pieces.
PRIVATE_RANGES = [
    ("0.0.0.0", "0.255.255.255"),          # 0.0.0.0/8
    ("10.0.0.0", "10.255.255.255"),        # 10.0.0.0/8
    ("127.0.0.0", "127.255.255.255"),      # 127.0.0.0/8
    ("169.254.0.0", "169.254.255.255"),    # 169.254.0.0/16
    ("172.16.0.0", "172.31.255.255"),      # 172.16.0.0/12
    ("192.0.0.0", "192.0.0.8"),            # 192.0.0.0/24 ...
    ("192.0.0.11", "192.0.0.255"),         # ... except .9 and .10
    ("192.0.2.0", "192.0.2.255"),          # 192.0.2.0/24
    ("192.168.0.0", "192.168.255.255"),    # 192.168.0.0/16
    ("198.18.0.0", "198.19.255.255"),      # 198.18.0.0/15
    ("198.51.100.0", "198.51.100.255"),    # 198.51.100.0/24
    ("203.0.113.0", "203.0.113.255"),      # 203.0.113.0/24
    ("240.0.0.0", "255.255.255.255"),      # 240.0.0.0/4
]

HOST_NETMASK = "255.255.255.255"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_int(dotted: str) -> int:
    a, b, c, d = (int(p) for p in dotted.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def first_ipv4(c: str | Column) -> Column:
    """Leftmost loose IPv4 match in ``c``, or null when there is none."""
    return F.regexp_substr(_col(c), F.lit(LOOSE_IPV4))


def has_ipv4(c: str | Column) -> Column:
    """True when ``c`` contains a loose IPv4 match."""
    return _col(c).rlike(LOOSE_IPV4)


def is_valid_ipv4(c: str | Column) -> Column:
    """True for a dotted quad whose parts are 0-255 without leading zeros."""
    return _col(c).rlike(STRICT_IPV4)


def ipv4_to_long(c: str | Column) -> Column:
    """The address as an unsigned 32-bit number (bigint); null when not four numeric parts."""
    parts = F.split(_col(c), r"\.")
    total = F.lit(0).cast("bigint")
    for i, shift in enumerate((24, 16, 8, 0)):
        part = F.try_element_at(parts, F.lit(i + 1)).try_cast("bigint")
        total = total + F.shiftleft(part, shift)
    return total


def is_private_ipv4(c: str | Column) -> Column:
    """Whether a valid address lies in a private range; null for an invalid one."""
    value = ipv4_to_long(c)
    inside = F.lit(False)
    for lo, hi in PRIVATE_RANGES:
        inside = inside | value.between(_as_int(lo), _as_int(hi))
    return F.when(is_valid_ipv4(c), inside)


def invalid_reason(c: str | Column) -> Column:
    """Why a matched address is invalid: ``out_of_range``, ``leading_zero`` or null."""
    parts = F.split(_col(c), r"\.")
    too_big = F.exists(parts, lambda p: p.try_cast("int") > 255)
    zero_led = F.exists(parts, lambda p: (F.length(p) >= 2) & p.startswith("0"))
    return (
        F.when(is_valid_ipv4(c), F.lit(None).cast("string"))
        .when(too_big, F.lit("out_of_range"))
        .when(zero_led, F.lit("leading_zero"))
    )


def address_attributes(c: str | Column) -> dict[str, Column]:
    """The six text attributes of a bare IPv4 address, all null when invalid.

    A bare address is a one-host network, so the broadcast and network
    addresses are the address itself and the mask is all ones.
    """
    a = _col(c)
    valid = is_valid_ipv4(a)
    private = F.initcap(is_private_ipv4(a).cast("string"))
    return {
        "network": F.when(valid, F.concat(a, F.lit("/32"))),
        "version": F.when(valid, F.lit("4")),
        "is_private": F.when(valid, private),
        "broadcast": F.when(valid, a),
        "network_address": F.when(valid, a),
        "subnet_mask": F.when(valid, F.lit(HOST_NETMASK)),
    }
