"""Expressions for IP addresses, CIDR blocks, MACs, ports and protocols. Malformed input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natledger.functions import ColumnOrName, as_column

ADDRESS_BITS = 32
MAX_PORT = 65535

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4_ADDRESS = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
_CIDR_BLOCK = rf"{_IPV4_ADDRESS}/(?:3[0-2]|[0-2]?\d)"
_DEVICE_MAC = r"(?![0:-]+\z)\p{XDigit}{2}(?:[:-]\p{XDigit}{2}){5}"


def _matches_fully(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A{pattern}\z")


def ipv4_number(address: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to an integer."""
    address_int = F.lit(0)
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        address_int = address_int * 256 + octet.cast("long")
    return F.when(_matches_fully(address, _IPV4_ADDRESS), address_int)


def network_prefix(address_int: ColumnOrName, prefix_length: Column) -> Column:
    """Return the first ``prefix_length`` bits of an integer address, which identify its CIDR block."""
    return F.call_function(
        "shiftright", as_column(address_int), ADDRESS_BITS - prefix_length
    )


def cidr_prefix_length(cidr: ColumnOrName) -> Column:
    """Return the prefix length of an IPv4 CIDR block such as ``10.1.0.0/16``."""
    return F.when(
        _matches_fully(cidr, _CIDR_BLOCK), F.substring_index(cidr, "/", -1).cast("int")
    )


def block_prefix(cidr: ColumnOrName) -> Column:
    """Return the network prefix of an IPv4 CIDR block, ignoring its host bits."""
    return network_prefix(
        ipv4_number(F.substring_index(cidr, "/", 1)), cidr_prefix_length(cidr)
    )


def is_valid_mac(mac: ColumnOrName) -> Column:
    """Check that a MAC address is six pairs of hex digits and is not all zeros."""
    return _matches_fully(mac, _DEVICE_MAC)


def normalize_mac(mac: ColumnOrName) -> Column:
    """Convert a MAC address to lowercase, colon-separated form."""
    return F.replace(F.lower(mac), F.lit("-"), F.lit(":"))


def standard_mac(mac: ColumnOrName) -> Column:
    """Return the normalised MAC address, or null if it is invalid."""
    return F.when(is_valid_mac(mac), normalize_mac(mac))


def valid_port(port: ColumnOrName) -> Column:
    return F.when(as_column(port).between(0, MAX_PORT), as_column(port))


def protocol_family(protocol: ColumnOrName) -> Column:
    """Extract the uppercase protocol name, e.g. ``TCP`` from ``tcp (SYN)``."""
    return F.upper(F.substring_index(protocol, " ", 1))


def protocol_flags(protocol: ColumnOrName) -> Column:
    """Extract the uppercase flags, e.g. ``SYN`` from ``tcp (syn)``; null without parentheses."""
    return F.upper(
        F.get(F.regexp_extract_all(protocol, F.lit(r"\A[^(]*\(([^)]*)\)"), 1), 0)
    )
