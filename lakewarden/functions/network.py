"""Column expressions for IPv4 addresses and CIDR blocks. Parsing is strict: malformed input yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    get,
    lit,
    split,
    substring_index,
    when,
)

ADDRESS_BITS = 32

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_PREFIX_LENGTH_PATTERN = r"(?:3[0-2]|[12]?\d)"


def is_ipv4(text: Column) -> Column:
    """Check whether `text` is exactly four dot-separated octets (0-255) without leading zeros."""
    return text.rlike(rf"^{_IPV4_PATTERN}\z")


def ipv4_number(text: Column) -> Column:
    """Convert an IPv4 address to its unsigned 32-bit integer value."""
    octets = split(when(is_ipv4(text), text), r"\.").cast("array<long>")
    return aggregate(octets, lit(0).cast("long"), lambda acc, octet: acc * 256 + octet)


def network_cidr(text: Column, prefix_octets: int) -> Column:
    """Return the CIDR block for the address's leading octets, e.g. `10.1.0.0/16` for two octets."""
    suffix = ".0" * (4 - prefix_octets) + f"/{8 * prefix_octets}"
    return when(
        is_ipv4(text), concat(substring_index(text, ".", prefix_octets), lit(suffix))
    )


def block_id(ip_number: Column, prefix_length: Column) -> Column:
    """Encode the CIDR block containing an address as an integer: a leading 1 bit followed by the prefix bits.

    If two blocks contain the same address, the one with the longer prefix has the larger id.
    """
    return call_function(
        "shiftright", ip_number + 2**ADDRESS_BITS, ADDRESS_BITS - prefix_length
    )


def cidr_prefix_length(cidr: Column) -> Column:
    """Return the prefix length `n` of `a.b.c.d/n`, or 32 for a bare address."""
    prefix_length = get(split(cidr, "/"), 1).try_cast("int")
    return when(
        cidr.rlike(rf"^{_IPV4_PATTERN}(?:/{_PREFIX_LENGTH_PATTERN})?\z"),
        coalesce(prefix_length, lit(ADDRESS_BITS)),
    )


def cidr_block_id(cidr: Column) -> Column:
    """Return the `block_id` of `a.b.c.d/n` or of a bare address. Host bits are ignored."""
    return block_id(
        ipv4_number(substring_index(cidr, "/", 1)), cidr_prefix_length(cidr)
    )
