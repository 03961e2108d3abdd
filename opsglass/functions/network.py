"""Parsing and classification of client IP addresses."""

import operator
from functools import reduce
from ipaddress import IPv4Network

from pyspark.sql import Column
from pyspark.sql import functions as F

# The private address blocks of RFC 1918.
INTERNAL_NETWORKS = ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def ipv4_number(ip: Column) -> Column:
    """Convert a dotted IPv4 address to an integer; null for anything else, including whitespace-padded addresses."""
    octets = F.split(F.when(ip.rlike(_IPV4), ip), r"\.").cast("array<long>")
    return F.aggregate(
        octets, F.lit(0).cast("long"), lambda acc, octet: acc * 256 + octet
    )


def classify_ip(ip: Column) -> Column:
    """Classify an IPv4 address as `Internal` or `External`; null for any other input."""
    ip_number = ipv4_number(ip)
    networks = map(IPv4Network, INTERNAL_NETWORKS)
    is_internal = reduce(
        operator.or_, (ip_number.between(int(net[0]), int(net[-1])) for net in networks)
    )
    return F.get(F.array(F.lit("External"), F.lit("Internal")), is_internal.cast("int"))
