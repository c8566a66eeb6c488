"""IPv4 address helpers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_IPV4 = 4294967295

_OCTET = "([0-9]{1,3})"
IPV4_PATTERN = f"^{_OCTET}\\.{_OCTET}\\.{_OCTET}\\.{_OCTET}\\z"


def ipv4_to_long(col: Column) -> Column:
    """Number of a dotted-quad address (a*2^24 + b*2^16 + c*2^8 + d), null if it is not one.

    Only four dot-separated ASCII decimal numbers from 0 to 255 qualify: no
    spaces, ports, IPv6 or other text.
    """
    parts = [F.regexp_extract(col, IPV4_PATTERN, i).try_cast("long") for i in range(1, 5)]
    valid = col.rlike(IPV4_PATTERN)
    for p in parts:
        valid = valid & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, value)
