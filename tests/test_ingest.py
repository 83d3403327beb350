"""Address parsing and log cleaning, checked against Python's ipaddress module."""

import ipaddress
import os
import tempfile
from tests import brute

ODD_ADDRESSES = [
    "192.0.2.4", "010.1.2.3", "10.0.0.256", "fe80::1%eth0", "::ffff:192.0.2.4", "", " 192.0.2.1",
    "2001:DB8:0:0:1:0:0:1", "2001:db8::1:0:0:1", "::", "::1", "1::", "2001:db8:0:1:1:1:1:1",
    "0:0:0:0:0:0:0:0", "2001:0db8:0000:0000:0000:ff00:0042:8329", "1:2:3:4:5:6:7::", "1::2::3", "not-an-ip",
]


def test_canonical_addresses(spark):
    df = spark.createDataFrame([(t,) for t in ODD_ADDRESSES], "text string")
    from routelens.functions.addresses import with_canonical_ip

    got = {r["text"]: (r["family"], r["c"]) for r in with_canonical_ip(df, "text", "c", "family").collect()}
    for t in ODD_ADDRESSES:
        a = brute.parse_ip(t)
        want = (None, None) if a is None else (a.version, a.compressed)
        assert got[t] == want, t
