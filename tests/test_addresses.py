import ipaddress

from pyspark.sql import functions as F

from routelens.functions.addresses import cidr_family, ip_family, parse_ip, with_cidr

TEXTS = [
    "1.2.3.4", "1.2.3.4\n", " 1.2.3.4", "01.2.3.4", "1.2.3", "1.2.3.256", "", "::", "::1", "1::", "1:2:3:4:5:6:7::",
    "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8::", "::1:2:3:4:5:6:7:8", "1::2:3:4:5:6:7:8", "1:2:3:4:5:6:7",
    "1::2::3", ":::", "1:2:3:4:5:6:7:8\n", "ABCD::12345", "abcd::Ef",
]


def _parsed(text):
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def test_all_checks_agree_on_hard_addresses(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string").withColumn("c", F.concat("t", F.lit("/8")))
    rows = with_cidr(df, "c", "block").select("t", parse_ip("t").alias("ip"), ip_family("t").alias("f"), cidr_family("c").alias("cf"), "block").collect()
    for r in rows:
        want = _parsed(r.t)
        family = want and want.version
        assert (r.ip and r.ip.family, r.f, r.cf, r.block and r.block.family) == (family,) * 4, r.t
        if family == 6:
            assert (r.ip.hi % 2**64 << 64) + r.ip.lo % 2**64 == int(want), r.t
