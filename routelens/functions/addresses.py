"""IPv4 / IPv6 address and CIDR expressions built from Spark's own functions.

Spark has no address type, so an address is a struct ``(family, hi, lo)`` of
an int and two longs: IPv6 uses all 128 bits, IPv4 sits in the top 32 bits of
``hi`` with the rest zero.  One mask routine then serves both families, and
families are kept apart by comparing ``family`` too.  The longs are only
compared for equality and combined with bit operations, so their sign does
not matter.

Accepted text (everything else parses to null):

* IPv4: four decimal octets 0-255 without leading zeros.
* IPv6: eight groups of 1-4 hex digits, any case, with at most one ``::``;
  no zone id and no dotted IPv4 tail.  No surrounding white space.

Canonical text is the dotted quad, or the RFC 5952 form of IPv6 (lower case,
leading zeros dropped, the longest run of two or more zero groups compressed,
the first one on ties).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"
_GROUP = "[0-9a-f]{1,4}"
IPV6_PATTERN = rf"^({_GROUP}:){{7}}{_GROUP}\z|^(({_GROUP}:)*{_GROUP})?::(({_GROUP}:)*{_GROUP})?\z"
PREFIX_PATTERN = r"^(0|[1-9][0-9]{0,2})\z"

ADDRESS_TYPE = "struct<family:int,hi:bigint,lo:bigint>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _long(v: int) -> Column:
    """A long literal given as an unsigned 64-bit pattern."""
    if v >= 1 << 63:
        v -= 1 << 64
    return F.lit(v).cast("bigint")


def _well_formed_ipv6(low: Column) -> Column:
    """Whether lower-case text is an IPv6 address; "::" stands for at least one of the eight groups."""
    return low.rlike(IPV6_PATTERN) & ((F.instr(low, "::") == 0) | (F.regexp_count(low, F.lit("[0-9a-f]+")) <= 7))


def parse_ip(text) -> Column:
    """Address text -> struct(family, hi, lo), or null when malformed."""
    t = _col(text)
    v4 = F.aggregate(
        F.split(t, r"\."),
        F.lit(0).cast("bigint"),
        lambda acc, o: acc * 256 + o.try_cast("bigint"),
    )
    low = F.lower(t)
    has_gap = F.instr(low, "::") > 0
    head = low.startswith("::")
    tail = low.endswith("::")
    # a '::' at either end gets an explicit zero group, so the text always has
    # groups on both sides of '::' and its group count equals its colon count
    padded = F.concat(F.when(head, "0").otherwise(""), low, F.when(tail, "0").otherwise(""))
    colons = F.length(padded) - F.length(F.regexp_replace(padded, ":", ""))
    missing = F.lit(8) - colons
    full = F.when(
        has_gap, F.regexp_replace(padded, "::", F.concat(F.lit(":"), F.repeat(F.lit("0:"), missing)))
    ).otherwise(low)
    hex32 = F.concat_ws("", F.transform(F.split(full, ":"), lambda g: F.lpad(g, 4, "0")))
    return F.when(
        t.rlike(IPV4_PATTERN),
        F.struct(
            F.lit(4).alias("family"),
            F.shiftleft(v4, 32).alias("hi"),
            F.lit(0).cast("bigint").alias("lo"),
        ),
    ).when(
        _well_formed_ipv6(low),
        F.struct(
            F.lit(6).alias("family"),
            F.conv(F.substring(hex32, 1, 16), 16, -10).cast("bigint").alias("hi"),
            F.conv(F.substring(hex32, 17, 16), 16, -10).cast("bigint").alias("lo"),
        ),
    )


def _zero_run(n: int) -> str:
    """Regex splitting grouped IPv6 text around its first run of n zero groups."""
    return r"^(.*?)(?:^|:)0" + r"(?::0)" * (n - 1) + r"(?::|$)(.*)$"


def format_ip(addr) -> Column:
    """struct(family, hi, lo) -> canonical text (dotted quad or RFC 5952)."""
    a = _col(addr)
    fam, hi, lo = a.getField("family"), a.getField("hi"), a.getField("lo")
    quad = F.concat_ws(
        ".",
        *[F.shiftrightunsigned(hi, 56 - 8 * i).bitwiseAND(255).cast("string") for i in range(4)],
    )
    hex32 = F.lower(F.concat(F.lpad(F.hex(hi), 16, "0"), F.lpad(F.hex(lo), 16, "0")))
    grouped = F.regexp_replace(hex32, r"(.{4})(?!$)", "$1:")
    plain = F.regexp_replace(grouped, r"(^|:)0{1,3}([0-9a-f])", "$1$2")
    six = plain
    # compress the longest run of two or more zero groups, the first on ties
    for n in range(2, 9):
        pat = _zero_run(n)
        six = F.when(
            plain.rlike(pat),
            F.concat(F.regexp_extract(plain, pat, 1), F.lit("::"), F.regexp_extract(plain, pat, 2)),
        ).otherwise(six)
    return F.when(fam == 4, quad).when(fam == 6, six)


def canonical_ip(text) -> Column:
    """Address text -> canonical text, or null when malformed."""
    return format_ip(parse_ip(text))


def with_address(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name`` holding the parsed address struct of column ``text``."""
    return df.withColumn(name, parse_ip(F.col(text)))


def with_canonical_ip(df: DataFrame, text: str, name: str, family: str | None = None) -> DataFrame:
    """Add the canonical text (and optionally the family) of address column ``text``.

    The address is parsed into a column first and formatted from that column,
    so the parse expression is evaluated once per row rather than inlined at
    every field reference of the formatter.
    """
    tmp = f"__addr_{name}"
    out = df.withColumn(tmp, parse_ip(F.col(text))).withColumn(name, format_ip(F.col(tmp)))
    if family:
        out = out.withColumn(family, F.col(tmp).getField("family"))
    return out.drop(tmp)


def prefix_masks(prefix_len) -> tuple[Column, Column]:
    """(mask_hi, mask_lo) for a prefix length over the 128-bit layout."""
    p = _col(prefix_len)
    all_ones = F.lit(-1).cast("bigint")
    mhi = F.when(p <= 0, F.lit(0).cast("bigint")).when(p >= 64, all_ones).otherwise(
        F.call_function("shiftleft", all_ones, 64 - p)
    )
    mlo = F.when(p <= 64, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftleft", all_ones, 128 - p))
    return mhi, mlo


def mask_address(addr, prefix_len) -> Column:
    """The address with all bits after `prefix_len` cleared (its network)."""
    a = _col(addr)
    mhi, mlo = prefix_masks(prefix_len)
    return F.struct(
        a.getField("family").alias("family"),
        a.getField("hi").bitwiseAND(mhi).alias("hi"),
        a.getField("lo").bitwiseAND(mlo).alias("lo"),
    )


_PREFIX4 = r"(3[0-2]|[12][0-9]|[0-9])"
_PREFIX6 = r"(12[0-8]|1[01][0-9]|[1-9][0-9]|[0-9])"


def ip_family(text) -> Column:
    """4 or 6 when the text is a well-formed address of that family, else null.

    Cheap (regular expressions and lengths only); use it in filters instead
    of `parse_ip`, whose expression is large.
    """
    t = _col(text)
    low = F.lower(t)
    return F.when(t.rlike(IPV4_PATTERN), F.lit(4)).when(_well_formed_ipv6(low), F.lit(6))


def cidr_family(text) -> Column:
    """4 or 6 when the text is a well-formed CIDR block of that family, else null.

    Only regular expressions and string lengths are used, so the check stays
    cheap wherever the optimizer copies it (for example into a filter).
    """
    t = _col(text)
    addr = F.lower(F.substring_index(t, "/", 1))
    ok4 = t.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}/{_PREFIX4}\z")
    ok6 = t.rlike(r"^[0-9A-Fa-f:]+/" + _PREFIX6 + r"\z") & _well_formed_ipv6(addr)
    return F.when(ok4, F.lit(4)).when(ok6, F.lit(6))


def with_cidr(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: struct(family, prefix_len, hi, lo, last_hi, last_lo) of CIDR text.

    ``hi``/``lo`` are the network (host bits cleared) and ``last_*`` the
    highest address of the block.  Null when the address or the prefix is
    malformed or the prefix is out of range for the family.  The work is
    staged over three projections so each sub-expression is computed once.
    """
    a, p, addr, plen = (f"__cidr_{x}_{name}" for x in ("a", "p", "addr", "len"))
    t = F.col(text)
    shaped = t.rlike(r"^[^/]*/[^/]*\z")
    out = df.withColumn(a, F.when(shaped, F.substring_index(t, "/", 1))).withColumn(
        p, F.when(shaped, F.substring_index(t, "/", -1))
    )
    out = out.withColumn(addr, parse_ip(F.col(a))).withColumn(
        plen, F.when(F.col(p).rlike(PREFIX_PATTERN), F.col(p).cast("int"))
    )
    fam = F.col(addr).getField("family")
    n = F.col(plen)
    mhi, mlo = prefix_masks(n)
    net_hi = F.col(addr).getField("hi").bitwiseAND(mhi)
    net_lo = F.col(addr).getField("lo").bitwiseAND(mlo)
    width_hi = F.when(fam == 4, _long(0xFFFFFFFF00000000)).otherwise(F.lit(-1).cast("bigint"))
    last_hi = net_hi.bitwiseOR(F.bitwise_not(mhi).bitwiseAND(width_hi))
    last_lo = F.when(fam == 4, F.lit(0).cast("bigint")).otherwise(net_lo.bitwiseOR(F.bitwise_not(mlo)))
    in_range = ((fam == 4) & (n <= 32)) | ((fam == 6) & (n <= 128))
    block = F.when(
        fam.isNotNull() & n.isNotNull() & in_range,
        F.struct(
            fam.alias("family"),
            n.alias("prefix_len"),
            net_hi.alias("hi"),
            net_lo.alias("lo"),
            last_hi.alias("last_hi"),
            last_lo.alias("last_lo"),
        ),
    )
    return out.withColumn(name, block).drop(a, p, addr, plen)


def in_block(addr, block) -> Column:
    """True when the address lies in the parsed CIDR block (same family)."""
    a, b = _col(addr), _col(block)
    mhi, mlo = prefix_masks(b.getField("prefix_len"))
    return (
        (a.getField("family") == b.getField("family"))
        & (a.getField("hi").bitwiseAND(mhi) == b.getField("hi"))
        & (a.getField("lo").bitwiseAND(mlo) == b.getField("lo"))
    )
