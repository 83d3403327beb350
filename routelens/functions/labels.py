"""Node-name labels.

Provider node names follow the shape ``FLAG REGION[专线] NN TAIL`` (for
example ``🇩🇪 德国专线 01 倍率3``): a flag emoji, a region name that may carry
the "dedicated line" marker 专线, a two-digit ordinal and a tier word or a
traffic multiplier written as 倍率 ("rate") followed by an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# flag, region, optional dedicated-line marker, ordinal, tail
NODE_LABEL_PATTERN = r"^(\S+) (\S+?)(专线)? ([0-9]+) (\S+)$"
DEDICATED_MARKER = "专线"
MULTIPLIER_MARKER = "倍率"

LABEL_TYPE = "struct<flag:string,region:string,tier:string,ordinal:int,multiplier:int>"


def parse_node_label(name) -> Column:
    """Name -> struct(flag, region, tier, ordinal, multiplier)."""
    n = F.regexp_replace(F.col(name) if isinstance(name, str) else name, r"^\s+|\s+$", "")
    ok = n.rlike(NODE_LABEL_PATTERN)

    def part(i):
        return F.regexp_extract(n, NODE_LABEL_PATTERN, i)

    tail = part(5)
    tier = F.when(part(3) != "", F.lit(DEDICATED_MARKER)).otherwise(tail)
    mult = F.regexp_extract(tail, MULTIPLIER_MARKER + r"([0-9]+)", 1).try_cast("int")
    multiplier = F.when(ok, F.coalesce(mult, F.lit(1))).otherwise(F.lit(1))
    return F.struct(
        F.when(ok, part(1)).alias("flag"),
        F.when(ok, part(2)).alias("region"),
        F.when(ok, tier).alias("tier"),
        F.when(ok, part(4).try_cast("int")).alias("ordinal"),
        multiplier.alias("multiplier"),
    )
