"""Normalize the free-form carrier field of the first SIM to a carrier code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstlight.functions.formats import INVALID_VALUE, extract_first_match

# Chinese carrier names that devices send in place of a code: the three networks, the word for
# "unknown", and the resellers (MVNOs), which have no code of their own.
CARRIER_CODES = {
    "中国电信": "46005",
    "中国移动": "46007",
    "中国联通": "46001",
    "未知": "unknown",
    "蜗牛移动": INVALID_VALUE,
    "优友": INVALID_VALUE,
    "京东通信": INVALID_VALUE,
    "红豆电信": INVALID_VALUE,
    "中麦通信": INVALID_VALUE,
    "迪加通信": INVALID_VALUE,
    "阿里通信": INVALID_VALUE,
}

# A value with more than seven digits is treated as an IMSI, which starts with the carrier code.
_IMSI_PATTERN = r"^(\d{5})\d{3,}$"
_PLAIN_CODE_PATTERN = r"^[\w+.-]+$"


def normalize_carrier_code(column: str) -> Column:
    """Return the carrier code, or `INVALID_VALUE` if none can be derived.

    Tries the leftmost known carrier name, then the IMSI prefix, then the value as a plain code.
    """
    code_map = F.map_from_arrays(
        F.lit(list(CARRIER_CODES)), F.lit(list(CARRIER_CODES.values()))
    )
    return F.coalesce(
        F.try_element_at(
            code_map, extract_first_match(column, "|".join(CARRIER_CODES))
        ),
        extract_first_match(column, _IMSI_PATTERN, 1),
        extract_first_match(column, _PLAIN_CODE_PATTERN),
        F.lit(INVALID_VALUE),
    )
