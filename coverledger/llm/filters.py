"""A fixed-size filter for 64-bit codes, to drop most rows before an exact join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_filter(codes: DataFrame) -> np.ndarray:
    """One bit for each 22-bit prefix of the codes in the only column: 512 KB whatever their number.

    Spark gathers the bits, so at most 65,536 rows come to the driver.
    """
    code = codes.columns[0]
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{code}`, 42) & 63 as int))")
    out = np.zeros(1 << 16, np.uint64)
    for slot, bits in codes.groupBy(F.shiftrightunsigned(code, 48)).agg(F.bit_or(bit)).collect():
        out[slot] = bits % 2**64
    return out


def passes(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which codes may be among those of the filter; codes that are among them always pass."""
    return (bits[codes >> np.uint64(48)] >> ((codes >> np.uint64(42)) & np.uint64(63))) & np.uint64(1) == 1
