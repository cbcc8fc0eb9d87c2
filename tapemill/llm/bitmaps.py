"""Fixed-size bitmaps aggregated from any number of rows."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright


def collect_bitmap(slots: DataFrame, num_bits: int) -> np.ndarray:
    """Build a bitmap with the bit at each row's ``slot`` set. Only its 64-bit words are collected to the driver."""
    bits = expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    words = slots.groupBy(shiftright("slot", 6).alias("index")).agg(bits).toArrow()
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[words["index"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def is_set(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return 1 for each slot whose bit is set and 0 otherwise."""
    return bitmap[slots >> 6] >> (slots & 63) & 1
