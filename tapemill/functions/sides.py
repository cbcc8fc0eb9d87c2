"""Taker-side expressions and the rules for computing a bar's volume delta."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tapemill.functions.numeric import as_column, clamp

BUY = "buy"
SELL = "sell"


def is_buy() -> Column:
    """Check whether ``side`` is exactly ``buy``; false for null and any other spelling."""
    return col("side").eqNullSafe(BUY)


def has_valid_side() -> Column:
    """Check whether ``side`` is exactly ``buy`` or ``sell``."""
    return is_buy() | col("side").eqNullSafe(SELL)


def direction() -> Column:
    """Return 1 for a buy and -1 for any other trade."""
    return when(is_buy(), 1).otherwise(-1)


def signed(value: Column | str) -> Column:
    """Return the value unchanged for a buy and negated for any other trade."""
    return direction() * as_column(value)


class SideRule(StrEnum):
    """Rule for weighting a bar's size by its trade sides in the cumulative volume delta (CVD).

    ``BUY_COUNT`` multiplies the size by the number of buys, so the CVD of positive sizes never decreases;
    the published series use this rule. ``SIGNED`` gives the size the sign of the majority side.
    """

    BUY_COUNT = "buy_count"
    SIGNED = "signed"

    def balance(self, buy_count: Column, trade_count: Column) -> Column:
        """Return a bar's buy count, minus its count of other trades under ``SIGNED``."""
        return 2 * buy_count - trade_count if self is SideRule.SIGNED else buy_count

    def weight(self, balance: Column) -> Column:
        """Return the multiplier for the bar's size."""
        return clamp(balance, -1, 1) if self is SideRule.SIGNED else balance
