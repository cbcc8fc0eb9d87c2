"""Volume tiers for bucketing orders by size."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import when

from tapemill.functions.numeric import round_size


@dataclass(frozen=True)
class Tiers:
    """Size buckets where the ``n``-th bound is the exclusive upper bound of tier ``n``; the last tier is unbounded.

    With ``gap_at_top``, a size equal to the last bound belongs to no tier, as in the published
    series. Otherwise, it falls in the last tier.
    """

    bounds: tuple[float, ...]
    gap_at_top: bool = False

    def __post_init__(self) -> None:
        if not self.bounds or any(low >= high for low, high in pairwise(self.bounds)):
            raise ValueError(
                f"tier bounds must be given in rising order, got {self.bounds}"
            )

    @property
    def numbers(self) -> range:
        """The tier numbers, starting at 1."""
        return range(1, len(self.bounds) + 2)

    def label(self, size: Column | str) -> Column:
        """Return the tier of a size rounded to 8 decimals. Null has no tier; NaN falls in the last tier."""
        size = round_size(size)
        tier = when(size < self.bounds[0], 1)
        for number, bound in enumerate(self.bounds[1:], start=2):
            tier = tier.when(size < bound, number)
        last_bound = self.bounds[-1]
        return tier.when(
            size > last_bound if self.gap_at_top else size >= last_bound,
            self.numbers[-1],
        )


# The standard tiers, in units of the base asset and in dollars.
SIZE_TIERS = Tiers((1.0, 5.0, 10.0), gap_at_top=True)
DOLLAR_TIERS = Tiers((1000.0, 5000.0, 10000.0))
