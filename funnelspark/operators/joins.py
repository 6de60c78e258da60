"""Join helpers that broadcast only a side whose size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a key list may have to be shipped to every executor.
# Key lists here are workbook names (tens of bytes each), so this bounds the
# broadcast to a few megabytes.
BROADCAST_ROW_LIMIT = 200_000

# Shares that a key's rows are dealt to in a join that shuffles.
SHARES = 16
_SHARE = "__share"


class MeasuredSide:
    """A small join side whose size is measured before it is broadcast.

    At most ``limit + 1`` rows are fetched in one job. When the side fits, those
    rows are the broadcast side (nothing is computed twice); beyond the limit
    the rows are shuffled by the key and by a share that follows from the whole
    row, and this side is repeated for each share. So a key with a large part of
    all rows goes to many tasks, and adaptive execution can split these further.
    """

    def __init__(self, df: DataFrame, limit: int = BROADCAST_ROW_LIMIT):
        self.df = df
        self.limit = limit
        self._small: DataFrame | None = None
        self._fits: bool | None = None

    def _measure(self) -> None:
        if self._fits is None:
            rows = self.df.limit(self.limit + 1).collect()
            self._fits = len(rows) <= self.limit
            if self._fits:
                self._small = self.df.sparkSession.createDataFrame(rows, self.df.schema)
                self._empty = not rows

    @property
    def empty(self) -> bool:
        self._measure()
        return bool(self._fits and self._empty)

    def anti_join(self, big: DataFrame, on: str | list[str]) -> DataFrame:
        """Rows of ``big`` without a match; no join at all when this side is empty."""
        if self.empty:
            return big
        return self.join(big, on, "left_anti").select(*big.columns)

    def semi_join(self, big: DataFrame, on: str | list[str]) -> DataFrame:
        if self.empty:
            return big.limit(0)
        return self.join(big, on, "left_semi").select(*big.columns)

    def join(self, big: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
        """Join ``big`` (left) with this side; ``how`` may be inner, left, left_semi or left_anti."""
        self._measure()
        if self._fits:
            return big.join(F.broadcast(self._small), on, how)
        keys = [on] if isinstance(on, str) else list(on)
        hashable = [F.col(f"`{name}`") for name, kind in big.dtypes if "map<" not in kind]
        dealt = big.withColumn(_SHARE, F.pmod(F.xxhash64(*hashable), F.lit(SHARES)).cast("int"))
        repeated = self.df.withColumn(_SHARE, F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
        return dealt.join(repeated, [*keys, _SHARE], how).drop(_SHARE)
