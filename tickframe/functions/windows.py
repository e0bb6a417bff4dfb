"""Window specifications over a symbol's ordered bars.

Bars of one symbol are ordered by trade date, then close, then volume; rows
that tie on all three are further ordered by open, high, low, company name,
sector and industry (NULLs first, NaN last), so repeated symbol-days always
get the same order and only exact copies tie.  A symbol's history is bounded
by the trading calendar (about 250 bars a year), so a per-symbol window
partition stays small however many symbols the data holds.
"""

from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F

BAR_ORDER = ("trade_date", "close_price", "volume")
# Remaining columns, in order, that settle ties between bars of the same symbol-day.
PRICE_TIE_BREAK = ("open_price", "high_price", "low_price")
TIE_BREAK = (*PRICE_TIE_BREAK, "company_name", "sector", "industry")


def bar_order(order=BAR_ORDER, tie_break=TIE_BREAK):
    """Sort expressions of the bar order, ascending with NULLs first."""
    return [F.col(c).asc_nulls_first() for c in (*order, *tie_break)]


def symbol_window(key="symbol", order=BAR_ORDER, tie_break=TIE_BREAK) -> WindowSpec:
    """Rows of one symbol in bar order."""
    return Window.partitionBy(key).orderBy(*bar_order(order, tie_break))


def last_n(n: int, key="symbol", order=BAR_ORDER, tie_break=TIE_BREAK) -> WindowSpec:
    """The last ``n`` rows up to and including the current one (fewer at the start)."""
    return symbol_window(key, order, tie_break).rowsBetween(-(n - 1), Window.currentRow)


@dataclass(frozen=True)
class BarWindow:
    """Where and in which order per-symbol frames are evaluated.

    The default partitions by symbol in bar order; ``order`` names columns to sort by instead.
    """

    keys: tuple = ("symbol",)
    order: tuple | None = None

    def spec(self) -> WindowSpec:
        order = bar_order() if self.order is None else [F.col(c).asc() for c in self.order]
        return Window.partitionBy(*self.keys).orderBy(*order)

    def last(self, n: int) -> WindowSpec:
        """The last ``n`` rows up to and including the current one."""
        return self.spec().rowsBetween(-(n - 1), Window.currentRow)


SYMBOL_BARS = BarWindow()
