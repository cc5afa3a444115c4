"""Exponential moving averages (EMAs) over a series partitioned into blocks.

The recurrence y = (1 - alpha) * y + alpha * x is linear, so the EMA at the first row of a block is

    (1 - alpha) ** size * (the EMA at the first row of the previous block) + the contribution of the rows in between,

where `size` is the previous block's row count. Each block computes its contribution independently. This leaves a
recurrence with one step per block; once it is solved, all blocks are smoothed in parallel. History is never truncated,
so the result matches a single pass over the whole series, even for long periods or flat prices.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    element_at,
    get,
    lag,
    lead,
    lit,
    size,
    zip_with,
)

from tickloom.functions.arrays import map_with_previous
from tickloom.operators.recurrences import ewma


class ExponentialAverage(NamedTuple):
    """Definition of an EMA with output column `name` and smoothing factor 1 / `period`.

    `value(previous, current)` derives the input value from two consecutive elements of `column`.
    The EMA is seeded with the first input value of the series. If the first row already has
    a column called `name`, that is used as the seed instead, resuming an earlier calculation.
    """

    name: str
    column: str
    period: float
    value: Callable[[Column, Column], Column] = lambda previous, current: current

    def step(self, mean: Column, value: Column) -> Column:
        """Return the EMA updated with one new value."""
        return mean * (1 - 1 / self.period) + value * (1 / self.period)

    def own_share(self) -> Column:
        """Return the contribution of a block's `rows`, excluding the first, to the EMA at its last row."""
        elements = col(f"rows.{self.column}")
        num_steps = size("rows") - 1
        values = zip_with(
            F.slice(elements, 1, num_steps), F.slice(elements, 2, num_steps), self.value
        )
        return aggregate(values, lit(0.0), self.step).alias(f"{self.name}_share")

    def entry_step(self, window: WindowSpec, resumed: bool) -> dict[str, Column]:
        """Return the decay factor and additive term of a block's recurrence step, using adjacent blocks' boundary rows."""
        head = col(f"head.{self.column}")
        tail = col(f"tail.{self.column}")
        first = head[0]
        first_row_value = self.value(lag(element_at(tail, -1)).over(window), first)
        carry_in = self.step(lag(f"{self.name}_share").over(window), first_row_value)
        resume_seed = [col(f"head.{self.name}")[0]] if resumed else []
        # A value that depends on the previous row is first defined on the second row of the series.
        # Using it to seed the first row makes the recurrence return that same value on the second row.
        second_row_value = self.value(
            first, coalesce(get(head, 1), lead(first).over(window))
        )
        decay = F.pow(1 - 1 / self.period, lag("size").over(window))
        return {
            f"{self.name}_keep": coalesce(decay, lit(0.0)),
            self.name: coalesce(
                carry_in, *resume_seed, first_row_value, second_row_value
            ),
        }

    def smoothed(self, elements: Column) -> Column:
        """Return the EMA over `elements`, which start at a block's first row. Column `name` holds the EMA at that row."""
        return ewma(map_with_previous(elements, self.value), self.name, 1 / self.period)
