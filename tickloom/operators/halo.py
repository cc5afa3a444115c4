"""Ordered row-level calculations on series of any length, without processing a whole symbol in one task.

Each block of a series is packed into a sorted array. The blocks' boundary rows form a summary (the *outline*) a few
hundred times smaller than the data, and only this summary is sorted per symbol. It provides each block with

* its *halo*: the rows immediately before and after it, which may span several blocks,
* its offset in the series, and
* the exact value of each exponential moving average (EMA) at its first row.

Blocks can then be processed independently, with lag and lead implemented as array slices.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    dense_rank,
    flatten,
    lag,
    lead,
    least,
    lit,
    sequence,
)

from tickloom.functions.arrays import head_padded, tail_padded, nulls
from tickloom.operators.averages import ExponentialAverage
from tickloom.operators.blocks import BLOCK_KEYS, pack_blocks, repartition_by_day
from tickloom.operators.recurrences import solve_linear_recurrence
from tickloom.schemas import STRING, schema

ROWS_PER_BATCH = 8_192

# A column name and a row offset: positive for a lead, negative for a lag.
ColumnOffset = tuple[str, int]


@dataclass(frozen=True)
class HaloBlocks:
    """A series stored as one row per block, with one array per column.

    Each array holds `before` halo elements, the block's own `size` elements and `after` halo
    elements; the halo is null-padded beyond the ends of the series. The `position` array holds
    each row's zero-based index within its series.
    """

    frame: DataFrame
    before: int
    after: int

    def with_arrays(self, **arrays: Column) -> Self:
        """Add array columns aligned with the existing ones."""
        return replace(self, frame=self.frame.withColumns(arrays))

    def where(self, condition: Column) -> Self:
        """Filter blocks. Their halos and EMAs still reflect the unfiltered series."""
        return replace(self, frame=self.frame.where(condition))

    def for_writing(self, source_df: DataFrame, block_ms: int) -> Self:
        """Repartition the blocks of `source_df` so each task can sort and write its unpacked rows, however wide they are."""
        return replace(self, frame=repartition_by_day(self.frame, source_df, block_ms))

    def rows(self, *columns: str, **shifted: ColumnOffset) -> DataFrame:
        """Explode to one row per element, with `symbol`, `columns` and each shifted `name=(column, offset)`."""
        projections = self._within_halo({name: (name, 0) for name in columns} | shifted)
        slices = ", ".join(
            f"slice(`{column}`, {self.before + 1 + offset}, size)"
            for column, offset in projections.values()
        )
        return self.frame.selectExpr(
            "symbol", f"inline(arrays_zip({slices})) AS ({', '.join(projections)})"
        )

    def wide_rows(
        self, projections: Mapping[str, ColumnOffset], required: Sequence[str]
    ) -> DataFrame:
        """Like `rows`, but optimized for dozens of shifted columns. Drops rows with a null in any `required` column.

        Spark boxes each value when it zips arrays. Copying whole columns in Arrow is several times faster.
        """
        self._within_halo(projections)
        before = self.before
        halo_size = self.before + self.after
        element_types = {
            column: self.frame.schema[column].dataType.elementType
            for column, _ in projections.values()
        }

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                flattened = {
                    column: batch[column].flatten() for column in element_types
                }
                not_null = {
                    column: values.is_valid().to_numpy(False)
                    for column, values in flattened.items()
                }
                all_block_ids = np.repeat(
                    np.arange(len(batch)), batch["size"].to_numpy()
                )
                all_indices = (
                    np.arange(len(all_block_ids)) + all_block_ids * halo_size + before
                )
                for start in range(0, len(all_indices), ROWS_PER_BATCH):
                    block_ids, indices = (
                        all_block_ids[start : start + ROWS_PER_BATCH],
                        all_indices[start : start + ROWS_PER_BATCH],
                    )
                    is_complete = np.ones(len(indices), bool)
                    for column, offset in map(projections.get, required):
                        is_complete &= not_null[column][indices + offset]
                    indices = indices[is_complete]
                    projected = {
                        name: flattened[column].take(indices + offset)
                        for name, (column, offset) in projections.items()
                    }
                    yield pa.record_batch(
                        {
                            "symbol": batch["symbol"].take(block_ids[is_complete]),
                            **projected,
                        }
                    )

        output_schema = schema(
            symbol=STRING,
            **{
                name: element_types[column] for name, (column, _) in projections.items()
            },
        )
        return self.frame.select("symbol", "size", *element_types).mapInArrow(
            unpack_batches, output_schema
        )

    def _within_halo(
        self, projections: Mapping[str, ColumnOffset]
    ) -> Mapping[str, ColumnOffset]:
        if any(
            not -self.before <= offset <= self.after
            for _, offset in projections.values()
        ):
            raise ValueError(f"shifts must lie between {-self.before} and {self.after}")
        return projections


def with_halo(
    df: DataFrame,
    columns: Sequence[str],
    before: int = 0,
    after: int = 0,
    averages: Sequence[ExponentialAverage] = (),
    era: Column | None = None,
) -> HaloBlocks:
    """Pack `df` by symbol and `block`, and extend each block with halo rows from its neighbours.

    The first of `columns` is the sort key and uniquely identifies a symbol's rows. `era` is a sequential period
    number, such as a month index; a new series starts wherever a symbol skips a period. Each of `averages` adds
    an array that is populated from the block's first non-halo row onwards.
    """
    packed = pack_blocks(df, columns)
    # An EMA needs one row from the previous block, and two rows to seed a series.
    outline = _outline(packed, max(before, 1), max(after, 2), averages, era)
    rows_with_halo = concat(
        tail_padded("history", before), "rows", head_padded("future", after)
    )
    # The outline grows with the data, so use a sort-merge join: unlike hash and broadcast joins, it can spill to disk.
    extended = packed.join(outline.hint("merge"), BLOCK_KEYS).withColumn(
        "rows", rows_with_halo
    )

    start, size = col("start"), col("size")
    arrays = {name: col(f"rows.{name}") for name in columns}
    arrays["position"] = sequence(start - before, start + size + (after - 1))
    for average in averages:
        ema_input = F.slice(f"rows.{average.column}", before + 1, size + after)
        arrays[average.name] = concat(nulls(before), average.smoothed(ema_input))
    blocks = extended.select(
        *BLOCK_KEYS, "size", *[array.alias(name) for name, array in arrays.items()]
    )
    return HaloBlocks(blocks, before, after)


def _outline(
    packed: DataFrame,
    before: int,
    after: int,
    averages: Sequence[ExponentialAverage],
    era: Column | None,
) -> DataFrame:
    """Compute each block's `size`, `start` offset, halo rows (`history` and `future`) and initial EMA values."""
    size = F.size("rows")
    boundaries = packed.select(
        *BLOCK_KEYS,
        size.alias("size"),
        F.slice("rows", 1, after).alias("head"),
        F.slice("rows", -least(size, lit(before)), before).alias("tail"),
        *[average.own_share() for average in averages],
    ).repartition("symbol")

    series_window = Window.partitionBy("symbol")
    if era is not None:
        # Gaps and islands: `era` minus its dense rank is constant across consecutive periods.
        boundaries = boundaries.withColumn(
            "series", era - dense_rank().over(series_window.orderBy(era))
        )
        series_window = Window.partitionBy("symbol", "series")
    ordered_window = series_window.orderBy("block")
    stop = F.sum("size").over(ordered_window.rowsBetween(Window.unboundedPreceding, 0))
    window_columns = {
        "start": stop - col("size"),
        "stop": stop,
        "history": lag("tail").over(ordered_window),
        "future": lead("head").over(ordered_window),
    }
    packed_columns = packed.schema["rows"].dataType.elementType.names
    for average in averages:
        window_columns |= average.entry_step(
            ordered_window, resumed=average.name in packed_columns
        )

    # Range frames over row offsets cover exactly as many blocks as the halo needs.
    frames = {
        "history": series_window.orderBy("start").rangeBetween(1 - before, 0),
        "future": series_window.orderBy("stop").rangeBetween(0, after - 1),
    }
    halos = {
        name: flatten(collect_list(name).over(frame)) for name, frame in frames.items()
    }
    outline = (
        boundaries.withColumns(window_columns).withColumns(halos).drop("head", "tail")
    )
    if not averages:
        return outline
    return solve_linear_recurrence(
        outline.sortWithinPartitions(*BLOCK_KEYS),
        [average.name for average in averages],
    )
