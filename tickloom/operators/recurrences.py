"""Linear recurrences and trailing means, which Spark SQL cannot compute in linear time.

Both run on Arrow batches and are vectorised across many arrays. A batch can hold millions of elements and
the arithmetic needs about a dozen copies of them, so batches are processed in slices to limit memory use.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tickloom.functions import ColumnOrName
from tickloom.schemas import DOUBLE_ARRAY

ELEMENTS_PER_SLICE = 1 << 16


def linear_scan(decay: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Solve y[i] = decay[i] * y[i - 1] + inputs[i] by recursive doubling. A `decay` of 0 resets the recurrence."""
    decay, result = decay.copy(), inputs.copy()
    stride = 1
    while (has_carry := decay[stride:] > 0).any():
        result[stride:] += decay[stride:] * np.where(has_carry, result[:-stride], 0.0)
        decay[stride:] *= decay[:-stride]
        stride *= 2
    return result


def _flatten(arrays: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened elements with nulls replaced by 0, their null mask, and the zero-based array offsets."""
    elements = arrays.flatten()
    offsets = arrays.offsets.to_numpy()
    return (
        elements.fill_null(0.0).to_numpy(),
        elements.is_null().to_numpy(False),
        offsets - offsets[0],
    )


def apply_in_slices(
    func: Callable[..., pa.Array], arrays: pa.ListArray, *extra_columns: pa.Array
) -> pa.Array:
    """Apply `func` to row slices of `arrays` and `extra_columns`, about `ELEMENTS_PER_SLICE` elements at a time."""
    slice_ids = arrays.offsets.to_numpy()[:-1] // ELEMENTS_PER_SLICE
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(arrays)]
    results = [
        func(*(column[start:stop] for column in (arrays, *extra_columns)))
        for start, stop in pairwise(boundaries)
    ]
    return pa.concat_arrays(results)


def ewma(values: ColumnOrName, initial_value: ColumnOrName, alpha: float) -> Column:
    """Compute the EWMA y = (1 - alpha) * y + alpha * x over a non-empty array, with y[0] = `initial_value`."""

    def ewma_slice(arrays: pa.Array, initial_values: pa.Array) -> pa.Array:
        elements, _, offsets = _flatten(arrays)
        decay = np.full(len(elements), 1 - alpha)
        inputs = alpha * elements
        decay[offsets[:-1]] = 0.0
        inputs[offsets[:-1]] = initial_values.fill_null(0.0).to_numpy()
        null_mask = np.repeat(
            initial_values.is_null().to_numpy(False), np.diff(offsets)
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(linear_scan(decay, inputs), mask=null_mask)
        )

    @arrow_udf(DOUBLE_ARRAY)
    def ewma_udf(arrays: pa.Array, initial_values: pa.Array) -> pa.Array:
        return apply_in_slices(ewma_slice, arrays, initial_values)

    return ewma_udf(values, initial_value)


def trailing_mean_square(values: ColumnOrName, window: int) -> Column:
    """Compute the rolling mean square over `window` array elements; null if the window is incomplete or has a null.

    Each window is summed independently, so an infinite or very large value only affects windows that contain it.
    """

    def mean_square_slice(arrays: pa.Array) -> pa.Array:
        elements, null_mask, offsets = _flatten(arrays)
        index = np.arange(len(elements))
        array_start = np.repeat(offsets[:-1], np.diff(offsets))
        valid_run_start = np.maximum.accumulate(
            np.where(null_mask, index + 1, array_start)
        )
        means = (
            np.convolve(elements * elements, np.ones(window))[: len(elements)] / window
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(means, mask=index - valid_run_start < window - 1)
        )

    @arrow_udf(DOUBLE_ARRAY)
    def mean_square_udf(arrays: pa.Array) -> pa.Array:
        return apply_in_slices(mean_square_slice, arrays)

    return mean_square_udf(values)


def solve_linear_recurrence(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column NAME in `columns` with y[i] = NAME_keep[i] * y[i - 1] + NAME[i], in partition order.

    Rows are streamed in batches, so memory use does not grow with partition size.
    """

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_values = dict.fromkeys(columns, 0.0)
        for batch in batches:
            for name in columns:
                decay = batch[f"{name}_keep"].to_numpy()
                inputs = batch[name].fill_null(0.0).to_numpy()
                solution = linear_scan(
                    np.r_[0.0, decay], np.r_[last_values[name], inputs]
                )
                last_values[name] = solution[-1]
                column = pa.array(
                    solution[1:], mask=batch[name].is_null().to_numpy(False)
                )
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, column
                )
            yield batch

    return df.mapInArrow(solve_partition, df.schema)
