"""Rank assignment for runs of equal values in a sorted partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's `name` (its position when sorted by `route` and `value`) with its run's start position.

    `value` is set to null except on the first row of runs that may cross a partition boundary, meaning those with
    the batch's first or last route.
    """
    last_value, last_rank = None, -1
    for batch in filter(len, batches):
        values = batch["value"]
        routes = batch["route"].to_numpy()
        is_run_start = np.r_[
            values[0].as_py() != last_value,
            np.asarray(pc.not_equal(values[1:], values[:-1])),
        ]
        ranks = np.maximum.accumulate(
            np.where(is_run_start, batch["name"].to_numpy(), last_rank)
        )
        is_boundary = is_run_start & ((routes == routes[0]) | (routes == routes[-1]))
        last_value = values[-1].as_py()
        last_rank = ranks[-1]
        ranked = batch.drop_columns(["route", "name", "value"]).append_column(
            "name", pa.array(ranks)
        )
        yield ranked.append_column(
            "value", values.take(pa.array(np.arange(len(batch)), mask=~is_boundary))
        )
