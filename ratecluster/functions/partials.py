"""Numbers added up over all rows of a table, task by task.

For statistics with as many numbers as there are clusters and coordinates, whatever
the number of rows. Every task sends its arrays once, and Spark combines them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Shape = tuple[int, ...]


def combined(rows: DataFrame, function: Callable[[pa.RecordBatch], Sequence[np.ndarray]], sums: Sequence[Shape],
             least: Sequence[Shape] = ()) -> list[np.ndarray]:
    """``function`` gives arrays for a batch of rows: first those of the shapes ``sums``,
    which are added up, then those of the shapes ``least``, of which the smallest
    values count. Without rows they hold 0 and infinity. NaN is not allowed in ``least``."""
    shapes, n_sums = [*sums, *least], len(sums)

    def start() -> list[np.ndarray]:
        return [np.full(shape, 0.0 if number < n_sums else np.inf) for number, shape in enumerate(shapes)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = start()
        for batch in batches:
            for number, values in enumerate(function(batch)):
                (np.add if number < n_sums else np.minimum)(total[number], values, out=total[number])
        for number, values in enumerate(total):
            value = values.ravel()
            place = np.flatnonzero(value != (0 if number < n_sums else np.inf))
            columns = np.full(len(place), number, np.int32), place, value[place]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["number", "place", "value"])

    parts = rows.mapInArrow(run, "number int, place long, value double").groupBy("number", "place")
    value = F.when(F.col("number") < n_sums, F.sum("value")).otherwise(F.min("value")).alias("value")
    found = start()
    for row in parts.agg(value).collect():
        found[row["number"]].ravel()[row["place"]] = row["value"]
    return found
