"""Running a per-batch Python function over selected columns as Arrow batches.

Texts travel as UTF-8 bytes.  ``bytes.split()`` separates words at exactly the
six ASCII white-space characters and ``bytes.lower()`` lowers A-Z alone, which
is how this package defines words; other white space is part of a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8(name: str) -> Column:
    """A text column as bytes, null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary").alias(name)


def parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in parts of few rows, so that only few of its texts are Python objects at a time."""
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def map_batches(df: DataFrame, function: Callable[..., Iterator[dict] | dict], schema: str) -> DataFrame:
    """Apply ``function(**columns)`` to the rows of ``df``, some hundred at a time.

    The function gets each column as a list and returns a dict of equally long
    lists or arrays, named as in ``schema``.
    """
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                out = function(**{name: part.column(i).to_pylist() for i, name in enumerate(names)})
                yield pa.RecordBatch.from_pydict(out)

    return df.mapInArrow(run, schema)
