"""Helpers that the document operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from patentlens.session import ensure_checkpoint_dir

# What `compute` of map_values returns: the index of the input row behind each
# output row (None: one output row per input row), and the output columns.
Result = tuple[list[int] | None, list]

# Rows whose values are held as Python objects at the same time.
ROWS_AT_ONCE = 1_000

# Tables of up to this many rows are small enough to be sent to every executor.
BROADCAST_ROWS = 100_000


def map_values(df: DataFrame, keep: list[str], value: Column, fields: list[T.StructField],
               start: Callable[[], Callable[[list], Result]]) -> DataFrame:
    """Compute new columns from one value of each row, in Arrow batches.

    ``start`` runs once per task and returns the function that turns the
    values of a batch into columns; what it builds or caches lives as long as
    the task.  The columns ``keep`` pass through untouched, so an id keeps
    its type and its nulls.  Columns of ``df`` that are not named play no
    part, whatever they are called.
    """
    schema = T.StructType([df.schema[name] for name in keep] + fields)
    types = [to_arrow_type(field.dataType) for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in (whole.slice(first, ROWS_AT_ONCE) for whole in batches
                      for first in range(0, whole.num_rows, ROWS_AT_ONCE)):
            rows, columns = compute(batch.column(len(keep)).to_pylist())
            kept = batch.select(range(len(keep)))
            if rows is not None:
                kept = kept.take(pa.array(rows, pa.int64()))
            made = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *made], names=schema.names)

    return df.select(*keep, value.alias("value to map")).mapInArrow(run, schema)


def utf8(text: str) -> Column:
    """A text column as UTF-8 bytes; null reads as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and go on from there.

    A lost executor then costs a re-read.  Spark deletes the files once the
    result is no longer referenced if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if a count shows that it is small;
    otherwise Spark joins it by shuffling."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def row_key(*columns: str) -> list[Column]:
    """Two 64-bit hashes that together identify a row by these columns.

    They are never null.  Rows that repeat the columns share a key, and every
    operator gives such rows the same result.
    """
    return [F.xxhash64(F.lit(salt), *columns).alias(name) for salt, name in ((1, "key_a"), (2, "key_b"))]


KEY = ["key_a", "key_b"]
