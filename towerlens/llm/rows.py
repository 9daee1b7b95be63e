"""Row functions over the partitions of a DataFrame, moved in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_rows(
    df: DataFrame, compute: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, rows_per_batch: int = 1000
) -> DataFrame:
    """Apply ``compute`` to the rows of each partition, as one stream of tuples in and out.

    Memory holds one input batch and ``rows_per_batch`` output rows at a time.
    """
    out_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = compute(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        while rows := list(islice(out, rows_per_batch)):
            columns = [pa.array(values, type=field.type) for values, field in zip(zip(*rows), out_schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=out_schema)

    return df.mapInArrow(run, schema)


def whole_texts(docs: DataFrame, column: str = "text") -> DataFrame:
    """``doc_id`` as a long and the text, where a null text counts as empty; other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(column, F.lit("")).alias("text"))
