"""Running totals over a whole table in a given order, without one task seeing every row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import checkpointed


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order``.

    Rows are range-sorted over all partitions and totalled within each; then every
    partition gets the sum of those before it (one small row per partition, hence
    the broadcast). Ties in ``order`` fall in an order that the checkpoint fixes.
    """
    part, own = f"{name}__part", f"{name}__own"
    schema = T.StructType(df.schema.fields + [T.StructField(part, T.IntegerType()),
                                              T.StructField(own, T.LongType())])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            sums = np.cumsum(batch.column(value).to_numpy(zero_copy_only=False), dtype=np.int64) + before
            exclusive = np.concatenate(([before], sums[:-1]))[:len(sums)]
            before = int(sums[-1]) if len(sums) else before
            columns = [*batch.columns, pa.array(np.full(len(sums), task, np.int32)), pa.array(exclusive)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    summed = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order)
                          .mapInArrow(totals, schema))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = summed.groupBy(part).agg(F.sum(value).alias("_sum")).select(
        part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    return (summed.join(F.broadcast(starts), part)
            .withColumn(name, F.col(own) + F.col("_start")).drop(part, own, "_start"))
