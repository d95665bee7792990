"""Number the rows of a table in order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import Scratch


def number_rows(df: DataFrame, order: list[str], scratch: Scratch, group: str | None = None) -> DataFrame:
    """Add ``rank``, from 1 in the given order, over all rows or within each value of ``group``.

    ``group`` must then lead ``order``; nulls are a value.  Rows are dealt out
    by range, numbered within each range, and shifted by the sizes of the
    ranges before it, so the largest group may span many tasks.
    """
    own = F.col(group) if group else F.lit(0)
    dealt = df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).withColumn("own", own)
    within = Window.partitionBy("range", "own").orderBy(*order)
    numbered = scratch.table(dealt.withColumn("within", F.row_number().over(within)))
    earlier = Window.partitionBy("its").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = numbered.groupBy(F.col("own").alias("its"), F.col("range").alias("at")).agg(F.count("within").alias("n"))
    before = before.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    joined = numbered.join(before, (F.col("range") == F.col("at")) & F.col("own").eqNullSafe(F.col("its")))
    return joined.select(*df.columns, (F.col("before") + F.col("within")).alias("rank"))
