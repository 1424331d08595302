"""Dense, ordered row numbers without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Instead the rows are range-partitioned on the sort keys (boundaries are
sampled once), sorted inside each partition and written with their place in it,
which freezes both. A tiny job then counts rows per partition;
only those counts (one number per partition) reach the driver, and each row's
number is its partition's running offset plus its position inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idstitch.sources import store

_POSITION_BITS = 33  # monotonically_increasing_id = partition << 33 | position


def dense_number(
    df: DataFrame,
    order_by: list[Column],
    out_col: str,
    *,
    offset: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = offset + 1, 2, ... n in the order of ``order_by``.

    The result is read from files (lineage cut), so later stages reuse it
    without re-sampling the range boundaries.
    """
    ranges = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(*order_by)
    placed = ranges.sortWithinPartitions(*order_by).withColumn("_place", F.monotonically_increasing_id())
    frozen = placed.transform(store.as_files)
    part = F.shiftright("_place", _POSITION_BITS)
    sizes = {r["p"]: r["count"] for r in frozen.groupBy(part.alias("p")).count().collect()}
    starts, running = [], 0
    for p in range(max(sizes, default=0) + 1):
        starts.append(running)
        running += sizes.get(p, 0)
    position = F.col("_place") - F.shiftleft(part, _POSITION_BITS)
    start = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), part.cast("int") + 1)
    base = offset if isinstance(offset, Column) else F.lit(int(offset))
    return frozen.withColumn(out_col, (base.cast("long") + start + position + 1).cast("long")).drop("_place")
