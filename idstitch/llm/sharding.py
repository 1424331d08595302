"""Deal rows into shards that all have the mixture of the whole table.

Proportional stratified interleaving: the rows of each source are put into a
seeded random order; a row's fractional rank is its place in that order, plus
a seeded offset of the source between 0 and 1, divided by the source's size.
Without the offset, all sources of one row would meet in the middle. Sorted by fractional rank, every stretch of the
table holds each source in its overall share, so equal cuts give shards of one
mixture whose row counts differ by at most one.

Ranks come from counts, not from a window over a whole source: rows fall into
small cells by their random number, a cell's first rank is the number of rows
in the cells before it, and only the order inside a cell is sorted. A source
with a third of all rows is spread over a third of the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idstitch.llm.common import written

#: Rows that a cell holds on average.
CELL_ROWS = 2_000


def _rank(df: DataFrame, place: str, within: list[str], cells: int, ties: list[str], out: str) -> DataFrame:
    """Add ``out``: the 0-based rank by ``place`` (0 <= place < 1), separately for each ``within``."""
    df = df.withColumn("_cell", F.floor(F.col(place) * cells))
    keys = [*within, "_cell"]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # Cells are summed in two steps, so that no task needs all of them.
    sizes = sizes.withColumn("_block", F.floor(F.col("_cell") / 1000))
    blocks = sizes.groupBy(*within, "_block").agg(F.sum("_n").alias("_n"))
    before_block = Window.partitionBy(*within).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *within, "_block", F.coalesce(F.sum("_n").over(before_block), F.lit(0)).alias("_before_block")
    )
    before = Window.partitionBy(*within, "_block").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(blocks, [*within, "_block"]).select(
        *keys, (F.col("_before_block") + F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_start")
    )
    inside = Window.partitionBy(*keys).orderBy(place, *ties)
    return (
        df.withColumn("_place_in_cell", F.row_number().over(inside) - 1)
        .join(starts, keys)
        .withColumn(out, F.col("_start") + F.col("_place_in_cell"))
        .drop("_cell", "_start", "_place_in_cell")
    )


def interleave_shards(
    df: DataFrame, source: str | Column, *, shards: int = 16, seed: int = 42
) -> DataFrame:
    """Return the rows of ``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in it).

    Every row gets a place, repeated rows and rows with NULLs too; a NULL
    source is a source of its own. Shards differ by one row at most, and a
    table with fewer rows than shards leaves some shards empty. The same
    files, read in the same way, and the same ``seed`` give the same shards.
    All columns of ``df`` are kept; own columns named ``shard`` or ``slot``
    are replaced. Select only the columns you need: they move with the rows.
    """
    strata = F.col(source) if isinstance(source, str) else source
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    packed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row") if kept else F.struct(F.lit(1)).alias("_row"),
        # NULL becomes a key of its own, which joins can match.
        F.to_json(F.struct(strata.alias("s"))).alias("_source"),
        F.rand(seed).alias("_random"),
        F.monotonically_increasing_id().alias("_id"),
    )
    rows = written(packed, "shards")  # freezes the random numbers and ids
    per_source = rows.groupBy("_source").agg(F.count(F.lit(1)).alias("_size"))
    total = rows.count()
    cells = max(1, total // CELL_ROWS)
    ranked = _rank(rows, "_random", ["_source"], cells, ["_id"], "_rank").join(per_source, "_source")
    offset = (F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 30)) + 0.5) / (1 << 30)
    ranked = ranked.withColumn("_fraction", (F.col("_rank") + offset) / F.col("_size"))
    placed = _rank(ranked.withColumn("_all", F.lit(0)), "_fraction", ["_all"], cells, ["_source", "_id"], "_position")
    # Shard s holds the positions from ceil(s * total / shards) on.
    position = F.col("_position")
    shard = F.expr(f"(_position * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(_shard * {max(total, 1)}L + {shards - 1}L) div {shards}L")
    return placed.withColumn("_shard", shard).select(
        *[F.col(f"_row.`{c}`").alias(c) for c in kept],
        F.col("_shard").cast("int").alias("shard"),
        (position - first).cast("long").alias("slot"),
    )
