"""Shards cut from a Hilbert curve through several metadata dimensions.

Every dimension is quantised to ``2**bits`` cells of about equal population.
A Hilbert curve visits all cells so that neighbours on the curve are
neighbours in every dimension; rows sorted by their place on the curve and
cut into runs give files that each cover a small box of the metadata space,
which readers can skip by any of the dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.shared import written
from ordertrail.operators.export import global_index


def curve_table(dims: int) -> list[int]:
    """Transitions of the curve: ``[state * 2**dims + corner] -> next state * 2**dims + digit``.

    A state is the corner where the curve enters a cell and the axis it leaves
    along.  ``corner`` has one bit a dimension; ``digit`` is that corner's turn.
    """
    size, mask = 1 << dims, (1 << dims) - 1
    left = lambda x, k: ((x << k % dims) | (x >> (dims - k % dims))) & mask
    trailing = lambda x: (~x & (x + 1)).bit_length() - 1
    gray = lambda x: x ^ (x >> 1)
    turn = {gray(w): w for w in range(size)}
    table = []
    for entry in range(size):
        for axis in range(dims):
            for corner in range(size):
                w = turn[left(corner ^ entry, dims - (axis + 1) % dims)]
                into = 0 if w == 0 else gray(2 * ((w - 1) // 2))
                along = 0 if w == 0 else trailing(w if w % 2 else w - 1) % dims
                state = (entry ^ left(into, axis + 1)) * dims + (axis + along + 1) % dims
                table.append(state * size + w)
    return table


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell given by one integer below ``2**bits`` a dimension."""
    dims = len(cells)
    table = F.lit(curve_table(dims))
    corner = lambda level: sum((F.shiftright(c, bits - 1 - level).bitwiseAND(1) * (1 << d) for d, c in enumerate(cells)),
                               F.lit(0)).cast("int")
    corners = F.array(*[corner(level) for level in range(bits)])
    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("at"))

    def step(now: Column, corner: Column) -> Column:
        found = F.get(table, now["state"] * (1 << dims) + corner)
        return F.struct(F.shiftright(found, dims).alias("state"),
                        (now["at"] * (1 << dims) + found.bitwiseAND((1 << dims) - 1)).alias("at"))

    return F.aggregate(corners, start, step)["at"]


def text_rank(value: Column) -> Column:
    """A number that sorts like the first six bytes of a text: enough for short codes."""
    head = F.rpad(F.substring(F.hex(F.encode(value, "UTF-8")), 1, 12), 12, "0")
    return F.conv(head, 16, 10).cast("double")


def with_name_rank(rows: DataFrame, column: str, rank: str) -> DataFrame:
    """Add ``rank``, the place of ``column`` among its distinct values in byte order; NULL stays NULL.

    The values are sorted by range, whatever their number, and stand in a
    table of their own, which Spark sends to all tasks if it is small.
    """
    values = rows.select(F.col(column).alias("_name")).where("_name is not null").distinct()
    ranks = written(global_index(values, ["_name"], "_rank").select("_name", F.col("_rank").alias(rank)), "name-ranks")
    return rows.drop(rank).join(ranks, F.col(column) == F.col("_name"), "left").drop("_name")


def shard_by_curve(rows: DataFrame, dimensions: Mapping[str, Column], shards: int, bits: int = 6,
                   tie_break: Sequence[str] = ()) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0, without gaps) to every row.

    ``dimensions`` are numeric expressions; NULLs go to their own, first cell.
    Rows are put in curve order, ties in the order of ``tie_break``, and cut
    into runs whose lengths differ by one at most.  Fewer rows than shards
    leave the last shards empty.  Added columns replace those of the same name.

    Cell limits are approximate quantiles, gathered as ``2**bits`` numbers a
    dimension whatever the input; the order comes from one range-partitioned
    sort, in which no task needs more than its own range.
    """
    levels = 1 << bits
    names = [f"_dim{i}" for i in range(len(dimensions))]
    sized = rows.select(*[c for c in rows.columns if c not in ("shard", "slot")],
                        *[d.cast("double").alias(n) for n, d in zip(names, dimensions.values(), strict=True)])
    points = [i / (levels - 1) for i in range(1, levels - 1)]
    limits = sized.agg(*[F.percentile_approx(n, points, 2000).alias(n) for n in names], F.count(F.lit(1)).alias("n")).first()
    cell = lambda n: F.when(F.col(n).isNull(), 0).otherwise(
        1 + F.size(F.filter(F.lit(sorted(set(limits[n] or [0.0]))), lambda x: x < F.col(n)))).cast("int")
    total = limits["n"]
    cells = sized.withColumns({n: cell(n) for n in names})
    placed = cells.withColumn("_curve", hilbert_index([F.col(n) for n in names], bits)).drop(*names)
    return (global_index(placed, ["_curve", *tie_break], "_at")
            .withColumn("shard", F.expr(f"cast(_at * {shards} div {max(total, 1)} as int)"))
            .withColumn("slot", F.expr(f"_at - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop("_curve", "_part", "_at"))
