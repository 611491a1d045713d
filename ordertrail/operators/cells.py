"""The wide-column table as a long-form cell DataFrame.

A cell is ``row_key, family, qualifier, value`` with a write time ``ts``;
several versions of a cell may exist and the newest wins.  Tables are
written as Parquet files sorted by key whose key ranges do not overlap, the
layout a bulk loader expects, and are always written to a new location.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.export import EXPORT_ORDER, FAMILY, JOINED_COLUMNS, QUALIFIERS, to_cells

CELL_KEY = ["row_key", "family", "qualifier"]


def latest_versions(cells: DataFrame) -> DataFrame:
    """Newest version of every cell: ``row_key, family, qualifier, value, ts``."""
    newest = F.max(F.struct("ts", "value")).alias("_v")
    return cells.groupBy(*CELL_KEY).agg(newest).select(*CELL_KEY, "_v.value", "_v.ts")


def pivot_rows(cells: DataFrame, columns: Sequence[str] = JOINED_COLUMNS,
               family: str = FAMILY) -> DataFrame:
    """One row per row key with a column per qualifier (newest version, NULL if absent).

    A single aggregation: each output column is the value of its qualifier
    with the greatest ``ts``.
    """
    fam = cells.where(F.col("family") == family)
    aggs = []
    for q in columns:
        hit = F.col("qualifier") == q
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("ts"))).alias(q))
    return fam.groupBy("row_key").agg(*aggs)


def incomplete_rows(cells: DataFrame, qualifiers: Sequence[str] = QUALIFIERS,
                    family: str = FAMILY) -> DataFrame:
    """Row keys missing any expected qualifier: ``row_key, present, missing`` (sorted)."""
    wanted = (F.col("family") == family) & F.col("qualifier").isin(list(qualifiers))
    present = cells.groupBy("row_key").agg(
        F.collect_set(F.when(wanted, F.col("qualifier"))).alias("_have"))
    expected = F.array(*[F.lit(q) for q in sorted(qualifiers)])
    return present.select(
        "row_key",
        F.size("_have").cast("int").alias("present"),
        F.array_sort(F.array_except(expected, F.col("_have"))).alias("missing"),
    ).where(F.col("present") < len(qualifiers))


def load_cells(existing: DataFrame, rows: DataFrame, partitions: int, family: str = FAMILY,
               columns: Sequence[str] = QUALIFIERS) -> DataFrame:
    """Merge rows into a table of cells: ``row_key, family, qualifier, value``.

    ``rows`` have a ``row_key`` and become one cell for each of ``columns``.
    These are written after every existing cell, so they win; other keys keep
    their newest version.  Rows and existing cells are placed by ranges of
    their row key while a row is still one row.  All later steps keep that
    layout, so the result can be written as key-sorted files.
    """
    cell = "array<struct<family: string, qualifier: string, value: string, batch: int, ts: timestamp>>"
    as_cell = lambda family, qualifier, value, batch, ts: F.struct(
        family.alias("family"), qualifier.alias("qualifier"), value.alias("value"), F.lit(batch).alias("batch"), ts.alias("ts"))
    never = F.lit(None).cast("timestamp")
    old = existing.select("row_key", F.array(as_cell(*[F.col(c) for c in CELL_KEY[1:]], F.col("value"), 0, F.col("ts"))).cast(cell).alias("cells"))
    new = rows.select("row_key", F.array(*[as_cell(F.lit(family), F.lit(c), F.col(c), 1, never) for c in columns]).cast(cell).alias("cells"))
    placed = old.unionByName(new).repartitionByRange(partitions, "row_key")
    return placed.select("row_key", F.inline("cells")).groupBy(*CELL_KEY).agg(
        F.max_by("value", F.struct("batch", "ts")).alias("value"))


def put_rows(rows: DataFrame, key_columns: Sequence[str] = ("uid", "buy_time"),
             order_by: Sequence[str] = EXPORT_ORDER, family: str = FAMILY) -> DataFrame:
    """Upsert whole rows under ``key_columns`` joined by ``-``; the last put in ``order_by`` wins.

    Returns the resulting cells.  The last put is the greatest row in
    ``order_by`` order, taken with a combinable ``max`` so a hot key is
    reduced before the shuffle.
    """
    key = F.concat_ws("-", *[F.col(c) for c in key_columns]).alias("row_key")
    last = rows.groupBy(key).agg(F.max(F.struct(*order_by)).alias("_r"))
    flat = last.select("row_key", *[F.col("_r")[c].alias(c) for c in order_by])
    return to_cells(flat, family=family)


def key_range_region(splits: Sequence[str]):
    """Column expression: the number of boundaries byte-wise <= ``row_key``."""
    region = F.lit(0)
    for b in sorted(splits):
        region = region + F.when(F.col("row_key") >= F.lit(b), 1).otherwise(0)
    return region.cast("int")


def assign_regions(cells: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Add ``region``: which of the target table's key ranges each cell belongs to."""
    return cells.withColumn("region", key_range_region(splits))


def write_sorted_cells(cells: DataFrame, path: str, splits: Sequence[str] | None = None,
                       partitions: int | None = None, partitioned: bool = False,
                       presorted: bool = False) -> None:
    """Write cells as files sorted by key, with non-overlapping key ranges.

    Cells are range partitioned on ``row_key`` (all cells of a row stay
    together; ``partitioned`` says the input already is) and sorted within
    each partition (``presorted`` says the partitions already are sorted).  With ``splits`` the files
    go to one folder per key range (``region=<n>``); sorted cells are written there as they come, with
    a file open for each range.  The write fails if ``path`` exists, so a table is never overwritten
    in place.
    """
    if partitioned:
        ranged = cells
    else:
        n = partitions or cells.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ranged = cells.repartitionByRange(int(n), "row_key")
    if splits:
        ranged = assign_regions(ranged, splits)
        ordered = ranged if presorted else ranged.sortWithinPartitions("region", *CELL_KEY)
        with _open_files(cells.sparkSession, len(splits) + 1 if presorted else 0):
            ordered.write.mode("errorifexists").partitionBy("region").parquet(path)
    else:
        ordered = ranged if presorted else ranged.sortWithinPartitions(*CELL_KEY)
        ordered.write.mode("errorifexists").parquet(path)


@contextmanager
def _open_files(spark: SparkSession, files: int) -> Iterator[None]:
    """Let a task write to ``files`` folders at once; with 0, Spark sorts its rows by folder first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class CellTable:
    """A wide-column table kept as complete, key-sorted versions below ``path``.

    ``replace`` writes a new version to a folder of its own and then makes it
    current, so an export or a bulk load replaces the table's contents while
    earlier versions stay readable and nothing is overwritten.
    """

    def __init__(self, spark, path: str):
        from ordertrail.sources.versions import VersionLog

        self.spark = spark
        self.log = VersionLog(spark, path)

    def current(self) -> DataFrame:
        """The current version's cells."""
        return self.spark.read.parquet(self.log.location())

    def location(self) -> str:
        """Folder of the current version."""
        return self.log.location()

    def replace(self, cells: DataFrame, partitioned: bool = False, presorted: bool = False,
                unusable: DataFrame | None = None) -> DataFrame:
        """Write ``cells`` as the table's next version and return it.

        ``unusable`` input of this version is kept in a folder of its own,
        which counts only once the version does.
        """
        latest = self.log.latest()
        version = 0 if latest is None else latest[0] + 1
        folder = self.log.new_folder(version)
        if unusable is not None:
            unusable.write.mode("errorifexists").parquet(f"{self.log.path}/_quarantine/{folder}")
        write_sorted_cells(cells, f"{self.log.path}/{folder}", partitioned=partitioned, presorted=presorted)
        self.log.commit(version, folder)
        return self.current()

    def quarantined(self) -> DataFrame:
        """The unusable input of the current version."""
        return self.spark.read.parquet(f"{self.log.path}/_quarantine/{self.log.latest()[1]}")
