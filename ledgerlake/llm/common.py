"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.workspace import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows that a Python worker gets at once; texts are long, and memory is short.
TEXTS_AT_ONCE = 1000
#: Folders that ``stored`` has made inside the innermost ``working_tables``.
_WORKING: ContextVar[list[str] | None] = ContextVar("working_tables", default=None)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes, at the end, the tables that ``stored`` has written inside.

    For work whose result has been stored again outside, so that nothing reads them.
    """
    made: list[str] = []
    outer = _WORKING.set(made)
    try:
        yield
    finally:
        _WORKING.reset(outer)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str, lasting: bool = False, at_once: int = TEXTS_AT_ONCE) -> DataFrame:
    """``df`` written once to the shared work area and read back.

    Cuts the lineage, so that a lost executor costs a file read rather than the
    whole computation, and gives the planner the true size of the table. A
    ``lasting`` table outlives ``working_tables``. Python workers get at most ``at_once``
    rows at a time.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, label)
    if not lasting and _WORKING.get() is not None:
        _WORKING.get().append(folder)
    path = f"{folder}/table"
    rows = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, str(min(int(rows), at_once)))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(ARROW_ROWS, rows)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """A name for a column of our own that no column of ``df`` has, in either case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where lambdas use it."""
    return F.transform(F.array(value), body)[0]


def release_memory() -> None:
    """Gives freed memory back to the system, which a Python worker keeps while it is idle."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_key(text: Column) -> Column:
    """128-bit digest that stands for a text in joins and groupings (NULL: as empty)."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def number_rows(df: DataFrame, group: str, keys: list[str], name: str,
                cells: int = 4096) -> DataFrame:
    """Adds ``name``: the row's number within its ``group``, gapless from 0.

    Rows are numbered inside ``cells`` hash cells per group and shifted by the
    size of the cells before, so no task needs a whole group. The table of cell
    sizes has at most (number of groups) x ``cells`` rows; it is broadcast, so
    ``cells`` has to be small where groups are many. ``df`` is read twice and
    must give the same rows both times.
    """
    in_cell = df.withColumn("_cell", F.pmod(F.xxhash64(*keys), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (in_cell.groupBy(group, "_cell").agg(F.count("*").alias("_n"))
              .select(F.col(group).alias("_group"), F.col("_cell").alias("_at"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_cell").orderBy(*keys)
    return (in_cell.withColumn("_rank", F.row_number().over(within) - 1)
            .join(F.broadcast(starts),
                  F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_at")))
            .withColumn(name, (F.col("_start") + F.col("_rank")).cast("long"))
            .drop("_cell", "_rank", "_group", "_at", "_start"))
