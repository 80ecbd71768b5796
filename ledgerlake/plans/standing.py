"""Daily refreshes of one standing area that read only drops they have not read before.

The area keeps one Parquet table per entity, partitioned by business date, and a mark of
the last arrival date read from each source. A refresh cleanses the drops behind the
mark and merges them into the table: it looks up the keys that arrived and rewrites the
partitions in which rows change.

A merge is first written aside, then copied over the touched partitions, then marked as
done. After a stop in between, the next refresh copies it again, so no partition is left
half written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from ledgerlake.operators.cleanse import SPECS, cleanse_dated, silver_schema
from ledgerlake.operators.marts import build_marts
from ledgerlake.operators.merge import merge_changes, merged_partitions
from ledgerlake.plans import DEFAULT_AS_OF
from ledgerlake.plans.gold import MARTS, upsert_mart
from ledgerlake.plans.inputs import arrivals
from ledgerlake.plans.sqltext import silver_sql, utc_date_sql
from ledgerlake.sources.raw import ENTITIES
from ledgerlake.workspace import TableStore, by_folder, new_work_dir

MERGED = "entity string, new_raw_rows bigint, inserted bigint, updated bigint, silver_rows bigint"


def stored_schema(entity: str) -> StructType:
    return StructType([*silver_schema(entity).fields]).add("ingest_date", DateType()).add("data_refresh_date", DateType())


class StandingSilver:
    """The silver table of one entity in a standing area."""

    def __init__(self, store: TableStore, entity: str):
        self.store, self.spark, self.spec, self.entity = store, store.spark, SPECS[entity], entity
        self.schema = stored_schema(entity)

    def _marks(self) -> list:
        """For each source, the last arrival date read, and a merge that may not be in the table yet."""
        found = self.store.read("standing", f"{self.entity}_marks")
        return [] if found is None else found.collect()

    def _mark(self, read_to: dict, pending: str | None = None) -> None:
        marks = self.spark.createDataFrame([(source, date, pending) for source, date in read_to.items()],
                                           "source string, read_to date, pending string")
        self.store.write(marks.coalesce(1), "standing", f"{self.entity}_marks")

    def read(self) -> DataFrame:
        """Silver rows with ingest_date and data_refresh_date; none before the first merge."""
        if not self._marks():
            return self.spark.createDataFrame([], self.schema)
        path = self.store.committed_path("standing", self.entity)
        return (self.spark.read.schema(self.schema).parquet(path)
                .filter(F.col(self.spec.key).isNotNull()).select(*self.schema.fieldNames()))

    def _copy_partitions(self, merged: str) -> None:
        """Puts the partitions of a written merge in place of those of the table."""
        spec = self.spec
        (by_folder(self.spark.read.schema(self.schema).parquet(merged), spec.partition_by)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(spec.partition_by)
         .parquet(self.store.committed_path("standing", self.entity)))

    def _finish(self, read_to: dict, merged: str) -> None:
        self._mark(read_to, merged)
        self._copy_partitions(merged)
        self._mark(read_to)

    def merge(self, data_dir: str, as_of: str, arrived_to: str | None = None, csv_root: str | None = None) -> tuple:
        """Merges the drops behind the marks, up to ``arrived_to``, into the table.

        Returns the entity, its new raw rows, inserted and updated keys, and all its rows.
        """
        marks = self._marks()
        read_to = {m.source: m.read_to for m in marks}
        if marks and marks[0].pending:  # an earlier run stopped while it copied partitions
            self._finish(read_to, marks[0].pending)
        fresh, new_rows = None, 0
        for source, (records, rows) in arrivals(self.spark, data_dir, self.entity, read_to, arrived_to, csv_root).items():
            last, n = records.agg(F.max("ingest_date"), F.count("*")).first()
            read_to[source] = last or read_to.get(source)
            fresh, new_rows = rows if fresh is None else fresh.unionByName(rows), new_rows + n
        changed = self._merge_rows(cleanse_dated(fresh, self.spec), as_of, read_to) if new_rows else {}
        return self.entity, new_rows, changed.get("inserted", 0), changed.get("updated", 0), self.read().count()

    def _written(self, rows: DataFrame, step: str) -> DataFrame:
        self.store.write(rows, "standing", f"{self.entity}_{step}")
        return self.store.read("standing", f"{self.entity}_{step}")

    def _merge_rows(self, fresh: DataFrame, as_of: str, read_to: dict) -> dict[str, int]:
        """Merges cleansed rows; how many keys were inserted, updated and confirmed."""
        if not self._marks():
            rows = fresh.withColumn("data_refresh_date", F.lit(as_of).cast("date"))
            self.store.write(rows, "standing", self.entity, partition_by=self.spec.partition_by)
            self._mark(read_to)
            return {"inserted": self.read().count()}
        fresh = self._written(fresh, "fresh")
        known = self._written(self.read().join(fresh.select(self.spec.key), self.spec.key, "left_semi"), "known")
        changes = self._written(merge_changes(known, fresh, self.spec, as_of), "changes")
        counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
        if counts:
            self._finish(read_to, self.store.write(merged_partitions(self.read(), changes, self.spec),
                                                   "standing", f"{self.entity}_merged"))
        else:
            self._mark(read_to)
        return counts


def merge_silver(store: TableStore, data_dir: str, as_of: str, arrived_to: str | None = None,
                 csv_root: str | None = None) -> list[tuple]:
    """Merges all new drops into the five silver tables, side by side; a row of ``MERGED`` for each."""
    with ThreadPoolExecutor(len(ENTITIES)) as pool:
        return list(pool.map(lambda e: StandingSilver(store, e).merge(data_dir, as_of, arrived_to, csv_root), ENTITIES))


def refresh_area(store: TableStore, data_dir: str, as_of: str, arrived_to: str | None = None,
                 csv_root: str | None = None) -> list[tuple]:
    """Merges new drops into silver, then builds the marts from it and upserts them into gold."""
    merged = merge_silver(store, data_dir, as_of, arrived_to, csv_root)
    silver = {e: StandingSilver(store, e).read().select(*SPECS[e].columns) for e in ENTITIES}
    marts = build_marts(silver, as_of)
    with ThreadPoolExecutor(len(MARTS)) as pool:
        list(pool.map(lambda name: upsert_mart(store, name, marts[name]), MARTS))
    return merged


def incremental_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, work_dir: str | None = None,
                        csv_root: str | None = None) -> DataFrame:
    """One dated run on a standing area that reads only drops it has not read before.

    Returns what was merged into each silver table. ``work_dir`` is the area that runs
    share; without it, a run has a fresh one and reads everything.
    """
    store = TableStore(spark, work_dir or new_work_dir(spark, "incremental-refresh"))
    return spark.createDataFrame(refresh_area(store, data_dir, str(as_of), csv_root=csv_root), MERGED)


def silver_incremental_merge(spark: SparkSession, data_dir: str, cutoff: str = "2024-06-30") -> DataFrame:
    """Silver of the drops up to ``cutoff``, with all later drops merged into it; what that changed."""
    store = TableStore(spark, new_work_dir(spark, "silver-merge"))
    merge_silver(store, data_dir, cutoff, arrived_to=cutoff)
    return spark.createDataFrame(merge_silver(store, data_dir, DEFAULT_AS_OF), MERGED)


def silver_standing_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2024-06-30", as_of_1: str = "2024-07-01",
                            as_of_2: str = DEFAULT_AS_OF) -> DataFrame:
    """Two daily refreshes of one area; every silver row with the refresh that last changed it."""
    store = TableStore(spark, new_work_dir(spark, "standing-refresh"))
    refresh_area(store, data_dir, as_of_1, arrived_to=cutoff)
    refresh_area(store, data_dir, as_of_2)
    rows = [StandingSilver(store, e).read().select(
        F.lit(e).alias("entity"), F.col(SPECS[e].key).alias("row_id"), F.col(SPECS[e].partition_by).alias("business_date"),
        "data_refresh_date") for e in ENTITIES]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# Reference SQL (DuckDB): the silver rows of all drops, compared with those up to the cutoff.
def _arrived_sql(entity: str, cutoff: str) -> str:
    late = f"(SELECT count(*) FROM {entity}_raw WHERE ingest_date > DATE '{cutoff}')"
    if entity == "transactions":
        late += f" + (SELECT count(*) FROM txn_stream_records WHERE {utc_date_sql('arrival_ts')} > DATE '{cutoff}')"
    return late


def _merge_sql(entity: str, cutoff: str = "2024-06-30") -> str:
    now, before, key = silver_sql(entity), silver_sql(entity, ingest_to=cutoff), SPECS[entity].key
    new = f"(SELECT count(*) FROM ({now}) WHERE {key} NOT IN (SELECT {key} FROM ({before})))"
    return (f"SELECT '{entity}' AS entity, {_arrived_sql(entity, cutoff)} AS new_raw_rows, {new} AS inserted, "
            f"(SELECT count(*) FROM ({now} EXCEPT {before})) - {new} AS updated, (SELECT count(*) FROM ({now})) AS silver_rows")


def _refreshed_sql(entity: str, cutoff: str = "2024-06-30") -> str:
    now, before, spec = silver_sql(entity), silver_sql(entity, ingest_to=cutoff), SPECS[entity]
    return " UNION ALL ".join(
        f"SELECT '{entity}' AS entity, {spec.key} AS row_id, {spec.partition_by} AS business_date, DATE '{as_of}' AS "
        f"data_refresh_date FROM ({now} {kind} {before})"
        for kind, as_of in (("INTERSECT", "2024-07-01"), ("EXCEPT", DEFAULT_AS_OF)))


SILVER_INCREMENTAL_MERGE_SQL = " UNION ALL ".join(map(_merge_sql, ENTITIES))
SILVER_STANDING_REFRESH_SQL = " UNION ALL ".join(map(_refreshed_sql, ENTITIES))
