"""Raw entity readers.

Each raw entity has a fixed, all-text schema whose columns are bound by
position, exactly like a headered CSV read with a user schema. Drops live in
``<root>/ingest_date=YYYY-MM-DD/<entity>.csv``; the drop date becomes a typed
``ingest_date`` column through partition discovery. The same entities are also
accepted as Parquet tables that already carry ``ingest_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

# Column names of the raw drops, in file order, per entity.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "first_name", "last_name", "date_of_birth", "gender",
                  "marital_status", "occupation", "income", "city", "state", "country",
                  "join_date"),
    "accounts": ("account_id", "customer_id", "account_type", "branch_code", "balance",
                 "currency", "open_date", "status"),
    "loans": ("loan_id", "customer_id", "loan_type", "principal_amount", "interest_rate",
              "start_date", "end_date", "status"),
    "loan_payments": ("payment_id", "loan_id", "payment_date", "amount_paid",
                      "principal_component", "interest_component", "payment_status"),
    "transactions": ("transaction_id", "account_id", "transaction_date", "transaction_type",
                     "amount", "merchant", "category", "city", "country"),
}
ENTITIES = tuple(RAW_COLUMNS)


# Quoted values may hold quotes (doubled), commas and line breaks, and keep their
# blanks; an empty text is quoted, a missing value is not.
CSV_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What a quoted empty text is read as, to tell it from a missing value.
EMPTY_TEXT = "\u0001"


def raw_schema(entity: str, with_ingest_date: bool = False) -> StructType:
    fields = [StructField(c, StringType(), True) for c in RAW_COLUMNS[entity]]
    if with_ingest_date:
        fields.append(StructField("ingest_date", DateType(), True))
    return StructType(fields)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def bind_by_position(df: DataFrame, entity: str) -> DataFrame:
    """Rename the first columns to the entity's names by position, as text,
    and keep ``ingest_date`` as a date."""
    names = RAW_COLUMNS[entity]
    src = [c for c in df.columns if c != "ingest_date"]
    if len(src) < len(names):
        raise ValueError(f"{entity}: expected {len(names)} columns, found {len(src)}")
    cols = [F.col(f"`{s}`").cast("string").alias(n) for s, n in zip(src, names)]
    return df.select(*cols, F.col("ingest_date").cast("date").alias("ingest_date"))


def read_raw(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Raw rows of one entity from a Parquet table ``<entity>_raw``."""
    return bind_by_position(load_table(spark, data_dir, f"{entity}_raw"), entity)


def read_raw_csv(spark: SparkSession, root: str, entity: str,
                 ingest_from: str | None = None, ingest_to: str | None = None) -> DataFrame:
    """Raw rows of one entity from daily CSV drops under ``root``.

    The header line is skipped and never validated: columns bind by position to
    the fixed all-text schema. The ``ingest_date=`` folder becomes a date
    column; an optional date range prunes folders at listing time.
    """
    schema = raw_schema(entity, with_ingest_date=True)
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("mode", "PERMISSIVE")
          .options(**CSV_FORMAT, multiLine=True, emptyValue=EMPTY_TEXT)
          .option("basePath", root)
          .csv(f"{root.rstrip('/')}/ingest_date=*/{entity}.csv"))
    df = df.replace(EMPTY_TEXT, "")
    if ingest_from is not None:
        df = df.filter(F.col("ingest_date") >= F.lit(ingest_from).cast("date"))
    if ingest_to is not None:
        df = df.filter(F.col("ingest_date") <= F.lit(ingest_to).cast("date"))
    return df
