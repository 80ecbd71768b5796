"""Cleansing of raw entities into silver rows.

Every entity is described by one :class:`EntitySpec`: how each column is
converted and defaulted, which keys must be present, which row condition must
hold and which business date partitions the silver table. Cleansing always
runs in the same order:

1. convert and default the columns (lenient, never raising);
2. drop invalid rows (missing keys, failed row condition);
3. keep one row per key: the latest ``ingest_date`` wins and remaining ties go
   to the row that is smallest by the output columns in order, NULLs last.

Because invalid rows go before the per-key choice, an older valid row beats a
newer invalid one. Keys compare exactly: a padded id is a different key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_date, parse_number
from ledgerlake.functions.text import non_blank, normalize_code, title_case
from ledgerlake.sources.raw import RAW_COLUMNS


@dataclass(frozen=True)
class EntitySpec:
    name: str
    key: str
    required: tuple[str, ...]
    partition_by: str
    conversions: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    # (column, reason-free predicate on converted columns); NULL counts as failing
    row_condition: Callable[[], Column] | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return RAW_COLUMNS[self.name]


SPECS: dict[str, EntitySpec] = {
    "customers": EntitySpec(
        name="customers", key="customer_id", required=("customer_id",),
        partition_by="join_date",
        conversions={"first_name": title_case, "last_name": title_case,
                     "date_of_birth": parse_date, "join_date": parse_date,
                     "income": parse_number},
        defaults={"income": 0.0, "gender": "Unknown", "marital_status": "Unknown"},
    ),
    "accounts": EntitySpec(
        name="accounts", key="account_id", required=("account_id", "customer_id"),
        partition_by="open_date",
        conversions={"open_date": parse_date, "balance": parse_number,
                     "account_type": normalize_code},
        defaults={"currency": "USD", "status": "unknown"},
    ),
    "loans": EntitySpec(
        name="loans", key="loan_id", required=("loan_id", "customer_id"),
        partition_by="start_date",
        conversions={"start_date": parse_date, "end_date": parse_date,
                     "principal_amount": parse_number, "interest_rate": parse_number,
                     "loan_type": normalize_code},
        defaults={"status": "unknown"},
        row_condition=lambda: F.col("principal_amount") >= 0,
    ),
    "loan_payments": EntitySpec(
        name="loan_payments", key="payment_id", required=("payment_id", "loan_id"),
        partition_by="payment_date",
        conversions={"payment_date": parse_date, "amount_paid": parse_number,
                     "principal_component": parse_number,
                     "interest_component": parse_number},
        defaults={"payment_status": "unknown"},
        row_condition=lambda: F.col("amount_paid") > 0,
    ),
    "transactions": EntitySpec(
        name="transactions", key="transaction_id", required=("transaction_id", "account_id"),
        partition_by="transaction_date",
        conversions={"transaction_date": parse_date, "amount": parse_number,
                     "transaction_type": normalize_code},
        defaults={"merchant": "unknown", "category": "unknown"},
        row_condition=lambda: F.col("amount") > 0,
    ),
}


def convert(raw: DataFrame, spec: EntitySpec, keep=()) -> DataFrame:
    """Typed, defaulted columns in raw order, plus ``ingest_date`` (and any
    ``keep`` columns carried unchanged in front)."""
    cols = []
    for c in spec.columns:
        expr = F.col(c)
        if c in spec.conversions:
            expr = spec.conversions[c](expr)
        if c in spec.defaults:
            expr = F.coalesce(expr, F.lit(spec.defaults[c]))
        cols.append(expr.alias(c))
    return raw.select(*[F.col(k) for k in keep], *cols, F.col("ingest_date"))


def keys_present(spec: EntitySpec) -> Column:
    cond = F.lit(True)
    for k in spec.required:
        cond = cond & non_blank(k)
    return cond


def condition_holds(spec: EntitySpec) -> Column:
    if spec.row_condition is None:
        return F.lit(True)
    return F.coalesce(spec.row_condition(), F.lit(False))


def rejection_reason(spec: EntitySpec) -> Column:
    """First failing check of a converted row, NULL when the row is valid."""
    return (F.when(~keys_present(spec), F.lit("missing_key"))
             .when(~condition_holds(spec), F.lit("invalid_value")))


def latest_order(columns) -> list[Column]:
    """Latest ingest_date first, then the output columns ascending, NULLs last."""
    return [F.col("ingest_date").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in columns]


def rank_per_key(valid: DataFrame, spec: EntitySpec) -> DataFrame:
    """Adds ``_rank`` (1 = the row kept for its key).

    One shuffle on the entity key; keys are ids, so partitions stay balanced
    even when a referenced account is hot.
    """
    w = Window.partitionBy(spec.key).orderBy(*latest_order(spec.columns))
    return valid.withColumn("_rank", F.row_number().over(w))


def latest_per_key(valid: DataFrame, spec: EntitySpec) -> DataFrame:
    """The row that ranks first for each key: the one without a row before it.

    For a filter on a rank, Spark would also sort every input split before the shuffle,
    which takes much memory and drops few rows, as most keys come once.
    """
    w = Window.partitionBy(spec.key).orderBy(*latest_order(spec.columns))
    return valid.withColumn("_first", F.lag(F.lit(True)).over(w).isNull()).filter("_first").drop("_first")


def classify(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every raw row, unchanged, with the reason cleansing does not keep it.

    ``reason`` is 'missing_key', 'invalid_value', 'superseded' (valid, but
    another row won its key) or NULL for the row that becomes the silver row.
    The checks and the per-key order are exactly those of :func:`cleanse`.
    """
    raw_cols = list(spec.columns) + ["ingest_date"]
    carried = raw.select(*[F.col(c).alias(f"_raw_{c}") for c in raw_cols], *raw_cols)
    typed = convert(carried, spec, keep=[f"_raw_{c}" for c in raw_cols])
    typed = typed.withColumn("_reason", rejection_reason(spec))
    valid = rank_per_key(typed.filter(F.col("_reason").isNull()), spec)
    valid = valid.withColumn("_reason", F.when(F.col("_rank") > 1, F.lit("superseded")))
    invalid = typed.filter(F.col("_reason").isNotNull())
    out = valid.drop("_rank").unionByName(invalid)
    return out.select(*[F.col(f"_raw_{c}").alias(c) for c in raw_cols],
                      F.col("_reason").alias("reason"))


def _valid_rows(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    return convert(raw, spec).filter(keys_present(spec) & condition_holds(spec))


def cleanse_dated(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Silver rows of raw ones, with the ingest_date of the drop that each comes from."""
    return latest_per_key(_valid_rows(raw, spec), spec).select(*spec.columns, "ingest_date")


def cleanse_versions(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every silver row that a key has had over time, for :func:`silver_as_of`.

    ``ingest_date`` is the drop that a row comes from and ``replaced_on`` the next drop
    with a valid row of its key, NULL for the row that is silver now.
    """
    w = Window.partitionBy(spec.key).orderBy(*latest_order(spec.columns))
    later = F.lag(F.struct("ingest_date")).over(w)
    return (_valid_rows(raw, spec).withColumn("_later", later)
            .filter(F.col("_later").isNull() | (F.col("_later.ingest_date") > F.col("ingest_date")))
            .select(*spec.columns, "ingest_date", F.col("_later.ingest_date").alias("replaced_on")))


def silver_as_of(versions: DataFrame, spec: EntitySpec, ingest_to: str | None = None) -> DataFrame:
    """The silver rows that cleansing the drops up to ``ingest_to`` gives; by default, all drops."""
    current = F.col("replaced_on").isNull()
    if ingest_to is not None:
        day = F.lit(ingest_to).cast("date")
        current = (F.col("ingest_date") <= day) & (current | (F.col("replaced_on") > day))
    return versions.filter(current).select(*spec.columns)


def cleanse(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Raw rows of one entity -> silver rows (output columns in raw order)."""
    return cleanse_dated(raw, spec).select(*spec.columns)


_DATE_COLUMNS = {"date_of_birth", "join_date", "open_date", "start_date", "end_date",
                 "payment_date", "transaction_date"}
_NUMBER_COLUMNS = {"income", "balance", "principal_amount", "interest_rate", "amount_paid",
                   "principal_component", "interest_component", "amount"}


def silver_schema(entity: str):
    """Schema of a silver table, columns in raw order."""
    from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType
    fields = []
    for c in RAW_COLUMNS[entity]:
        t = DateType() if c in _DATE_COLUMNS else DoubleType() if c in _NUMBER_COLUMNS \
            else StringType()
        fields.append(StructField(c, t, True))
    return StructType(fields)
