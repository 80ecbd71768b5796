"""Builders for the DuckDB reference SQL that states what a job returns.

The reference SQL is an independent, row-by-row statement of each job's
rules, used by the test-suite to check the Spark jobs on real tables. The
helpers below spell the shared parsing rules once in DuckDB syntax.
"""

from __future__ import annotations

from ledgerlake.sources.raw import RAW_COLUMNS


def date_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({x}, '\\d{{2}}-\\d{{2}}-\\d{{2}}') "
            f"THEN CAST(try_strptime('20' || substr({x}, 7, 2) || '-' || substr({x}, 4, 2) "
            f"|| '-' || substr({x}, 1, 2), '%Y-%m-%d') AS DATE) END")


def number_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, "
            f"'\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
            f"THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")


def trim_sql(x: str) -> str:
    return f"trim({x}, ' ')"


def title_sql(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({trim_sql(x)}), ' '), "
            f"lambda w: CASE WHEN w[1:1] = 'ß' THEN 'Ss' ELSE upper(w[1:1]) END || w[2:]), ' ')")


def code_sql(x: str) -> str:
    return f"lower({trim_sql(x)})"


def present_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND {trim_sql(x)} <> '')"


def money_sql(x: str) -> str:
    """Exact sum rounded half away from zero to cents, as double."""
    return f"CAST(round(sum(CAST({x} AS DECIMAL(38,6))), 2) AS DOUBLE)"


def utc_date_sql(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def is_object_sql(p: str) -> str:
    return (f"(CASE WHEN coalesce(json_valid({p}), false) THEN json_type({p}) = 'OBJECT' "
            f"ELSE false END)")


# How each raw column is converted, per entity (DuckDB expression builders).
_CONVERSIONS = {
    "customers": {"first_name": title_sql, "last_name": title_sql, "date_of_birth": date_sql,
                  "join_date": date_sql,
                  "income": lambda x: f"coalesce({number_sql(x)}, 0.0)",
                  "gender": lambda x: f"coalesce({x}, 'Unknown')",
                  "marital_status": lambda x: f"coalesce({x}, 'Unknown')"},
    "accounts": {"open_date": date_sql, "balance": number_sql, "account_type": code_sql,
                 "currency": lambda x: f"coalesce({x}, 'USD')",
                 "status": lambda x: f"coalesce({x}, 'unknown')"},
    "loans": {"start_date": date_sql, "end_date": date_sql, "principal_amount": number_sql,
              "interest_rate": number_sql, "loan_type": code_sql,
              "status": lambda x: f"coalesce({x}, 'unknown')"},
    "loan_payments": {"payment_date": date_sql, "amount_paid": number_sql,
                      "principal_component": number_sql, "interest_component": number_sql,
                      "payment_status": lambda x: f"coalesce({x}, 'unknown')"},
    "transactions": {"transaction_date": date_sql, "amount": number_sql,
                     "transaction_type": code_sql,
                     "merchant": lambda x: f"coalesce({x}, 'unknown')",
                     "category": lambda x: f"coalesce({x}, 'unknown')"},
}
_REQUIRED = {"customers": ("customer_id",), "accounts": ("account_id", "customer_id"),
             "loans": ("loan_id", "customer_id"), "loan_payments": ("payment_id", "loan_id"),
             "transactions": ("transaction_id", "account_id")}
_CONDITION = {"loans": "principal_amount >= 0", "loan_payments": "amount_paid > 0",
              "transactions": "amount > 0"}


def raw_union_sql(entity: str, batch: bool = True, stream: bool = True,
                  ingest_to: str | None = None, keep=()) -> str:
    """Raw rows of an entity. Transactions include the JSON stream records unless
    ``stream`` is false; ``batch=False`` keeps the stream records alone;
    ``ingest_to`` keeps drops up to that date; ``keep`` names columns that only
    stream records have."""
    cols = ", ".join(RAW_COLUMNS[entity])
    sql = f"SELECT {cols}, ingest_date{''.join(f', NULL AS {c}' for c in keep)} FROM {entity}_raw"
    if not batch:
        sql += " WHERE false"
    if entity == "transactions" and stream:
        fields = ", ".join(f"CASE WHEN {is_object_sql('payload')} THEN payload ->> '$.{c}' END "
                           f"AS {c}" for c in RAW_COLUMNS[entity])
        sql += (f" UNION ALL SELECT {fields}, {utc_date_sql('arrival_ts')} AS ingest_date{''.join(f', {c}' for c in keep)} "
                f"FROM txn_stream_records WHERE {is_object_sql('payload')}")
    if ingest_to is not None:
        sql = f"SELECT * FROM ({sql}) WHERE ingest_date <= DATE '{ingest_to}'"
    return sql


def typed_sql(entity: str, batch: bool = True, keep=(), **kw) -> str:
    conv = _CONVERSIONS[entity]
    cols = ", ".join(f"{conv[c](c) if c in conv else c} AS {c}" for c in RAW_COLUMNS[entity])
    return f"SELECT {', '.join([cols, 'ingest_date', *keep])} FROM ({raw_union_sql(entity, batch, keep=keep, **kw)})"


def valid_sql(entity: str, batch: bool = True, **kw) -> str:
    conds = [present_sql(k) for k in _REQUIRED[entity]]
    if entity in _CONDITION:
        conds.append(f"coalesce({_CONDITION[entity]}, false)")
    return f"SELECT * FROM ({typed_sql(entity, batch, **kw)}) WHERE {' AND '.join(conds)}"


def ranked_sql(entity: str, batch: bool = True, **kw) -> str:
    cols = RAW_COLUMNS[entity]
    order = ", ".join(["ingest_date DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in cols])
    return (f"SELECT *, row_number() OVER (PARTITION BY {cols[0]} ORDER BY {order}) AS rk "
            f"FROM ({valid_sql(entity, batch, **kw)})")


def silver_sql(entity: str, batch: bool = True, **kw) -> str:
    """Silver rows of an entity (keyword options as :func:`raw_union_sql`)."""
    return (f"SELECT {', '.join(RAW_COLUMNS[entity])} FROM ({ranked_sql(entity, batch, **kw)}) "
            f"WHERE rk = 1")


def reason_sql(entity: str) -> str:
    """Typed rows with the first failing check ('missing_key', 'invalid_value') or NULL."""
    keys = " AND ".join(present_sql(k) for k in _REQUIRED[entity])
    cond = f"coalesce({_CONDITION[entity]}, false)" if entity in _CONDITION else "true"
    return (f"SELECT *, CASE WHEN NOT ({keys}) THEN 'missing_key' "
            f"WHEN NOT ({cond}) THEN 'invalid_value' END AS reason FROM ({typed_sql(entity)})")


def date_class_sql(x: str) -> str:
    iso = f"CAST(try_strptime({x}, '%Y-%m-%d') AS DATE)"
    short = (f"CAST(try_strptime('20' || substr({x}, 7, 2) || '-' || substr({x}, 4, 2) "
             f"|| '-' || substr({x}, 1, 2), '%Y-%m-%d') AS DATE)")
    return (f"CASE WHEN {x} IS NULL THEN 'null' "
            f"WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND {iso} IS NOT NULL "
            f"THEN 'iso' "
            f"WHEN regexp_full_match({x}, '\\d{{2}}-\\d{{2}}-\\d{{2}}') AND {short} IS NOT NULL "
            f"THEN 'short' ELSE 'invalid' END")
