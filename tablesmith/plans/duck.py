"""The cleaning rules written as DuckDB SQL, for reference queries in the tests.

Each helper returns a SQL expression over a column reference. They restate the
rules of ``tablesmith.functions`` independently, in another engine's dialect,
so a reference query built from them cannot share a Spark-side mistake.
"""

from __future__ import annotations

DAY_FIRST_FULL = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})"
DECIMAL_FULL = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
WHOLE_FULL = r"[+-]?[0-9]+([.][0-9]*)?"
DAY_FIRST_SHAPE = r"\b(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/[0-9]{2}\b"
ISO_SHAPE = r"\b[0-9]{4}-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])\b"

FEED_TEXT = [
    "TransactionID", "CustomerID", "CustomerDOB", "CustGender", "CustLocation",
    "CustAccountBalance", "TransactionDate", "TransactionTime", "TransactionAmountINR",
]


def q(name: str) -> str:
    return f'"{name}"'


def day_first_date(c: str) -> str:
    t = f"trim({c})"
    y = f"TRY_CAST(split_part({t}, '/', 3) AS INTEGER)"
    year = (f"CASE WHEN length(split_part({t}, '/', 3)) = 2 THEN "
            f"CASE WHEN {y} <= 25 THEN 2000 + {y} ELSE 1900 + {y} END ELSE {y} END")
    return (f"CASE WHEN regexp_full_match({t}, '{DAY_FIRST_FULL}') THEN try(make_date({year}, "
            f"TRY_CAST(split_part({t}, '/', 2) AS INTEGER), "
            f"TRY_CAST(split_part({t}, '/', 1) AS INTEGER))) END")


def clock_time(c: str) -> str:
    t = f"trim({c})"
    p = f"lpad({t}, 6, '0')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,6}}') "
            f"AND TRY_CAST(substr({p}, 1, 2) AS INTEGER) < 24 "
            f"AND TRY_CAST(substr({p}, 3, 2) AS INTEGER) < 60 "
            f"AND TRY_CAST(substr({p}, 5, 2) AS INTEGER) < 60 "
            f"THEN substr({p}, 1, 2) || ':' || substr({p}, 3, 2) || ':' || substr({p}, 5, 2) END")


def decimal_text(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN lower({t}) = 'nan' THEN 'nan'::DOUBLE "
            f"WHEN regexp_full_match({t}, '{DECIMAL_FULL}') THEN TRY_CAST({t} AS DOUBLE) END")


def whole_dollars(c: str) -> str:
    t = f"trim(replace(replace({c}, '$', ''), ',', ''))"
    return (f"CASE WHEN regexp_full_match({t}, '{WHOLE_FULL}') THEN "
            f"TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def gender(c: str) -> str:
    return f"CASE WHEN {c} = 'M' THEN 'Male' WHEN {c} = 'F' THEN 'Female' ELSE 'Other' END"


def year_bucket(c: str) -> str:
    return f"CAST(floor({c} / 365) AS INTEGER)"


def missing_text(c: str) -> str:
    return f"({c} IS NULL OR lower(trim({c})) = 'nan')"


def negative_text(c: str) -> str:
    t = f"trim(replace(replace({c}, '$', ''), ',', ''))"
    return f"(regexp_full_match({t}, '{DECIMAL_FULL}') AND TRY_CAST({t} AS DOUBLE) < 0)"


def dmy_shape(c: str) -> str:
    return f"coalesce(regexp_matches(CAST({c} AS VARCHAR), '{DAY_FIRST_SHAPE}'), false)"


def iso_shape(c: str) -> str:
    return f"coalesce(regexp_matches(CAST({c} AS VARCHAR), '{ISO_SHAPE}'), false)"


def pct(count: str, total: str) -> str:
    """``count / total * 100`` in that order, 0.0 for an empty table."""
    return f"CASE WHEN {total} = 0 THEN 0.0 ELSE CAST({count} AS DOUBLE) / {total} * 100 END"


def transaction_winners(where: str = "TRUE") -> str:
    """Per TransactionID the feed line a transaction load keeps (latest landing, then greatest texts)."""
    order = ", ".join([f"{q(c)} DESC NULLS LAST" for c in
                       ["TransactionAmountINR", "CustomerID", "CustomerDOB", "CustGender",
                        "CustLocation", "CustAccountBalance", "TransactionDate",
                        "TransactionTime"]])
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TransactionID "
            f"ORDER BY landed_at DESC, {order}) AS rn FROM bank_feed "
            f"WHERE TransactionID IS NOT NULL AND ({where})) WHERE rn = 1")


def customer_winners() -> str:
    """Per CustomerID the feed line that represents the customer."""
    return (
        "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY "
        f"({day_first_date('TransactionDate')}) + CAST(({clock_time('TransactionTime')}) AS TIME) "
        "DESC NULLS LAST, TransactionID DESC NULLS LAST, "
        "landed_at DESC NULLS LAST, CustomerDOB DESC NULLS LAST, CustGender DESC NULLS LAST, "
        "CustLocation DESC NULLS LAST, CustAccountBalance DESC NULLS LAST) AS rn "
        "FROM bank_feed WHERE CustomerID IS NOT NULL) WHERE rn = 1"
    )


def loaded_customers() -> str:
    """Customers a customer load writes: the winners whose location fits 255 characters."""
    return (f"SELECT CustomerID AS customer_id, {day_first_date('CustomerDOB')} AS birth_date, "
            f"{gender('CustGender')} AS gender, CustLocation AS location, "
            f"{decimal_text('CustAccountBalance')} AS account_balance "
            f"FROM ({customer_winners()}) WHERE coalesce(length(rtrim(CustLocation)), 0) <= 255")


def loaded_transactions() -> str:
    """Transactions a transaction load writes: the winners whose customer was loaded."""
    return (f"SELECT TransactionID AS transaction_id, CustomerID AS customer_id, "
            f"{day_first_date('TransactionDate')} AS transaction_date, "
            f"{clock_time('TransactionTime')} AS transaction_time, "
            f"{decimal_text('TransactionAmountINR')} AS transaction_amount "
            f"FROM ({transaction_winners()}) w "
            f"WHERE CustomerID IN (SELECT customer_id FROM ({loaded_customers()}))")
