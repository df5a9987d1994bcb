"""The bank-feed and marketing-campaign warehouse, written down as data.

Source schemas, the five source-to-target mappings, the warehouse table specs
(keys, references, text limits, domains) and the profile selections. The jobs
in ``tablesmith.plans`` read everything they need from here, so a change of
feed or warehouse is a change of this file only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import types as T

from tablesmith.functions import (
    floor_bucket,
    parse_clock_time,
    parse_day_first_date,
    parse_decimal_text,
    parse_whole_dollars,
    recode,
)
from tablesmith.operators.mapping import col

S, I, L, B, D, TS, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(),
                         T.DoubleType(), T.TimestampType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- sources

BANK_FEED = "bank_feed"
CAMPAIGN_RAW = "campaign_raw"
CAMPAIGN_UPDATES = "campaign_updates"
CAMPAIGN_CHANGES = "campaign_changes"
MARITAL_RAW = "marital_raw"
EDUCATION_RAW = "education_raw"
ETL_AUDIT = "etl_audit"
WH_CUSTOMERS = "wh_customers"

# The nine text columns of the landed transaction feed, in file order.
FEED_TEXT_COLUMNS = [
    "TransactionID", "CustomerID", "CustomerDOB", "CustGender", "CustLocation",
    "CustAccountBalance", "TransactionDate", "TransactionTime", "TransactionAmountINR",
]

BANK_FEED_SCHEMA = _schema(*[(c, S) for c in FEED_TEXT_COLUMNS], ("landed_at", TS))

CAMPAIGN_SCHEMA = _schema(
    ("loan_data_id", L), ("age", I), ("job", S), ("marital_id", I), ("education_id", I),
    ("default", B), ("balance", S), ("housing", B), ("loan", B), ("contact", S), ("day", I),
    ("month", S), ("duration", I), ("campaign", I), ("pdays", I), ("previous", I),
    ("poutcome", S), ("subscribed_deposit", B), ("created_at", TS), ("updated_at", TS),
)

CAMPAIGN_CHANGES_SCHEMA = T.StructType(
    list(_schema(("change_id", L), ("op", S)).fields) + list(CAMPAIGN_SCHEMA.fields))

MARITAL_SCHEMA = _schema(("marital_id", I), ("value", S), ("created_at", TS), ("updated_at", TS))
EDUCATION_SCHEMA = _schema(("education_id", I), ("value", S), ("created_at", TS), ("updated_at", TS))

AUDIT_SCHEMA = _schema(
    ("log_id", S), ("step", S), ("process", S), ("status", S), ("table_name", S),
    ("source", S), ("etl_date", TS), ("error_msg", S),
)

WH_CUSTOMERS_SCHEMA = _schema(
    ("customer_id", S), ("birth_date", DT), ("gender", S), ("location", S),
    ("account_balance", D), ("created_at", TS), ("updated_at", TS),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    BANK_FEED: BANK_FEED_SCHEMA,
    CAMPAIGN_RAW: CAMPAIGN_SCHEMA,
    CAMPAIGN_UPDATES: CAMPAIGN_SCHEMA,
    CAMPAIGN_CHANGES: CAMPAIGN_CHANGES_SCHEMA,
    MARITAL_RAW: MARITAL_SCHEMA,
    EDUCATION_RAW: EDUCATION_SCHEMA,
    ETL_AUDIT: AUDIT_SCHEMA,
    WH_CUSTOMERS: WH_CUSTOMERS_SCHEMA,
}

# ---------------------------------------------------------------- targets

CUSTOMERS = "customers"
TRANSACTIONS = "transactions"
MARITAL_STATUS = "marital_status"
EDUCATION_STATUS = "education_status"
CAMPAIGN_DEPOSIT = "marketing_campaign_deposit"

# Parents before children: reloading a parent empties the tables that reference it.
LOAD_ORDER = [CUSTOMERS, TRANSACTIONS, MARITAL_STATUS, EDUCATION_STATUS, CAMPAIGN_DEPOSIT]

# Gender codes of the feed and the warehouse labels they become; anything else is Other.
GENDER_CODES = {"M": "Male", "F": "Female"}
GENDER_OTHER = "Other"
GENDER_DOMAIN = ["Male", "Female", "Other"]

DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: typed columns in table order, key, references and value rules."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    references: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


CUSTOMERS_SPEC = TableSpec(
    CUSTOMERS,
    _schema(("customer_id", S), ("birth_date", DT), ("gender", S), ("location", S),
            ("account_balance", D)),
    key=("customer_id",),
    max_lengths={"customer_id": 50, "gender": 10, "location": 255},
    domains={"gender": tuple(GENDER_DOMAIN)},
)

TRANSACTIONS_SPEC = TableSpec(
    TRANSACTIONS,
    _schema(("transaction_id", S), ("customer_id", S), ("transaction_date", DT),
            ("transaction_time", S), ("transaction_amount", D)),
    key=("transaction_id",),
    references=(ForeignKey("customer_id", CUSTOMERS, "customer_id"),),
)

MARITAL_SPEC = TableSpec(
    MARITAL_STATUS, _schema(("marital_id", I), ("value", S)),
    key=("marital_id",), unique=("value",), max_lengths={"value": 50},
)

EDUCATION_SPEC = TableSpec(
    EDUCATION_STATUS, _schema(("education_id", I), ("value", S)),
    key=("education_id",), unique=("value",), max_lengths={"value": 50},
)

CAMPAIGN_SPEC = TableSpec(
    CAMPAIGN_DEPOSIT,
    _schema(
        ("loan_data_id", L), ("age", I), ("job", S), ("marital_id", I), ("education_id", I),
        ("default", B), ("balance", I), ("housing", B), ("loan", B), ("contact", S), ("day", I),
        ("month", S), ("duration", I), ("duration_in_year", I), ("campaign", I),
        ("days_since_last_campaign", I), ("previous_campaign_contacts", I),
        ("previous_campaign_outcome", S), ("subscribed_deposit", B),
    ),
    key=("loan_data_id",),
    max_lengths={"job": 100, "contact": 50, "month": 10, "previous_campaign_outcome": 50},
    references=(
        ForeignKey("marital_id", MARITAL_STATUS, "marital_id"),
        ForeignKey("education_id", EDUCATION_STATUS, "education_id"),
    ),
)

TARGET_SPECS: dict[str, TableSpec] = {
    s.name: s for s in (CUSTOMERS_SPEC, TRANSACTIONS_SPEC, MARITAL_SPEC, EDUCATION_SPEC,
                        CAMPAIGN_SPEC)
}

# Target table -> the tables whose rows reference it (emptied by its full refresh).
DEPENDANTS: dict[str, list[str]] = {
    name: [s.name for s in TARGET_SPECS.values() if any(r.parent == name for r in s.references)]
    for name in TARGET_SPECS
}

# Target table -> (source table, audit source label) for the refresh run.
TARGET_SOURCES: dict[str, tuple[str, str]] = {
    CUSTOMERS: (BANK_FEED, "csv"),
    TRANSACTIONS: (BANK_FEED, "csv"),
    MARITAL_STATUS: (MARITAL_RAW, "database"),
    EDUCATION_STATUS: (EDUCATION_RAW, "database"),
    CAMPAIGN_DEPOSIT: (CAMPAIGN_RAW, "database"),
}

# ---------------------------------------------------------------- mappings


def customer_mapping() -> list[tuple[str, Column]]:
    """Feed line -> customers row, without deduplication."""
    return [
        ("customer_id", col("CustomerID")),
        ("birth_date", parse_day_first_date(col("CustomerDOB"))),
        ("gender", recode(col("CustGender"), GENDER_CODES, GENDER_OTHER)),
        ("location", col("CustLocation")),
        ("account_balance", parse_decimal_text(col("CustAccountBalance"))),
    ]


def transaction_mapping() -> list[tuple[str, Column]]:
    """Feed line -> transactions row."""
    return [
        ("transaction_id", col("TransactionID")),
        ("customer_id", col("CustomerID")),
        ("transaction_date", parse_day_first_date(col("TransactionDate"))),
        ("transaction_time", parse_clock_time(col("TransactionTime"))),
        ("transaction_amount", parse_decimal_text(col("TransactionAmountINR"))),
    ]


def lookup_mapping(id_column: str) -> list[tuple[str, Column]]:
    """Lookup source -> warehouse lookup: id and value unchanged, source stamps dropped."""
    return [(id_column, col(id_column)), ("value", col("value"))]


# Campaign source columns renamed on the way to the warehouse.
CAMPAIGN_RENAMES = {
    "pdays": "days_since_last_campaign",
    "previous": "previous_campaign_contacts",
    "poutcome": "previous_campaign_outcome",
}


def campaign_mapping(warehouse_order: bool = False) -> list[tuple[str, Column]]:
    """Campaign source -> warehouse campaign row.

    ``balance`` becomes whole dollars and ``duration_in_year`` is appended (or,
    with ``warehouse_order``, placed after ``duration`` as the table declares).
    """
    out: list[tuple[str, Column]] = []
    for f in CAMPAIGN_SCHEMA.fields:
        name = f.name
        if name in ("created_at", "updated_at"):
            continue
        if name == "balance":
            out.append(("balance", parse_whole_dollars(col("balance"))))
        else:
            out.append((CAMPAIGN_RENAMES.get(name, name), col(name)))
        if name == "duration" and warehouse_order:
            out.append(("duration_in_year", floor_bucket(col("duration"), DAYS_PER_YEAR)))
    if not warehouse_order:
        out.append(("duration_in_year", floor_bucket(col("duration"), DAYS_PER_YEAR)))
    return out


# ---------------------------------------------------------------- profile selections


@dataclass(frozen=True)
class ProfileSelection:
    """Which check runs on which column; every column always gets its type."""

    distinct: tuple[str, ...] = ()
    missing: tuple[str, ...] = ()
    valid_date: tuple[str, ...] = ()
    negative: tuple[str, ...] = ()
    date_shape: str = "dmy"


FEED_PROFILE = ProfileSelection(
    distinct=("CustGender",),
    missing=tuple(FEED_TEXT_COLUMNS),
    valid_date=("CustomerDOB", "TransactionDate"),
    negative=("CustAccountBalance", "TransactionAmountINR"),
    date_shape="dmy",
)

CAMPAIGN_PROFILE = ProfileSelection(
    distinct=("job", "contact"),
    missing=("loan_data_id", "age", "marital_id", "education_id", "day", "duration", "campaign",
             "pdays", "previous", "job", "balance", "contact", "month", "poutcome"),
    negative=("balance", "age"),
)

LOOKUP_PROFILE = ProfileSelection(distinct=("value",))

SOURCE_PROFILES: dict[str, ProfileSelection] = {
    BANK_FEED: FEED_PROFILE,
    CAMPAIGN_RAW: CAMPAIGN_PROFILE,
    MARITAL_RAW: LOOKUP_PROFILE,
    EDUCATION_RAW: LOOKUP_PROFILE,
}
