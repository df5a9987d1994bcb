"""Build each warehouse table from its source: pick, map, check, and split off quarantine.

The builders here are pure: they return the rows to load and the rows to set
aside, each quarantined row with all of its reasons, and write nothing. The
refresh job in ``tablesmith.plans.refresh`` publishes them.

Deduplication picks one row per key with a grouped ``max(struct(...))``, which
Spark pre-aggregates on the map side, so a customer holding a tenth of the
feed is reduced inside each map task rather than sorted in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions import parse_clock_time, parse_day_first_date
from tablesmith.operators.integrity import flag_orphans, too_long
from tablesmith.operators.keyed import greatest_per_key
from tablesmith.operators.mapping import apply_mapping, col
from tablesmith.plans import bank


class LoadValidationError(ValueError):
    """A source breaks a rule its target enforces; the target was not touched."""


@dataclass
class Built:
    """A target's candidate rows with the reasons each must be set aside (empty when it loads).

    ``columns`` are the target's columns; ``rows`` may carry extra bookkeeping
    columns such as the source row count behind each row.
    """

    rows: DataFrame
    columns: list[str]

    @property
    def loaded(self) -> DataFrame:
        return self.rows.where(F.size("reasons") == 0).select(*self.columns)

    @property
    def quarantined(self) -> DataFrame:
        return self.rows.where(F.size("reasons") > 0)


def reasons_column(flags: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names whose flag is true (a NULL flag counts as false).

    Built by removing the empty names of an array rather than filtering with a
    lambda: higher-order functions are evaluated without code generation, and
    would drag the parsing expressions beneath them along.
    """
    names = [F.when(cond, F.lit(name)).otherwise(F.lit("")) for name, cond in sorted(flags, key=lambda f: f[0])]
    return F.array_remove(F.array(*names), "")


# ---------------------------------------------------------------- customers


def transaction_timestamp() -> Column:
    """Parsed transaction date plus parsed time as one UTC instant; NULL when either is NULL."""
    date, clock = parse_day_first_date(col("TransactionDate")), parse_clock_time(col("TransactionTime"))
    return F.concat(date.cast("string"), F.lit("T"), clock, F.lit("Z")).try_cast("timestamp")


def customer_order() -> list[Column | str]:
    """Which feed line represents a customer: latest transaction date plus time, then greatest
    transaction id, latest landing and greatest attribute texts (NULL lowest throughout)."""
    return [
        transaction_timestamp(),
        "TransactionID", "landed_at", "CustomerDOB", "CustGender", "CustLocation",
        "CustAccountBalance",
    ]


def customer_winners(feed: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """One feed line per non-NULL CustomerID, plus ``rows``: the customer's feed lines, and ``extra`` aggregates of them."""
    return greatest_per_key(feed.where(col("CustomerID").isNotNull()), ["CustomerID"],
                            customer_order(), count_as="rows", extra=extra)


def build_customers(feed: DataFrame) -> Built:
    """Deduplicated, mapped customers; winners with an over-long location are quarantined."""
    return check_customers(customer_winners(feed))


def check_customers(winners: DataFrame) -> Built:
    """The customers of feed lines that hold each ``CustomerID`` once; those with an over-long location are set aside.

    Ids and genders are not free text, and their lengths are reported by ``check_text_lengths`` only.
    """
    mapped = apply_mapping(winners, bank.customer_mapping() + [("rows", col("rows"))])
    long_flag = too_long(col("location"), bank.CUSTOMERS_SPEC.max_lengths["location"])
    flagged = mapped.withColumn("reasons", reasons_column([("too_long", long_flag)]))
    return Built(flagged, bank.CUSTOMERS_SPEC.columns)


# ---------------------------------------------------------------- transactions

TRANSACTION_TIEBREAK = ["TransactionAmountINR", "CustomerID", "CustomerDOB", "CustGender",
                        "CustLocation", "CustAccountBalance", "TransactionDate", "TransactionTime"]


def transaction_winners(feed: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """One feed line per non-NULL TransactionID: latest landing, then greatest texts; plus ``rows`` and ``extra`` aggregates."""
    order = ["landed_at", *TRANSACTION_TIEBREAK]
    return greatest_per_key(feed.where(col("TransactionID").isNotNull()), ["TransactionID"],
                            order, count_as="rows", extra=extra)


def build_transactions(feed: DataFrame, customers: DataFrame) -> Built:
    """Deduplicated, mapped transactions; those whose customer was not loaded are quarantined."""
    return check_transactions(transaction_winners(feed), customers)


def check_transactions(winners: DataFrame, customers: DataFrame,
                       extra: Sequence[tuple[str, Column]] = ()) -> Built:
    """The transactions of feed lines that hold each ``TransactionID`` once.

    ``extra`` names further values of the line to carry beside the table's columns.

    The customer check first reduces the transactions to their distinct
    customer ids and finds the ids missing from ``customers``; only that set
    meets the transactions again. Adaptive execution broadcasts it when its
    measured size is small, and otherwise splits the hot customer's partition
    across tasks in the sort-merge join.
    """
    mapped = apply_mapping(winners, bank.transaction_mapping() + [("rows", col("rows")), *extra])
    used = mapped.select("customer_id").where(col("customer_id").isNotNull()).distinct()
    missing = used.join(customers.select("customer_id"), "customer_id", "left_anti") \
        .withColumn("_orphan", F.lit(True))
    checked = mapped.join(missing, "customer_id", "left")
    orphan = col("customer_id").isNull() | F.coalesce(F.col("_orphan"), F.lit(False))
    flagged = checked.withColumn("reasons", reasons_column([("orphan_customer_id", orphan)]))
    return Built(flagged.drop("_orphan"), bank.TRANSACTIONS_SPEC.columns)


# ---------------------------------------------------------------- lookups


def validate_lookup(mapped: DataFrame, spec: bank.TableSpec) -> None:
    """Fail when the key repeats or is NULL, a value repeats exactly, or a value is too long."""
    key = spec.key[0]
    stats = mapped.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(col(key)).alias("keys"),
        F.count_distinct(col(key)).alias("distinct_keys"),
        F.count_if(col(key).isNull()).alias("null_keys"),
        F.count(col("value")).alias("values"),
        F.count_distinct(col("value")).alias("distinct_values"),
        *[F.count_if(too_long(col(c), n)).alias(f"long_{c}") for c, n in spec.max_lengths.items()],
    ).first()
    problems = []
    if stats["null_keys"]:
        problems.append(f"{stats['null_keys']} NULL {key}")
    if stats["distinct_keys"] < stats["keys"]:
        problems.append(f"repeated {key}")
    if stats["distinct_values"] < stats["values"]:
        problems.append("repeated value")
    for c in spec.max_lengths:
        if stats[f"long_{c}"]:
            problems.append(f"{stats[f'long_{c}']} {c} over {spec.max_lengths[c]} characters")
    if problems:
        raise LoadValidationError(f"{spec.name}: " + "; ".join(problems))


def build_lookup(raw: DataFrame, spec: bank.TableSpec) -> Built:
    """The lookup in warehouse columns; raises LoadValidationError if it breaks a rule."""
    mapped = apply_mapping(raw, bank.lookup_mapping(spec.key[0]))
    validate_lookup(mapped, spec)
    return Built(mapped.withColumn("reasons", F.array().cast("array<string>")), spec.columns)


# ---------------------------------------------------------------- campaign


def build_campaign(raw: DataFrame, marital: DataFrame, education: DataFrame) -> Built:
    """Mapped campaign rows; rows with an orphan lookup id or over-long text are quarantined."""
    mapped = apply_mapping(raw, bank.campaign_mapping(warehouse_order=True))
    mapped = flag_orphans(mapped, "marital_id", marital, "marital_id", "_orphan_marital")
    mapped = flag_orphans(mapped, "education_id", education, "education_id", "_orphan_education")
    long_flag = F.lit(False)
    for c, n in bank.CAMPAIGN_SPEC.max_lengths.items():
        long_flag = long_flag | too_long(col(c), n)
    flagged = mapped.withColumn("reasons", reasons_column([
        ("orphan_marital_id", F.col("_orphan_marital")),
        ("orphan_education_id", F.col("_orphan_education")),
        ("too_long", long_flag),
    ]))
    return Built(flagged.select(*bank.CAMPAIGN_SPEC.columns, "reasons"), bank.CAMPAIGN_SPEC.columns)


def campaign_row_reasons(raw: DataFrame, marital: DataFrame, education: DataFrame) -> DataFrame:
    """Every campaign row with all of its reasons, including a balance that does not clean."""
    mapped = apply_mapping(raw, [("loan_data_id", col("loan_data_id")),
                                 ("_raw_balance", col("balance"))]
                           + [(n, e) for n, e in bank.campaign_mapping() if n != "loan_data_id"])
    mapped = flag_orphans(mapped, "marital_id", marital, "marital_id", "_orphan_marital")
    mapped = flag_orphans(mapped, "education_id", education, "education_id", "_orphan_education")
    long_flag = F.lit(False)
    for c, n in bank.CAMPAIGN_SPEC.max_lengths.items():
        long_flag = long_flag | too_long(col(c), n)
    return mapped.select("loan_data_id", reasons_column([
        ("orphan_marital_id", F.col("_orphan_marital")),
        ("orphan_education_id", F.col("_orphan_education")),
        ("bad_balance", col("_raw_balance").isNotNull() & col("balance").isNull()),
        ("too_long", long_flag),
    ]).alias("reasons"))
