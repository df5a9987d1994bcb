"""Reports on the bank's customers: balances over time, statements, segments, outliers and towns.

One customer may hold a large share of the feed. So customers are reduced by grouped
aggregates, which combine on the map side, and a window never sorts a customer's
single lines, only its days or months.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions import parse_decimal_text
from tablesmith.operators.mapping import col
from tablesmith.plans import bank
from tablesmith.plans import duck as d
from tablesmith.plans.loads import build_customers, build_transactions, check_transactions, transaction_winners
from tablesmith.plans.sources import source
from tablesmith.session import run_dir

UNUSUAL_SCORE = 3.0
SEGMENTS = 5
# K-means finds a local optimum, so the best of several starts is taken.
SEGMENT_STARTS = 4


def known(amount: str) -> Column:
    """The number, or NULL for NaN."""
    return F.nanvl(col(amount), F.lit(None).cast("double"))


def total_of(amount: str) -> Column:
    """Sum of the numbers that are neither NULL nor NaN, 0.0 if there is none."""
    return F.coalesce(F.sum(known(amount)), F.lit(0.0))


def loaded_transactions(feed: DataFrame) -> DataFrame:
    return build_transactions(feed, build_customers(feed).loaded).loaded


# ---------------------------------------------------------------- balances


def balance_history(lines: DataFrame) -> DataFrame:
    """Versions of each customer's balance, from lines of customer_id, landed_at, line_id and balance.

    Lines are ordered within each day of a customer, and the days are then joined up: a day's
    first balance that equals the last one before it goes on with that version.
    """
    lines = lines.withColumn("day", F.floor(F.unix_seconds("landed_at") / F.lit(86400)))
    day = ["customer_id", "day"]
    in_order = Window.partitionBy(*day).orderBy("landed_at", F.col("line_id").asc_nulls_first(), "balance")
    before = F.lag("balance").over(in_order)
    marked = lines.withColumn("starts", (before.isNull() | (before != F.col("balance"))).cast("long"))
    runs = marked.withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*day, "run").agg(F.min("balance").alias("balance"), F.min("landed_at").alias("valid_from"),
                                  F.count(F.lit(1)).alias("lines"))

    run = F.struct("run", "balance")
    days = runs.groupBy(*day).agg(F.min(run).alias("first"), F.max(run).alias("last"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    goes_on = F.coalesce(F.lag("last.balance").over(by_day) == F.col("first.balance"), F.lit(False)).cast("long")
    days = days.withColumn("goes_on", goes_on)
    # Versions begun up to the end of the day, less those begun on it.
    begun = F.col("last.run") - F.col("goes_on")
    days = days.select(*day, (F.sum(begun).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
                              - F.col("last.run")).alias("offset"))

    versions = runs.join(days, day).groupBy("customer_id", (F.col("run") + F.col("offset")).alias("version")).agg(
        F.min("balance").alias("balance"), F.min("valid_from").alias("valid_from"),
        F.sum("lines").alias("lines"))
    key = ["customer_id", "version"]
    previous = versions.select("customer_id", (F.col("version") + 1).alias("version"), F.col("balance").alias("_before"))
    following = versions.select("customer_id", (F.col("version") - 1).alias("version"),
                                F.col("valid_from").alias("valid_to"))
    return versions.join(previous, key, "left").join(following, key, "left").select(
        *key, "balance", (F.col("balance") - F.col("_before")).alias("change"), "valid_from", "valid_to", "lines")


def customer_balance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's balances in landing order, with the change from the one before."""
    feed = source(spark, source_dir, bank.BANK_FEED).where(col("CustomerID").isNotNull())
    lines = feed.select(F.col("CustomerID").alias("customer_id"), "landed_at", F.col("TransactionID").alias("line_id"),
                        parse_decimal_text(col("CustAccountBalance")).alias("balance"))
    return balance_history(lines.where(known("balance").isNotNull()))


def monthly_account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and month: transactions, spending, spending to date and the closing balance."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    balance = [("account_balance", parse_decimal_text(col("CustAccountBalance")))]
    rows = check_transactions(transaction_winners(feed), build_customers(feed).loaded, balance).rows
    rows = rows.where((F.size("reasons") == 0) & F.col("transaction_date").isNotNull())
    last = F.max(F.when(known("account_balance").isNotNull(), F.struct(
        "transaction_date", "transaction_time", "transaction_id", "account_balance")))
    months = rows.groupBy("customer_id", F.date_format("transaction_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), total_of("transaction_amount").alias("total_amount"),
        last.alias("_last"))
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("customer_id", "month", "transactions", "total_amount",
                         F.sum("total_amount").over(so_far).alias("amount_to_date"),
                         F.col("_last.account_balance").alias("closing_balance"))


# ---------------------------------------------------------------- spending


def flag_unusual_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions more than three standard deviations above their customer's mean amount."""
    rows = loaded_transactions(source(spark, source_dir, bank.BANK_FEED)).where(known("transaction_amount").isNotNull())
    usual = rows.groupBy("customer_id").agg(F.avg("transaction_amount").alias("usual_amount"),
                                            F.stddev_samp("transaction_amount").alias("_spread")) \
        .where(F.col("_spread") > 0)
    score = F.try_divide(F.col("transaction_amount") - F.col("usual_amount"), F.col("_spread"))
    return rows.join(usual, "customer_id").withColumn("score", score) \
        .where((known("score") > UNUSUAL_SCORE)) \
        .select("transaction_id", "customer_id", "transaction_date", "transaction_time", "transaction_amount",
                "usual_amount", "score")


def segments(customers: DataFrame, measures: list[str], count: int = SEGMENTS) -> DataFrame:
    """``customers`` plus ``segment``, from k-means over the scaled measures.

    ``customers`` is read several times, so it should be a stored table. No rows give no rows.
    """
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    joined = VectorAssembler(inputCols=measures, outputCol="_measures").transform(customers)
    scaler = StandardScaler(inputCol="_measures", outputCol="_scaled", withMean=True, withStd=True).fit(joined)
    scaled = scaler.transform(joined)
    models = [KMeans(k=count, seed=seed, maxIter=100, tol=1e-6, featuresCol="_scaled", predictionCol="segment")
              .fit(scaled) for seed in range(SEGMENT_STARTS)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    return best.transform(scaled).drop("_measures", "_scaled")


def segment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers in five segments by how recently, how often and how much they spend."""
    rows = loaded_transactions(source(spark, source_dir, bank.BANK_FEED)).where(F.col("transaction_date").isNotNull())
    spending = rows.groupBy("customer_id").agg(
        F.max("transaction_date").alias("_latest"), F.count(F.lit(1)).alias("transactions"),
        total_of("transaction_amount").alias("total_amount"))
    path = f"{run_dir(spark, 'segment_customers')}/spending"
    spending.write.parquet(path)
    stored = spark.read.schema(spending.schema).parquet(path)
    newest = stored.agg(F.max("_latest")).first()[0]
    measured = stored.select(
        "customer_id", F.date_diff(F.lit(newest).cast("date"), "_latest").alias("recency_days"), "transactions",
        "total_amount", F.log1p("transactions").alias("_often"),
        F.log1p(F.greatest("total_amount", F.lit(0.0))).alias("_much"))
    return segments(measured, ["recency_days", "_often", "_much"]) \
        .select("customer_id", "recency_days", "transactions", "total_amount", "segment")


@F.pandas_udf(T.StringType())
def town_name(location: pd.Series) -> pd.Series:
    """One spelling of a town's name: no outer white space, lower case, composed accents; NULL if empty."""
    return location.map(lambda t: None if t is None else unicodedata.normalize("NFC", t.strip().lower()) or None)


def spend_by_town(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, transactions and spending per town, however its name is written.

    Spark has no function for composed accents, so Python spells the names, once for each distinct location.
    """
    feed = source(spark, source_dir, bank.BANK_FEED)
    customers = build_customers(feed).loaded.select("customer_id", "location")
    spending = build_transactions(feed, customers).loaded.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), total_of("transaction_amount").alias("total_amount"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (("transactions", "long"), ("total_amount", "double"))]
    places = customers.join(spending, "customer_id", "left").groupBy("location") \
        .agg(F.count(F.lit(1)).alias("customers"), *sums)
    return places.groupBy(town_name("location").alias("town")).agg(F.sum("customers").alias("customers"), *sums)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_BALANCE = d.decimal_text("CustAccountBalance")
_AMOUNT = "coalesce(sum(CASE WHEN NOT isnan(transaction_amount) THEN transaction_amount END), 0.0)"

CUSTOMER_BALANCE_HISTORY_SQL = (
    "WITH lines AS (SELECT CustomerID AS customer_id, landed_at, TransactionID AS id, "
    f"{_BALANCE} AS balance FROM bank_feed WHERE CustomerID IS NOT NULL), "
    "kept AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, id NULLS FIRST, balance) "
    "AS n FROM lines WHERE balance IS NOT NULL AND NOT isnan(balance)), "
    "marked AS (SELECT *, lag(balance) OVER (PARTITION BY customer_id ORDER BY n) IS DISTINCT FROM balance AS new "
    "FROM kept), numbered AS (SELECT *, count_if(new) OVER (PARTITION BY customer_id ORDER BY n) AS version FROM marked), "
    "versions AS (SELECT customer_id, CAST(version AS BIGINT) AS version, min(balance) AS balance, "
    "min(landed_at) AS valid_from, count(*) AS lines FROM numbered GROUP BY ALL) "
    "SELECT customer_id, version, balance, balance - lag(balance) OVER w AS change, valid_from, "
    "lead(valid_from) OVER w AS valid_to, lines FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY version)"
)

MONTHLY_ACCOUNT_STATEMENTS_SQL = (
    f"WITH balances AS (SELECT TransactionID AS transaction_id, {_BALANCE} AS balance FROM ({d.transaction_winners()})), "
    f"rows AS (SELECT *, strftime(transaction_date, '%Y-%m') AS month FROM ({d.loaded_transactions()}) "
    "JOIN balances USING (transaction_id) WHERE transaction_date IS NOT NULL), "
    "closing AS (SELECT customer_id, month, balance, row_number() OVER (PARTITION BY customer_id, month ORDER BY "
    "transaction_date DESC, transaction_time DESC NULLS LAST, transaction_id DESC) AS n FROM rows "
    "WHERE balance IS NOT NULL AND NOT isnan(balance)), "
    f"months AS (SELECT customer_id, month, count(*) AS transactions, {_AMOUNT} AS total_amount FROM rows GROUP BY ALL) "
    "SELECT m.customer_id, m.month, transactions, total_amount, "
    "sum(total_amount) OVER (PARTITION BY m.customer_id ORDER BY m.month) AS amount_to_date, balance AS closing_balance "
    "FROM months m LEFT JOIN closing c ON c.customer_id = m.customer_id AND c.month = m.month AND n = 1"
)

FLAG_UNUSUAL_TRANSACTIONS_SQL = (
    f"WITH rows AS (SELECT * FROM ({d.loaded_transactions()}) WHERE transaction_amount IS NOT NULL "
    "AND NOT isnan(transaction_amount)), usual AS (SELECT customer_id, avg(transaction_amount) AS usual_amount, "
    "stddev_samp(transaction_amount) AS spread FROM rows GROUP BY 1 HAVING spread > 0) "
    "SELECT transaction_id, customer_id, transaction_date, transaction_time, transaction_amount, usual_amount, "
    "(transaction_amount - usual_amount) / spread AS score FROM rows JOIN usual USING (customer_id) WHERE score > 3"
)

SPEND_BY_TOWN_SQL = (
    rf"WITH towns AS (SELECT customer_id, nullif(nfc_normalize(lower(regexp_replace(location, '^\s+|\s+$', '', 'g'))), '') "
    f"AS town FROM ({d.loaded_customers()})) SELECT town, count(DISTINCT customer_id) AS customers, "
    f"count(transaction_id) AS transactions, {_AMOUNT} AS total_amount "
    f"FROM towns LEFT JOIN ({d.loaded_transactions()}) USING (customer_id) GROUP BY 1"
)
