"""Deposit subscription model: train on the campaign source, score the change extract.

Training rows are the mapped campaign contacts with a known outcome. Contacts
whose key is divisible by five are held out, so the held-out set is stable
across runs and data sizes. The fitted pipeline and its held-out quality are
saved beside each other for later scoring jobs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.keyed import greatest_per_key
from tablesmith.operators.mapping import apply_mapping, col
from tablesmith.operators.model import Features, area_under_roc, score, train
from tablesmith.plans import bank
from tablesmith.plans.check_jobs import clean_value
from tablesmith.plans.sources import source
from tablesmith.session import run_dir

LABEL = "subscribed_deposit"
HOLDOUT_EVERY = 5

FEATURES = Features(
    categorical=["job", "contact", "month", "previous_campaign_outcome", "marital", "education"],
    numeric=["age", "balance", "day", "duration", "campaign", "days_since_last_campaign",
             "previous_campaign_contacts"],
    boolean=["default", "housing", "loan"],
)


def with_lookup_values(mapped: DataFrame, marital: DataFrame, education: DataFrame) -> DataFrame:
    """Add the cleaned marital and education words for each contact's ids."""
    out = mapped
    for name, key, lookup in (("marital", "marital_id", marital), ("education", "education_id", education)):
        words = lookup.select(F.col(key).alias(f"_{key}"), clean_value(F.col("value")).alias(name)) \
            .where(F.col(f"_{key}").isNotNull())
        out = out.join(words, col(key) == F.col(f"_{key}"), "left") \
            .drop(f"_{key}")
    return out


def campaign_rows(spark: SparkSession, source_dir: str, raw: DataFrame) -> DataFrame:
    mapped = apply_mapping(raw, bank.campaign_mapping())
    return with_lookup_values(mapped, source(spark, source_dir, bank.MARITAL_RAW),
                              source(spark, source_dir, bank.EDUCATION_RAW))


def fit_subscription_model(spark: SparkSession, source_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The model fitted on the training contacts, and the held-out contacts (labelled)."""
    rows = campaign_rows(spark, source_dir, source(spark, source_dir, bank.CAMPAIGN_RAW)) \
        .where(col(LABEL).isNotNull())
    held_out = (col("loan_data_id") % HOLDOUT_EVERY) == 0
    model = train(rows.where(~held_out), FEATURES, LABEL)
    return model, rows.where(held_out)


def train_subscription_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, save the model and its held-out quality, and return held-out scores."""
    folder = run_dir(spark, "train_subscription_model")
    model, test = fit_subscription_model(spark, source_dir)
    model.write().save(f"{folder}/model")
    scored = score(model, test, FEATURES, LABEL).select(
        "loan_data_id", col(LABEL).alias("label"), "score")
    scored.write.parquet(f"{folder}/holdout_scores")
    result = spark.read.parquet(f"{folder}/holdout_scores")
    auc = area_under_roc(result, "label")
    spark.createDataFrame([(result.count(), auc)], "test_rows long, area_under_roc double") \
        .coalesce(1).write.json(f"{folder}/quality")
    return result


def newest_changes(updates: DataFrame) -> DataFrame:
    """Per contact of the change extract, its newest version (NULL stamps lowest, then column values)."""
    order = ["updated_at"] + [c for c in updates.columns if c not in ("loan_data_id", "updated_at")]
    return greatest_per_key(updates, ["loan_data_id"], order)


def score_campaign_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the newest version of each changed contact with the model trained on the source."""
    model, _ = fit_subscription_model(spark, source_dir)
    newest = newest_changes(source(spark, source_dir, bank.CAMPAIGN_UPDATES))
    rows = campaign_rows(spark, source_dir, newest)
    return score(model, rows, FEATURES, LABEL).select(
        "loan_data_id", col(LABEL).alias("label"), "score")
