"""Model scoring and segmentation queries. Each model is saved to a new scratch directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardsieve.models.account_risk import account_risk
from cardsieve.models.anomaly import score_anomalies
from cardsieve.models.rejection import rejection_scores
from cardsieve.models.segments import segment_accounts
from cardsieve.scratch import new_folder
from cardsieve.sources.dataset import Dataset

# Train/test cutoff: models are trained on earlier data and evaluated on later data.
TRAINING_CUT = datetime(2021, 2, 15)


def account_risk_model(
    spark: SparkSession, data_dir: str, cut: date = TRAINING_CUT.date()
) -> DataFrame:
    """Return each account's sequence hit probability and actual label for the week from `cut`."""
    return account_risk(
        Dataset(spark, data_dir).bank(), cut, new_folder(spark, "model")
    )


def rejection_model(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUT
) -> DataFrame:
    """Return the rejection probability and actual label for each transaction at or after `cut`."""
    return rejection_scores(
        Dataset(spark, data_dir).bank(), cut, new_folder(spark, "model")
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by activity, amounts, withdrawals and rejections."""
    dataset = Dataset(spark, data_dir)
    return segment_accounts(
        dataset["dwh_transactions"], dataset["stg_cards"], new_folder(spark, "model")
    )


def unusual_operation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction's amount, hour and location are for its account."""
    return score_anomalies(Dataset(spark, data_dir).bank())
