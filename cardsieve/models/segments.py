"""K-means segmentation of accounts by card usage, for peer group comparison."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log,
    log1p,
    nullif,
    stddev_pop,
)

from cardsieve.concurrency import run_concurrently
from cardsieve.functions.payments import WITHDRAW, is_rejected
from cardsieve.operators.linking import get_card_accounts, operations
from cardsieve.scratch import materialize
from cardsieve.storage import Location

FEATURES = ("log_operations", "log_amount", "withdraw_share", "reject_share")

# K-means can converge to a poor local optimum, so keep the best of several runs.
NUM_RESTARTS = 4

# A standard deviation below this is floating-point noise, and the feature is treated as constant.
MIN_STDDEV = 1e-12


@dataclass(frozen=True)
class Segmentation:
    """Means and standard deviations of `FEATURES`, and cluster centroids in standardized units."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, profiles_df: DataFrame, num_segments: int) -> Segmentation:
        account_count, means, stddevs = profiles_df.agg(
            F.count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
        ).first()
        if not account_count:
            origin = [0.0] * len(FEATURES)
            return cls(origin, origin, [origin])

        points_df = profiles_df.select(
            array(*cls(means, stddevs, [])._standardized()).alias("point")
        )
        distinct_points = points_df.distinct().take(num_segments + 1)
        if len(distinct_points) <= num_segments:
            return cls(means, stddevs, sorted(row.point for row in distinct_points))

        # With fewer initialization steps, k-means can find too few centroids and fail.
        vectors_df = points_df.select(array_to_vector(col("point")).alias("features"))
        estimators = [
            KMeans(
                k=num_segments, initSteps=num_segments, seed=seed, maxIter=40, tol=0.005
            )
            for seed in range(NUM_RESTARTS)
        ]
        models = run_concurrently(
            profiles_df.sparkSession,
            *[partial(est.fit, vectors_df) for est in estimators],
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return cls(
            means,
            stddevs,
            sorted(centroid.tolist() for centroid in best_model.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Segmentation:
        return cls(
            **json.loads(Location(spark, f"{folder}/segments.json").read_bytes())
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        Location(spark, f"{folder}/segments.json").publish(
            json.dumps(asdict(self), indent=1)
        )

    def segment(self) -> Column:
        """Return the index of the nearest centroid, where 0 is the one with the fewest operations."""
        point = self._standardized()
        distances = array(
            *[
                sum((x - c) ** 2 for x, c in zip(point, centroid))
                for centroid in self.centres
            ]
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def _standardized(self) -> list[Column]:
        return [
            (col(name) - mean) * (1 / stddev if stddev > MIN_STDDEV else 0.0)
            for name, mean, stddev in zip(FEATURES, self.means, self.spreads)
        ]


def build_account_profiles(
    transactions_df: DataFrame, cards_df: DataFrame
) -> DataFrame:
    """Compute `FEATURES` for each account with at least one operation."""
    count = F.count("*")
    mean_amount = F.sum(F.abs("amt")).cast("double") / nullif(F.count("amt"), lit(0))
    return (
        operations(transactions_df, "card_num", "oper_type", "oper_result", "amt")
        .join(get_card_accounts(cards_df), "card_num")
        .rows.groupBy("account")
        .agg(
            log(count).alias("log_operations"),
            coalesce(log1p(mean_amount), lit(0.0)).alias("log_amount"),
            (count_if(col("oper_type") == WITHDRAW) / count).alias("withdraw_share"),
            (count_if(is_rejected()) / count).alias("reject_share"),
        )
    )


def segment_accounts(
    transactions_df: DataFrame,
    cards_df: DataFrame,
    model_folder: str,
    num_segments: int = 5,
) -> DataFrame:
    """Return each account's profile and `segment`, saving the centroids and scaling in `model_folder`."""
    spark = transactions_df.sparkSession
    profiles_df = materialize(
        build_account_profiles(transactions_df, cards_df).sortWithinPartitions(
            "account"
        )
    )
    Segmentation.fit(profiles_df, num_segments).save(spark, model_folder)
    return profiles_df.withColumn(
        "segment", Segmentation.load(spark, model_folder).segment()
    )
