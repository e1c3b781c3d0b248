"""Behavioural customer segments, learned by k-means from `customers.purchase_profiles`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.lake import Lake

NUM_CLUSTERS = 5
MODEL_TABLE = "models/customer_clusters"


def _feature_columns() -> list[Column]:
    """Return the RFM features. Order counts and spend are heavy-tailed, so they are log-scaled."""
    spend = F.greatest("revenue", F.lit(0.0))
    return [F.col("recency_days").cast("double"), F.log("orders"), F.log1p(spend)]


def _standardize_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(_feature_columns(), means, stddevs)
    ]


@dataclass(frozen=True)
class ClusterModel:
    """Feature standardisation parameters, and the cluster centres in the standardised space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 7
    ) -> ClusterModel:
        num_customers, means, stddevs = profiles.agg(
            F.count("*"),
            F.array(*(F.zeroifnull(F.avg(feature)) for feature in _feature_columns())),
            F.array(
                *(F.zeroifnull(F.stddev_pop(feature)) for feature in _feature_columns())
            ),
        ).first()
        if not num_customers:
            return cls(means, stddevs, [means])
        feature_vector = array_to_vector(
            F.array(*_standardize_features(means, stddevs))
        )
        training_data = profiles.select(feature_vector.alias("features"))
        model = KMeans(k=num_clusters, seed=seed, maxIter=40, tol=0.01).fit(
            training_data
        )
        return cls(
            means, stddevs, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    @classmethod
    def load(cls, lake: Lake) -> ClusterModel:
        return cls(**lake.table(MODEL_TABLE).read().first().asDict())

    def save(self, lake: Lake) -> None:
        columns = (F.lit(values).alias(name) for name, values in asdict(self).items())
        lake.table(MODEL_TABLE).replace(
            lake.spark.range(1, numPartitions=1).select(*columns)
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the `cluster_id` of the nearest centre."""
        features = _standardize_features(self.means, self.deviations)
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(features, centre))
                for centre in self.centres
            )
        )
        nearest = F.array_position(distances, F.array_min(distances)) - 1
        return profiles.withColumn("cluster_id", nearest.cast("int"))
