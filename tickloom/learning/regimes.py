"""Market regime detection by k-means clustering of each bar's current (lag 0) features."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, count, lit

from tickloom.defaults import FEATURE_SCALES
from tickloom.functions.features import clean_feature
from tickloom.functions.stats import class_counts

CURRENT_FEATURES = [f"{name}_lag_0" for name in FEATURE_SCALES]


def assign_regimes(df: DataFrame, num_regimes: int = 4, seed: int = 0) -> DataFrame:
    """Cluster labelled rows by their cleaned, standardised current features; `regime` 0 is the largest cluster."""
    cleaned_cols = [clean_feature(name).alias(name) for name in CURRENT_FEATURES]
    features_df = df.select("symbol", "datetime", "target", *cleaned_cols)
    if features_df.isEmpty():
        return features_df.withColumn("regime", lit(0))
    stages = [
        VectorAssembler(inputCols=CURRENT_FEATURES, outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=num_regimes, seed=seed, initSteps=num_regimes, maxIter=200, tol=2e-3),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    cluster_sizes = model.stages[-1].summary.clusterSizes
    clusters_by_size = sorted(
        range(len(cluster_sizes)), key=lambda cluster: -cluster_sizes[cluster]
    )
    regime = array_position(lit(clusters_by_size), col("prediction")) - 1
    return model.transform(features_df).select(
        *features_df.columns, regime.cast("int").alias("regime")
    )


def profile_regimes(regimes_df: DataFrame) -> DataFrame:
    """Return the row count, class counts and mean of each current feature per regime."""
    means = [avg(name).alias(name) for name in CURRENT_FEATURES]
    return regimes_df.groupBy("regime").agg(
        count("*").alias("row_count"), *class_counts(), *means
    )
