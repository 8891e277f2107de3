"""Market segmentation of sale listings by size and price per square metre."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.rules import SALE
from ochava.sources.scratch import materialize

_FEATURE_SOURCE_COLUMNS = {"size": "m2_totales", "dearness": "precio_por_m2"}


def _standardize_features(sales: DataFrame) -> DataFrame:
    """Add log-transformed features, standardized to zero mean and unit variance."""
    log_features = {
        feature: F.ln(source_col)
        for feature, source_col in _FEATURE_SOURCE_COLUMNS.items()
    }
    stats = sales.agg(
        *(F.struct(F.avg(expr), F.stddev_pop(expr)) for expr in log_features.values())
    ).first()
    return sales.withColumns(
        {
            feature: (expr - mean) / stddev if stddev else F.lit(0.0)
            for (feature, expr), (mean, stddev) in zip(log_features.items(), stats)
        }
    )


def assign_market_segments(
    silver: DataFrame, n_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign a ``segment`` to each sale listing using k-means.

    The model is fitted on deduplicated feature vectors weighted by listing count. Initial
    centroids are sampled at random from those vectors, which guarantees that they are distinct.
    """
    has_valid_features = (F.col("m2_totales") > 0) & (F.col("precio_por_m2") > 0)
    sales = _standardize_features(
        silver.where((F.col("tipo_operacion") == SALE) & has_valid_features)
    )
    output_cols = ["propiedad_id", *_FEATURE_SOURCE_COLUMNS.values()]
    weighted_points = materialize(sales.groupBy(*_FEATURE_SOURCE_COLUMNS).count())
    if weighted_points.count() < 2:
        return sales.select(*output_cols, F.lit(0).alias("segment"))

    k_means = KMeans(k=n_segments, initMode="random", maxIter=200, tol=0.003, seed=seed)
    k_means.setWeightCol("count").setPredictionCol("segment")
    assembler = VectorAssembler(
        inputCols=list(_FEATURE_SOURCE_COLUMNS), outputCol="features"
    )
    model = k_means.fit(assembler.transform(weighted_points))
    return model.transform(assembler.transform(sales)).select(*output_cols, "segment")
