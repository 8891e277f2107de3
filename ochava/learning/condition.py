"""Property condition prediction from age and price premium within the district."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.learning.holdout import is_held_out
from ochava.operators.lookup import as_lookup
from ochava.rules import UNKNOWN_AGE, UNSPECIFIED
from ochava.sources.scratch import materialize

_FEATURES = ["age", "premium"]
# Quantization steps per unit of log price; one premium step is about 4%.
_PREMIUM_STEPS = 25


def _with_features(listings_df: DataFrame) -> DataFrame:
    """Add ``age`` (-1 if unknown) and the ``premium`` over the size-adjusted district baseline."""
    market_cols = ["partido", "tipo_operacion"]
    log_price = F.ln("precio_por_m2")
    log_area = F.ln("m2_totales")
    baselines_df = (
        listings_df.where("in_training")
        .groupBy(*market_cols)
        .agg(
            F.avg(log_price).alias("usual_log_price"),
            F.avg(log_area).alias("usual_log_area"),
            F.regr_slope(log_price, log_area).alias("size_effect"),
        )
    )
    size_adjustment = F.zeroifnull(
        F.col("size_effect") * (log_area - F.col("usual_log_area"))
    )
    premium = F.rint(
        (log_price - F.col("usual_log_price") - size_adjustment) * _PREMIUM_STEPS
    )
    age = F.when(F.col("antiguedad") != UNKNOWN_AGE, F.col("antiguedad")).otherwise(-1)
    return listings_df.join(as_lookup(baselines_df), market_cols, "left").withColumns(
        {"age": age, "premium": F.zeroifnull(premium)}
    )


def predict_conditions(silver_df: DataFrame, max_depth: int = 6) -> DataFrame:
    """Return each listing's stated condition, if any, and its decision tree prediction.

    Both features are discrete, so listings are pre-aggregated by features and label. The tree is
    trained with the counts as sample weights, which avoids scanning all listings once per level.
    """
    known_condition = F.col("known_estado")
    listings_df = _with_features(
        silver_df.withColumn("held_out", is_held_out("url"))
        .withColumn("known_estado", F.nullif("estado", F.lit(UNSPECIFIED)))
        .withColumn("in_training", known_condition.isNotNull() & ~F.col("held_out"))
    )
    output_cols = ["propiedad_id", "held_out", "known_estado"]
    group_cols = [*_FEATURES, "known_estado"]
    counts_df = materialize(
        listings_df.where("in_training")
        .groupBy(*group_cols)
        .count()
        .orderBy(*group_cols)
    )

    indexer = StringIndexer(inputCol="known_estado", outputCol="label").fit(counts_df)
    if len(indexer.labels) < 2:
        constant_label = F.lit(next(iter(indexer.labels), None)).cast("string")
        return listings_df.select(
            *output_cols, constant_label.alias("predicted_estado")
        )

    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = DecisionTreeClassifier(
        weightCol="count",
        maxDepth=max_depth,
        maxBins=96,
        minWeightFractionPerNode=0.005,
        seed=1,
    ).fit(assembler.transform(indexer.transform(counts_df)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_estado", labels=indexer.labels
    )
    predictions_df = label_decoder.transform(
        model.transform(assembler.transform(listings_df))
    )
    return predictions_df.select(*output_cols, "predicted_estado")
