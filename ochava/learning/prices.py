"""Hedonic price models: log price as a linear function of location, size and attributes."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.functions.arithmetic import quotient
from ochava.learning.holdout import is_held_out
from ochava.rules import OPERATIONS, RENT, SALE, UNKNOWN_AGE

_CATEGORICAL_FEATURES = ["partido", "region", "ambientes", "estado"]


def _build_numeric_features() -> dict[str, Column]:
    total_area = F.col("m2_totales")
    covered_area = F.col("m2_cubiertos")
    age = F.nullif("antiguedad", F.lit(UNKNOWN_AGE))
    return {
        "log_area": F.ln(total_area),
        "covered_share": F.when(
            (covered_area > 0) & (covered_area <= total_area),
            quotient(covered_area, total_area),
        ),
        "age": age.cast("double"),
        "log_age": F.log1p(age),
        "parking": F.col("cochera").cast("double"),
        "year": F.unix_date("fecha_publicacion") / 365.25,
    }


def _with_features(listings: DataFrame, means: dict[str, float]) -> DataFrame:
    """Add numeric features centred on their training means, and categorical features as strings.

    Null numeric values are imputed with the mean, and a null category gets its own level.
    """
    centred = {
        name: F.coalesce(feature - F.lit(means[name]), F.lit(0.0))
        for name, feature in _build_numeric_features().items()
    }
    levels = {
        f"{name}_level": F.concat_ws("=", F.lit(name), name)
        for name in _CATEGORICAL_FEATURES
    }
    return listings.withColumns(centred | levels)


@dataclass(frozen=True)
class PriceModel:
    """Ridge regression on log price, with predictions clipped to the training price range."""

    regression: PipelineModel | None
    means: dict[str, float]
    cheapest: float | None
    dearest: float | None

    @classmethod
    def fit(cls, listings: DataFrame, reg_param: float = 0.002) -> "PriceModel":
        """Fit the model on silver rows with a positive price, in a fixed number of passes."""
        price = F.col("precio_usd").cast("double")
        mean_exprs = (
            F.avg(column).alias(name)
            for name, column in _build_numeric_features().items()
        )
        stats = listings.agg(F.min(price), F.max(price), F.struct(*mean_exprs))
        min_price, max_price, means = stats.first()
        means = means.asDict()
        if min_price == max_price:
            return cls(None, means, min_price, max_price)

        level_cols, index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in _CATEGORICAL_FEATURES]
            for suffix in ("level", "index", "dummies")
        )
        stages = [
            # Unseen levels get the last index, which the encoder drops, so they have no effect.
            StringIndexer(
                inputCols=level_cols, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(inputCols=[*one_hot_cols, *means], outputCol="features"),
            LinearRegression(solver="normal", regParam=reg_param),
        ]
        train_df = _with_features(listings, means).withColumn("label", F.ln(price))
        return cls(Pipeline(stages=stages).fit(train_df), means, min_price, max_price)

    def predict(self, listings: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted price as ``output_col``, or null if the training set was empty."""
        if self.regression is None:
            return listings.withColumn(output_col, F.lit(self.cheapest).cast("double"))
        price = F.least(
            F.greatest(F.exp("prediction"), F.lit(self.cheapest)), F.lit(self.dearest)
        )
        scored = self.regression.transform(_with_features(listings, self.means))
        return scored.select(*listings.columns, price.alias(output_col))


def _prepare_priced_listings(silver: DataFrame, *operations: str) -> DataFrame:
    listings = silver.where(
        F.col("tipo_operacion").isin(*operations) & (F.col("precio_usd") > 0)
    )
    return listings.withColumn("held_out", is_held_out("url"))


def sale_prices(silver: DataFrame) -> DataFrame:
    """Fit on the training split and return each sale listing's asking and predicted price."""
    sales = _prepare_priced_listings(silver, SALE)
    scored = PriceModel.fit(sales.where("NOT held_out")).predict(sales, "predicted_usd")
    return scored.select("propiedad_id", "held_out", "precio_usd", "predicted_usd")


def rent_yields(silver: DataFrame) -> DataFrame:
    """Predict each listing's rent and compute the gross annual yield of sale listings."""
    listings = _prepare_priced_listings(silver, *OPERATIONS)
    operation = F.col("tipo_operacion")
    model = PriceModel.fit(listings.where((operation == RENT) & ~F.col("held_out")))
    annual_yield_pct = quotient(1200 * F.col("predicted_rent"), F.col("precio_usd"))
    return model.predict(listings, "predicted_rent").select(
        "propiedad_id",
        "tipo_operacion",
        "held_out",
        "precio_usd",
        "predicted_rent",
        F.when(operation == SALE, annual_yield_pct).alias("yield_pct"),
    )
