"""Impute missing values in silver from similar listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.functions.arithmetic import quotient
from ochava.operators.lookup import broadcast_if_small
from ochava.operators.quantiles import RATIO_RESOLUTION, exact_median
from ochava.operators.reshape import stack_measures, value_where
from ochava.rules import UNKNOWN_AGE
from ochava.sources.scratch import materialize


def impute_attributes(silver: DataFrame) -> DataFrame:
    """Return each listing's covered area and age, imputing missing values.

    Uses the median covered-to-total area ratio, or the median age, of listings with the same
    district and room count. Falls back to the global median when the group has no known values.
    """
    total = F.col("m2_totales")
    covered = F.col("m2_cubiertos")
    age = F.col("antiguedad")
    known_age = F.nullif(age, F.lit(UNKNOWN_AGE)).cast("double")
    measures = {
        "covered_share": F.when((covered > 0) & (total > 0), quotient(covered, total)),
        "age": known_age,
    }
    # A struct key makes a null district a regular group; a null struct marks the global group.
    listings = silver.withColumn("peers", F.struct("partido", "ambientes"))
    stacked_df = stack_measures(listings, ["peers"], measures).withColumn(
        "peers", F.explode(F.array("peers", F.lit(None)))
    )
    medians_df = materialize(
        exact_median(
            stacked_df, "value", ["peers", "measure"], resolution=RATIO_RESOLUTION
        )
        .groupBy("peers")
        .agg(*(value_where("median", measure=name).alias(name) for name in measures))
    )

    def get_median(measure: str) -> Column:
        global_median = medians_df.where("peers IS NULL").select(measure).scalar()
        return F.coalesce(measure, global_median)

    return listings.join(broadcast_if_small(medians_df), "peers", "left").select(
        "propiedad_id",
        F.coalesce(covered.cast("double"), total * get_median("covered_share")).alias(
            "m2_cubiertos"
        ),
        F.coalesce(known_age, get_median("age")).alias("antiguedad"),
        covered.isNull().alias("area_was_missing"),
        (age == UNKNOWN_AGE).alias("age_was_missing"),
    )
