"""Tests for model accuracy on the holdout set and for data leakage into training."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ochava import CleaningRules
from ochava.learning import condition, districts, forecast, prices, queries, segments
from ochava.learning.holdout import is_held_out
from ochava.market.trends import monthly_medians
from ochava.sources.extracts import read_bronze, read_silver
from tests.builders import make_bronze_df, collect_sorted_column, silver_rows


@pytest.fixture
def silver(spark, medium_dir):
    return read_silver(spark, medium_dir)


def _mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted / actual.astype(float))).mean()


def _replace_where(df, column: str, predicate, value):
    return df.withColumn(
        column, F.when(predicate, F.lit(value)).otherwise(F.col(column))
    )


def _collect_predictions(df, column: str) -> dict:
    return dict(df.select("propiedad_id", column).collect())


@pytest.mark.parametrize(
    "model, operation, predicted",
    [
        (prices.sale_prices, "venta", "predicted_usd"),
        (prices.rent_yields, "alquiler", "predicted_rent"),
    ],
)
def test_price_models_beat_median_baseline_without_leakage(
    silver, model, operation, predicted
):
    is_target_operation = F.col("tipo_operacion") == operation
    result = model(silver)
    scored = result.join(
        silver.where(is_target_operation), "propiedad_id", "left_semi"
    ).toPandas()
    held_out = scored[scored.held_out]
    train_median = scored[~scored.held_out].precio_usd.median()
    baseline_error = _mean_absolute_log_error(train_median, held_out.precio_usd)
    assert (
        _mean_absolute_log_error(held_out[predicted], held_out.precio_usd)
        <= 0.6 * baseline_error
    )

    perturbed = model(
        _replace_where(
            silver, "precio_usd", is_held_out("url") | ~is_target_operation, 1
        )
    )
    assert _collect_predictions(perturbed, predicted) == pytest.approx(
        _collect_predictions(result, predicted)
    )


def test_prices_are_finite_for_unseen_and_missing_features(spark):
    train_df = silver_rows(spark, {}, {"m2_totales": 100, "precio_usd": 200_000})
    model = prices.PriceModel.fit(train_df)
    null_features = dict.fromkeys(["partido", "estado", "cochera", "fecha_publicacion"])
    edge_cases_df = silver_rows(
        spark,
        null_features,
        {"partido": "new", "m2_totales": 0},
        {"m2_totales": 10**12},
    )
    assert all(
        100_000 <= price <= 200_000
        for price in collect_sorted_column(model.predict(edge_cases_df, "usd"), "usd")
    )


def test_predicted_rents_are_null_without_rental_listings(spark):
    assert collect_sorted_column(
        prices.rent_yields(silver_rows(spark, {}, {})), "predicted_rent"
    ) == [None, None]


def test_condition_model_beats_majority_class_baseline_without_leakage(silver):
    result = condition.predict_conditions(silver)
    labelled = result.where("known_estado IS NOT NULL").toPandas()
    held_out = labelled[labelled.held_out]
    majority_class = labelled[~labelled.held_out].known_estado.mode()[0]
    accuracy = (held_out.predicted_estado == held_out.known_estado).mean()
    assert accuracy >= (held_out.known_estado == majority_class).mean() + 0.15

    perturbed = condition.predict_conditions(
        _replace_where(silver, "estado", is_held_out("url"), "Ruina")
    )
    assert _collect_predictions(perturbed, "predicted_estado") == _collect_predictions(
        result, "predicted_estado"
    )


@pytest.mark.parametrize(
    "stated, predicted", [("Bueno", "Bueno"), ("No Especificado", None)]
)
def test_condition_model_handles_single_class_or_no_labels(spark, stated, predicted):
    listings = silver_rows(spark, *[{"estado": stated}] * 5, {"estado": None})
    assert (
        collect_sorted_column(
            condition.predict_conditions(listings), "predicted_estado"
        )
        == [predicted] * 6
    )


def test_district_model_accuracy_on_held_out_addresses(spark, medium_dir):
    addresses = queries.learned_district(spark, medium_dir).toPandas()
    held_out = addresses[addresses.held_out].dropna(subset="known_partido")
    assert addresses.predicted_partido.notna().all()
    assert (held_out.predicted_partido == held_out.known_partido).mean() >= 0.85


def test_district_model_uses_locality_regardless_of_case_or_address_length(spark):
    localities = {"Ñantalén": "tigre", "Villa Ñantalén": "merlo", "Emazal": "merlo"}
    labelled = [
        {"ubicacion": f"Orrifil {street_number}, {locality}", "zona": zone}
        for street_number in range(20)
        for locality, zone in localities.items()
    ]
    expected = {
        "x 1, ñantalén": "tigre",
        "X 1, ÑANTALÉN": "tigre",
        "x 1, Villa Ñantalén": "merlo",
        "luminoso " * 3000 + ", Ñantalén": "tigre",
        "": "merlo",
    }
    ambiguous = [
        {"ubicacion": address, "zona": zone}
        for address in expected
        for zone in ("caba", "pilar")
    ]
    bronze = make_bronze_df(spark, *labelled, *ambiguous, {"ubicacion": None})

    result = districts.predict_districts(bronze, CleaningRules().zones)

    unlabelled_df = result.where("known_partido IS NULL")
    assert (
        dict(unlabelled_df.select("ubicacion", "predicted_partido").collect())
        == expected
    )


def test_suggestions_recover_removed_zone_rule(spark, medium_dir):
    remaining_rules = [
        rule for rule in CleaningRules().zones if rule.zone_pattern != "%caba%"
    ]
    suggestions = districts.suggest_zone_districts(
        read_bronze(spark, medium_dir), remaining_rules
    )
    by_zone = {row.zona: row for row in suggestions.collect()}
    assert by_zone["caba"].suggested_partido == "capital federal"
    assert by_zone["morón, gba oeste"].suggested_partido == "moron"
    assert by_zone["caba"].agreement > 0.95 and by_zone["zona sur"].agreement < 0.5


def test_segments_converge_with_low_within_cluster_variance(silver):
    sales = segments.assign_market_segments(silver).toPandas()
    log_features = np.log(sales[["m2_totales", "precio_por_m2"]].astype(float))
    points = (log_features - log_features.mean()) / log_features.std()
    centroids = points.groupby(sales.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == sales.segment).mean() >= 0.95
    assert (
        squared_distances[sales.index, sales.segment].sum()
        <= 0.28 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    "areas, used",
    [
        ([50] * 500 + [50.01, 50.02, 50.03, 50.04, 9000], 6),
        ([50, 50, 80], 2),
        ([50], 1),
    ],
)
def test_segment_count_matches_distinct_points_up_to_k(spark, areas, used):
    result = segments.assign_market_segments(
        silver_rows(spark, *({"m2_totales": area} for area in areas))
    )
    assert len(set(collect_sorted_column(result, "segment"))) == used


def test_forecasts_beat_last_month_baseline_without_lookahead(silver):
    market_keys = ["partido", "tipo_operacion"]
    start = date(2025, 10, 1)
    history = monthly_medians(silver, market_keys).where(F.col("month") < start)
    latest = history.groupBy(*market_keys).agg(
        F.max_by("median_price_m2", "month").alias("latest")
    )

    def collect_forecasts(listings):
        joined = forecast.forecast_prices(listings, start).join(latest, market_keys)
        return joined.orderBy(*market_keys, "anio_mes").toPandas()

    result = collect_forecasts(silver)
    actual = result.actual_price_m2
    assert len(result) == 3 * latest.count() and (result.forecast_price_m2 > 0).all()
    assert _mean_absolute_log_error(
        result.forecast_price_m2, actual
    ) < _mean_absolute_log_error(result.latest, actual)

    perturbed = collect_forecasts(
        _replace_where(silver, "precio_por_m2", F.col("fecha_publicacion") >= start, 1)
    )
    assert list(perturbed.forecast_price_m2) == pytest.approx(
        list(result.forecast_price_m2)
    )
