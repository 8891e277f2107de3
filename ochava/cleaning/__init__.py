"""Cleaning beyond the silver load: daily FX rates, per-segment outliers, repair and imputation."""
