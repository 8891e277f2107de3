"""Pre-write steps: defaults, schema and NOT NULL enforcement, clustering and identity values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.sources.tables import Table

# The only implicit cast on write: timestamp_ntz values are interpreted in the session time zone.
_ALLOWED_CASTS = {("timestamp_ntz", "timestamp")}


class SchemaDriftError(ValueError):
    """Raised when the input schema does not match the target table."""


class RequiredColumnError(ValueError):
    """Raised when a required column contains nulls."""


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add missing columns that have a default or are the identity column. Keep explicit nulls."""
    input_columns = set(df.columns)
    return df.withColumns(
        {
            field.name: F.expr(field.default or "NULL").cast(field.data_type)
            for field in table.fields
            if field.name not in input_columns
            and (field.default or field.name == table.identity)
        }
    )


def conform_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select columns in schema order; raise on missing or unknown columns and type mismatches."""
    input_types = dict(df.dtypes)
    errors = [
        f"unknown column {name}" for name in input_types if name not in table.columns
    ]
    for field in table.fields:
        data_type = input_types.get(field.name)
        if data_type is None:
            errors.append(f"missing column {field.name}")
        elif (
            data_type != field.data_type
            and (data_type, field.data_type) not in _ALLOWED_CASTS
        ):
            errors.append(f"{field.name} is {data_type}, not {field.data_type}")
    if errors:
        raise SchemaDriftError(f"{table.name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.data_type}) AS {f.name}" for f in table.fields)
    )


def enforce_not_null(df: DataFrame, table: Table) -> None:
    """Raise if a required column contains nulls, since Parquet tables do not enforce NOT NULL.

    Only required columns that Spark marks as nullable are scanned.
    """
    schema = df.schema
    columns = [f.name for f in table.fields if f.required and schema[f.name].nullable]
    if not columns:
        return
    violations = df.where(" OR ".join(f"{name} IS NULL" for name in columns))
    null_counts = violations.agg(
        *(F.count_if(F.isnull(name)) for name in columns)
    ).first()
    errors = [
        f"{count} nulls in {name}" for name, count in zip(columns, null_counts) if count
    ]
    if errors:
        raise RequiredColumnError(f"{table.name}: {'; '.join(errors)}")


def cluster_rows(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition and sort by the clustering columns to enable Parquet data skipping."""
    if not table.cluster_by:
        return df
    return df.repartitionByRange(*table.cluster_by).sortWithinPartitions(
        *table.cluster_by
    )


def fill_identity(df: DataFrame, table: Table, max_id: int = 0) -> DataFrame:
    """Fill nulls in the identity column with unique IDs greater than ``max_id``.

    Each task generates IDs from its own range. This must be the last step before the write, so
    that a retried task replaces all of its output and cannot produce duplicate IDs.
    """
    if table.identity is None:
        return df
    generated_id = F.monotonically_increasing_id() + (max_id + 1)
    return df.withColumn(table.identity, F.coalesce(table.identity, generated_id))
