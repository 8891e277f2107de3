"""Builders for small test inputs. All listings, streets and hosts are fictional."""

import csv
import io
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ochava.settings import LoadSettings
from ochava.sources.landing import HEADER
from ochava.sources.tables import BRONZE, SILVER, SOURCE_COLUMNS

SETTINGS = LoadSettings(run_date=date(2026, 7, 1))
BRONZE_SCHEMA, SILVER_SCHEMA = (
    table.schema.replace(" timestamp", " timestamp_ntz") for table in (BRONZE, SILVER)
)

RAW_LISTING = {
    "id": "1",
    "ubicacion": "Orrifil 120, Belfenal",
    "precio": "100000",
    "numero": "120",
    "calle": "Orrifil",
    "tipo_de_operacion": "venta",
    "moneda": "USD",
    "ambientes": "2",
    "metros_cuadrados_totales": "50",
    "url": "https://ads.example/1",
    "zona": "gba-norte-tigre",
    "fecha": "2026-03-04",
    "ingestion_timestamp": datetime(2026, 3, 9, 3),
    "source_file": "a.csv",
}

CLEAN_LISTING = {
    "partido": "tigre",
    "region": "gba zona norte",
    "tipo_operacion": "venta",
    "precio_usd": 100_000,
    "expensas_usd": 0,
    "ambientes": "2",
    "m2_totales": 50,
    "antiguedad": 10,
    "cochera": False,
    "estado": "Bueno",
    "fecha_publicacion": date(2025, 3, 4),
    "precio_por_m2": 2000,
    "_source_table": "bronze.properties_bronze",
    "_processing_timestamp": datetime(2025, 12, 31),
}


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Decimal columns accept ints and floats."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    records = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in (
                row.items() if isinstance(row, dict) else zip(arrow_schema.names, row)
            )
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bronze_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a bronze DataFrame by applying each dict of overrides to a valid raw listing."""
    return make_df(
        spark, [RAW_LISTING | override for override in overrides], BRONZE_SCHEMA
    )


def silver_rows(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a silver DataFrame with one listing per dict of overrides, with unique IDs and URLs."""
    rows = [
        CLEAN_LISTING
        | {"propiedad_id": i, "url": f"https://ads.example/{i}"}
        | override
        for i, override in enumerate(overrides, start=1)
    ]
    return make_df(spark, rows, SILVER_SCHEMA)


def make_csv_line(**overrides) -> str:
    """Serialize a valid raw listing as a CSV line, applying any overrides."""
    listing = RAW_LISTING | overrides
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        listing.get(name) for name in SOURCE_COLUMNS
    )
    return buffer.getvalue()


def write_landing_file(
    landing_dir: Path, name: str, *lines: str, header: str = HEADER, day: int = 1
) -> None:
    """Write a landing CSV file with its modification time set to ``day`` days after 2026-01-01."""
    path = landing_dir / name
    path.write_text(
        "".join(f"{line}\n" for line in (header, *lines)), "utf-8", newline=""
    )
    arrived_at = datetime(2026, 1, 1).timestamp() + day * 86_400
    os.utime(path, (arrived_at, arrived_at))


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect the values of a column in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]
