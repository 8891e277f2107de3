"""The declared tables of the warehouse."""

from dataclasses import dataclass

from ochava.functions.literals import quote_sql_string
from ochava.functions.parsing import AMOUNT_TYPE
from ochava.rules import COUNTRY, PROVINCE

_NOW = "current_timestamp()"


@dataclass(frozen=True)
class Field:
    """A declared column. ``default`` is a SQL expression for loads that omit the column."""

    name: str
    data_type: str
    comment: str
    required: bool = False
    default: str | None = None

    @property
    def definition(self) -> str:
        """The column as it stands in ``CREATE TABLE``."""
        required = " NOT NULL" if self.required else ""
        default = f" DEFAULT {self.default}" if self.default else ""
        return f"{self.name} {self.data_type}{required}{default} COMMENT {quote_sql_string(self.comment)}"


@dataclass(frozen=True)
class Table:
    """A declared table.

    Attributes:
        cluster_by: Sort order of the stored rows. It ends in the columns that tell rows apart, so
            that a dominant district or day spreads over many tasks and files.
        identity: A column that the load numbers wherever it is omitted or null.
        family: Tables of one family share their version folders, and so can change in one step.
    """

    layer: str
    name: str
    comment: str
    fields: tuple[Field, ...]
    cluster_by: tuple[str, ...] = ()
    identity: str | None = None
    family: str | None = None

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return [field.name for field in self.fields]

    @property
    def data_columns(self) -> list[str]:
        """The columns without the audit ones, whose names start with an underscore."""
        return [name for name in self.columns if not name.startswith("_")]

    @property
    def schema(self) -> str:
        """Names and types in the form that readers take."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


# The fields of a landed CSV record, in file order.
_SOURCE_FIELDS = {
    "id": "Record number given by the crawler; not unique",
    "ubicacion": "Address and locality",
    "precio": "Sale price or monthly rent, in moneda",
    "numero": "Street number",
    "calle": "Street",
    "expensas": "Monthly fees",
    "tipo_de_operacion": "Sale, rent or another kind of deal",
    "moneda": "Currency of the price",
    "ambientes": "Number of rooms",
    "metros_cuadrados_totales": "Total area",
    "metros_cuadrados_cubiertos": "Covered area",
    "orientacion_cardinal": "Compass side",
    "orientacion_inmueble": "Side of the building",
    "piso": "Floor",
    "cochera": "Parking",
    "antiguedad": "Age in years",
    "estado": "Condition",
    "tipo_vendedor": "Kind of seller",
    "url": "Page of the ad",
    "zona": "Free text that names the area",
    "fecha": "Publication date",
    "hora": "Publication time",
}
SOURCE_COLUMNS = tuple(_SOURCE_FIELDS)

_DISTRICT = Field("partido", "string", "District")
_REGION = Field("region", "string", "The capital or a belt of suburbs")
_OPERATION = Field("tipo_operacion", "string", "venta or alquiler")
_PRICE = Field("precio_usd", AMOUNT_TYPE, "Sale price or monthly rent in dollars")
_FEES = Field("expensas_usd", AMOUNT_TYPE, "Monthly fees in dollars; 0 if unknown")
_UNIT_PRICE = Field(
    "precio_por_m2", AMOUNT_TYPE, "Dollars per square metre of total area"
)
_ROOMS = Field("ambientes", "string", "Room label: 1 to 10, 10+ or No Especificado")
_TOTAL_AREA = Field("m2_totales", AMOUNT_TYPE, "Total area in square metres")
_COVERED_AREA = Field("m2_cubiertos", AMOUNT_TYPE, "Covered area in square metres")
_PARKING = Field("cochera", "boolean", "Whether parking is included")
_CONDITION = Field("estado", "string", "Standard condition label")
_URL = Field("url", "string", "Page of the ad")
_SOURCE_FILE = Field("source_file", "string", "Name of the landed file")
_CREATED_AT = Field(
    "_created_at", "timestamp", "When the member was added", default=_NOW
)


def _as_required(field: Field) -> Field:
    return Field(field.name, field.data_type, field.comment, required=True)


BRONZE = Table(
    "bronze",
    "properties_bronze",
    "Listings exactly as they landed, with their lineage",
    (
        *(Field(name, "string", comment) for name, comment in _SOURCE_FIELDS.items()),
        Field(
            "_rescued_data",
            "string",
            "The whole line, if it has too few or too many fields",
        ),
        Field(
            "ingestion_timestamp", "timestamp", "When the row was loaded", default=_NOW
        ),
        _SOURCE_FILE,
    ),
)

REJECTED_FILES = Table(
    "bronze",
    "rejected_files",
    "Landed files that were kept out, for a drifted header or a name that hides them",
    (
        _SOURCE_FILE,
        Field("arrived_at", "timestamp", "When the file landed"),
        Field("line_count", "bigint", "Lines in the file"),
        Field("_checked_at", "timestamp", "When the file was rejected", default=_NOW),
    ),
)

SILVER = Table(
    "silver",
    "propiedades",
    "Valid, typed listings without outliers, one per url and dollar price",
    (
        Field(
            "propiedad_id", "bigint", "Surrogate key; unique and positive, with gaps"
        ),
        _DISTRICT,
        _REGION,
        _OPERATION,
        _PRICE,
        _FEES,
        _ROOMS,
        _TOTAL_AREA,
        _COVERED_AREA,
        Field("antiguedad", "int", "Age in years; 999 if unknown"),
        _PARKING,
        _CONDITION,
        _URL,
        Field("fecha_publicacion", "date", "Latest publication at this price"),
        _UNIT_PRICE,
        Field(
            "_source_table",
            "string",
            "Table that the row was cleaned from",
            default=quote_sql_string(f"{BRONZE.layer}.{BRONZE.name}"),
        ),
        Field(
            "_processing_timestamp",
            "timestamp",
            "When the row last changed",
            default=_NOW,
        ),
    ),
    cluster_by=("tipo_operacion", "region", "partido", "precio_usd", "url"),
    identity="propiedad_id",
)

QUARANTINE = Table(
    "silver",
    "quarantine",
    "Bronze rows that the silver load leaves out",
    (*BRONZE.fields, Field("reason", "string", "The first test that the row fails")),
)

PRICE_HISTORY = Table(
    "silver",
    "price_history",
    "The successive prices of each ad, with their periods of validity",
    (
        _URL,
        Field("version_no", "int", "Place among the prices of the ad, from 1"),
        _PRICE,
        Field("previous_price", AMOUNT_TYPE, "Price of the version before"),
        Field("valid_from", "date", "First day at this price"),
        Field(
            "valid_to", "date", "First day at the next price; null for the current one"
        ),
        Field(
            "days_seen", "bigint", "Days on which the ad was published at this price"
        ),
    ),
)

DIM_ZONE = Table(
    "gold",
    "dim_zona",
    "Districts within their geographic hierarchy",
    (
        Field("zona_id", "bigint", "Surrogate key"),
        _as_required(_DISTRICT),
        _as_required(_REGION),
        Field("ciudad", "string", "CABA or GBA"),
        Field("provincia", "string", "Province", default=quote_sql_string(PROVINCE)),
        Field("pais", "string", "Country", default=quote_sql_string(COUNTRY)),
        _CREATED_AT,
    ),
    family="star",
)

DIM_CALENDAR = Table(
    "gold",
    "dim_tiempo",
    "The days on which listings were published",
    (
        Field("fecha_id", "bigint", "The date as the number yyyyMMdd"),
        Field("fecha", "date", "Date", required=True),
        Field("anio", "int", "Year"),
        Field("mes", "int", "Month, from 1"),
        Field("nombre_mes", "string", "English month name"),
        Field("anio_mes", "string", "Month as yyyy-MM"),
        Field("trimestre", "int", "Quarter, from 1"),
        Field("dia_semana", "string", "English weekday name"),
        Field(
            "es_fin_de_semana", "boolean", "Whether the day is a Saturday or a Sunday"
        ),
        _CREATED_AT,
    ),
    family="star",
)

DIM_OPERATION = Table(
    "gold",
    "dim_tipo_operacion",
    "Kinds of deal",
    (
        Field("tipo_operacion_id", "bigint", "Surrogate key"),
        _as_required(_OPERATION),
        _CREATED_AT,
    ),
    family="star",
)

DIM_FEATURES = Table(
    "gold",
    "dim_caracteristicas",
    "The combinations of condition and parking that occur",
    (
        Field("caracteristicas_id", "bigint", "Surrogate key"),
        _as_required(_CONDITION),
        _as_required(_PARKING),
        _CREATED_AT,
    ),
    family="star",
)

FACT = Table(
    "gold",
    "fact_propiedades",
    "One row of measures per silver listing",
    (
        Field("row_hash", "string", "MD5 of url and dollar price", required=True),
        Field("zona_id", "bigint", "Key of dim_zona"),
        Field("tipo_operacion_id", "bigint", "Key of dim_tipo_operacion"),
        Field("fecha_id", "bigint", "Key of dim_tiempo"),
        Field("caracteristicas_id", "bigint", "Key of dim_caracteristicas"),
        _PRICE,
        _FEES,
        _UNIT_PRICE,
        _TOTAL_AREA,
        _COVERED_AREA,
        _ROOMS,
        _URL,
        Field(
            "_refresh_timestamp", "timestamp", "When the row last changed", default=_NOW
        ),
    ),
    cluster_by=("fecha_id", "zona_id", "row_hash"),
    family="star",
)

AD_SKETCHES = Table(
    "gold",
    "ad_sketches",
    "Mergeable summaries of the ads seen per region and month",
    (
        _REGION,
        Field("anio_mes", "string", "Month of loading as yyyy-MM"),
        Field("row_count", "bigint", "Bronze rows with a url"),
        Field("url_sketch", "binary", "HyperLogLog sketch of their urls"),
    ),
)

STAR_TABLES = (DIM_ZONE, DIM_CALENDAR, DIM_OPERATION, DIM_FEATURES, FACT)
CORE_TABLES = (BRONZE, SILVER, *STAR_TABLES)
