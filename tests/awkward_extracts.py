"""Synthetic edge-case extracts with deliberate ties, malformed values, nulls and hot keys.

Values are sampled from small pools so that rows collide on every key and hit every boundary.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ochava import CleaningRules
from ochava.sources.landing import HEADER
from tests.builders import (
    BRONZE_SCHEMA,
    CLEAN_LISTING,
    SILVER_SCHEMA,
    make_arrow_table,
    make_csv_line,
)

HOT_URL = "https://ads.example/hot"

RAW_VALUES = {
    "id": ["1", "2", "10", "", None],
    "ubicacion": [
        "Orrifil 1, Belfenal",
        "ORRIFIL 1, BELFENAL",
        'a "b", c',
        "12",
        "",
        None,
    ],
    "precio": [
        *["1000", "1000.0", "1520000", "760", "2280", "98e3", " 1200\t", "1.005"] * 3
    ]
    + [
        "7.6",
        "7.59",
        "0.001",
        "0",
        "-5",
        "+.5e1",
        "NaN",
        "1,5",
        "12d",
        "1e14",
        "",
        None,
    ],
    "numero": [
        *["120", "120.0", "1.2e2", "121"] * 3,
        "0",
        "12.5",
        "100000",
        "s/n",
        None,
    ],
    "calle": [
        "Orrifil",
        " ORRIFIL",
        "Orifil",
        "Orrfiil",
        "Ñandú",
        "Nandu",
        "ñandú",
        "ab",
        "c",
    ]
    + ["🏠a", "Sin calle", " ", None],
    "expensas": ["76000", "50", "0", "-1", "n/a", None],
    "tipo_de_operacion": [*["venta", "alquiler"] * 8, "Venta", "venta ", "", None],
    "moneda": [
        *["USD", "ARS"] * 6,
        "Dolares",
        "pesos",
        "dollars",
        "U$S",
        "dólares",
        None,
    ],
    "ambientes": [
        *["2"] * 6,
        " 3 ",
        "2.5",
        "9.6",
        "10",
        "20",
        "20.1",
        "0.9",
        "1e0",
        "mono",
        None,
    ],
    "metros_cuadrados_totales": [*["50", "51", "51.01", "50.004", "45.125"] * 4]
    + ["0", "-1", "1000", "45,5", "9" * 17, None],
    "metros_cuadrados_cubiertos": ["40", "41.5", "0", "-1", "s/d", None],
    "piso": [None, "", " ", "PB", "pb"],
    "cochera": ["tiene", "Tiene", "1", "1.0", "TRUE", None],
    "antiguedad": ["0", "150", "151", "+5", "-0", " 7", "5.0", "1e1", None],
    "estado": ["PREMIUM", "reciclado", " bueno", "estándar", "", None],
    "url": [*[HOT_URL] * 30, *(f"https://ads.example/{n}" for n in range(60))]
    + ["httpsé", "https🏠", "http://ads.example/1", " https://ads.example/1", None],
    "zona": [
        "CABA",
        " caba ",
        "cabanas-pilar-norte",
        "castelar-oeste",
        "Morón",
        "san\nisidro",
    ]
    + ["a_b", "axb", "a\\b", "it's", "sin zona", "", None],
    "fecha": [
        str(date(2026, 1, 1) + timedelta(days))
        for days in (0, 1, 30, 31, 61, 62, 93, 124)
    ]
    + [
        "2026",
        "2026-3",
        " 2026-3-4 ",
        "2026-03-04T10:00",
        "2026-03 10:00",
        "2026-02-30",
    ]
    + ["12026-01-01", "1970-01-01", "2062-01-01", "04/03/2026", None],
    "_rescued_data": [None] * 9 + ["1,cut"],
    "ingestion_timestamp": [
        datetime(2026, 1, 5, 3) + timedelta(d) for d in (0, 7, 35, 64, 92, 99)
    ],
    "source_file": ["a.csv", "b.csv"],
}

CLEAN_VALUES = {
    "partido": [*["capital federal"] * 5, "tigre", "Tigre", "no especifica", "", None],
    "region": ["capital federal", "gba zona norte", "no especifica"],
    "tipo_operacion": [*["venta", "alquiler"] * 4, "permuta", None],
    "precio_usd": [-50.01, 0, 0.01, 500, 500.01, 1000, 10_000, 98_000, 100_000.01],
    "expensas_usd": [0, -1, 50, 50.01, 500, 76_000],
    "ambientes": ["2", "2", "2", "10+"],
    "m2_totales": [-1, 0, 39.99, 40, 49, 50, 50, 51, 60, 60.01],
    "m2_cubiertos": [None, None, 0, 40, 70],
    "antiguedad": [999, 0, 5, 30],
    "cochera": [True, False, None],
    "estado": ["Bueno", "Excelente", "No Especificado", None],
    "url": [*[HOT_URL] * 100, *(f"https://ads.example/{n}" for n in range(200))],
    "fecha_publicacion": [None]
    + [
        date(2024, 7, 1) + timedelta(days)
        for days in (0, 1, 29, 30, 31, 92, 183, 365, 366, 548)
    ],
    "precio_por_m2": [None, 0, 10, 10.01, 20, 1000, 2000, 2000.01, 2000.02, 4000],
}

EXTRA_ZONE_RULES = [
    (-3, "partido", "a_b", "underscore"),
    (-2, "partido", "%\\%", "backslash"),
    (-1, "region", "it's", "l'apostrophe"),
    (0, "partido", "sin zona", "no especifica"),
]

QUOTES = [
    (date(2026, 1, 2), datetime(2026, 1, 2, 18), 1500),
    (date(2026, 1, 2), datetime(2026, 1, 3, 9), 1400),
    (date(2026, 1, 2), datetime(2026, 1, 3, 9), 1450.25),
    (date(2026, 1, 2), datetime(2026, 1, 4, 9), 0),
    (date(2026, 2, 1), datetime(2026, 2, 1, 18), None),
    (date(2026, 3, 4), datetime(2026, 3, 4, 18), 0.01),
]

CSV_FILES = {
    "good.csv": [
        HEADER,
        make_csv_line(),
        "",
        "  ",
        "\t",
        HEADER,
        "1,cut",
        make_csv_line() + ",wide",
    ],
    "copy.csv": [HEADER, make_csv_line(), make_csv_line(id="2")],
    "Copy.csv": [HEADER, make_csv_line(), make_csv_line(id="2")],
    "shuffled.csv": [HEADER, make_csv_line(id="2"), make_csv_line()],
    "reordered.csv": [",".join(reversed(HEADER.split(","))), make_csv_line()],
    "doubled.csv": [HEADER + ",id,x,x,", make_csv_line()],
    "bare.csv": [HEADER],
}


def _sample_rows(value_pools: dict, n_rows: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    return [
        {name: rng.choice(pool) for name, pool in value_pools.items()}
        for _ in range(n_rows)
    ]


def write_edge_case_extracts(output_dir: Path, rows: int = 900, seed: int = 7) -> None:
    """Write all extracts as Parquet. With ``rows=0``, only the rule tables are populated."""
    bronze = _sample_rows(RAW_VALUES, rows, seed)
    redelivered = [
        row | {"ingestion_timestamp": datetime(2026, 2, 9, 3)} for row in bronze[:90]
    ]
    bronze += bronze[:60] + redelivered
    deduplicated = {
        (row["url"], row["precio_usd"]): row
        for row in _sample_rows(CLEAN_VALUES, rows, seed)
    }
    silver = [
        CLEAN_LISTING | row | {"propiedad_id": 3 * i + 1}
        for i, row in enumerate(deduplicated.values())
    ]
    arrived_at = datetime(2026, 2, 1)
    lines = [
        (name, line_no, arrived_at, line)
        for name, content in CSV_FILES.items()
        for line_no, line in enumerate(content, start=1)
    ] + [("headless.csv", 2, arrived_at, HEADER)]

    rules = CleaningRules()
    tables = {
        "properties_bronze": (bronze, BRONZE_SCHEMA),
        "propiedades": (silver, SILVER_SCHEMA),
        "landing_lines": (
            lines[:rows],
            "file_name string, line_no bigint, arrived_at timestamp_ntz, line_text string",
        ),
        "fx_rates": (
            QUOTES[:rows],
            "rate_date date, published_at timestamp_ntz, ars_per_usd decimal(15,2)",
        ),
        "zone_rules": (
            [*rules.zones, *EXTRA_ZONE_RULES],
            "match_order bigint, target_column string, zone_pattern string, zone_label string",
        ),
        "estado_synonyms": (rules.conditions.items(), "spelling string, estado string"),
    }
    for name, (records, schema) in tables.items():
        pq.write_table(
            make_arrow_table(records, schema), output_dir / f"{name}.parquet"
        )
