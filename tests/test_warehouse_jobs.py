"""Tests for the batch jobs, from landing file ingestion through to the views."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ochava import CleaningRules, LoadSettings, Warehouse
from ochava.plans import dashboard, gold, incremental, refresh, views
from ochava.plans.bronze import BRONZE_TABLES, load_bronze
from ochava.plans.silver import CLEANED_COLUMNS, build_silver
from ochava.quality.landing_audit import audit_files
from ochava.quality.quarantine import rejected_rows
from ochava.quality.reconciliation import star_integrity
from ochava.sources.conformance import RequiredColumnError
from ochava.sources.files import OwnedFolder
from ochava.sources.landing import HEADER, landing_name, read_numbered_lines
from ochava.sources.scratch import materialize
from ochava.sources.tables import (
    BRONZE,
    DIM_ZONE,
    FACT,
    REJECTED_FILES,
    SILVER,
    STAR_TABLES,
)
from tests.builders import (
    SETTINGS,
    make_bronze_df,
    collect_sorted_column,
    make_csv_line,
    write_landing_file,
    silver_rows,
)
from tests.comparison import assert_same_rows

RULES = CleaningRules()


def _load_bronze(warehouse, landing_dir, windows_files=False):
    warehouse.create(BRONZE_TABLES)
    load_bronze(warehouse, str(landing_dir), windows_files)
    return warehouse.read(BRONZE)


def test_bronze_preserves_raw_records(warehouse, tmp_path):
    # Synthetic lines; some are deliberately truncated or have extra fields.
    quoted_line = make_csv_line(id="1", ubicacion=' "Sur", a\\b ')
    wide_line = make_csv_line(id="3") + "," * 2_500_000
    write_landing_file(
        tmp_path,
        "a b+ñ%20.csv",
        quoted_line,
        "",
        "   ",
        "2,",
        wide_line,
        HEADER,
        quoted_line,
        '4,"broken',
    )

    rows = _load_bronze(warehouse, tmp_path).orderBy("id").collect()

    assert [(row.id, row.ubicacion, row._rescued_data) for row in rows] == [
        ("1", ' "Sur", a\\b ', None),
        ("1", ' "Sur", a\\b ', None),
        ("2", None, "2,"),
        ("3", "Orrifil 120, Belfenal", wide_line),
        ("4", "broken", '4,"broken'),
        ("id", "ubicacion", None),
    ]
    assert {row.source_file for row in rows} == {"a b+ñ%20.csv"}
    assert len({row.ingestion_timestamp for row in rows}) == 1


def test_files_with_header_drift_are_rejected(warehouse, tmp_path):
    write_landing_file(
        tmp_path,
        "windows.csv",
        make_csv_line(hora="10:00") + "\r",
        header=HEADER + "\r",
    )
    write_landing_file(tmp_path, "bare.csv")
    write_landing_file(
        tmp_path, "semicolons.csv", make_csv_line(), header=HEADER.replace(",", ";")
    )
    write_landing_file(tmp_path, "late_header.csv", HEADER, make_csv_line(), header="")
    write_landing_file(tmp_path, "no_header.csv", header=make_csv_line())

    _load_bronze(warehouse, tmp_path)
    reloaded_df = _load_bronze(warehouse, tmp_path, windows_files=True)

    assert reloaded_df.select("source_file", "hora").collect() == [
        ("windows.csv", "10:00")
    ]
    rejected = (
        warehouse.read(REJECTED_FILES).select("source_file", "line_count").collect()
    )
    assert dict(rejected) == {
        "semicolons.csv": 2,
        "late_header.csv": 3,
        "no_header.csv": 1,
    }


@pytest.mark.parametrize("windows_files", [False, True])
def test_load_and_audit_accept_same_headers(spark, warehouse, tmp_path, windows_files):
    headers = {
        "exact.csv": HEADER,
        "mark.csv": f"\ufeff{HEADER}",
        "return.csv": f"{HEADER}\r",
    }
    for name, header in (headers | {"padded.csv": f"{HEADER} "}).items():
        write_landing_file(tmp_path, name, make_csv_line(), header=header)

    audit_df = audit_files(read_numbered_lines(spark, str(tmp_path), windows_files))

    expected = list(headers) if windows_files else ["exact.csv"]
    assert (
        collect_sorted_column(audit_df.where("status = 'accepted'"), "file_name")
        == expected
    )
    assert (
        collect_sorted_column(
            _load_bronze(warehouse, tmp_path, windows_files), "source_file"
        )
        == expected
    )


def test_files_with_special_names_are_loaded_or_reported(warehouse, tmp_path):
    names_to_escape = [
        "_b.csv",
        ".c.csv",
        "d/e:ñ +%41.csv",
        "escaped-f.csv",
        "g._COPYING_",
    ]
    for name in [
        *map(landing_name, names_to_escape),
        "T10:00.csv",
        "_hidden.csv",
        "_SUCCESS",
    ]:
        write_landing_file(tmp_path, name, make_csv_line())

    assert collect_sorted_column(
        _load_bronze(warehouse, tmp_path), "source_file"
    ) == sorted([*names_to_escape, "T10:00.csv"])
    assert collect_sorted_column(warehouse.read(REJECTED_FILES), "source_file") == [
        "_hidden.csv"
    ]


def test_header_validation_uses_first_line_regardless_of_splits(
    warehouse, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    write_landing_file(tmp_path, "good.csv", *[make_csv_line(), HEADER] * 15)
    write_landing_file(tmp_path, "bad.csv", *[HEADER] * 15, header="oops")
    assert (
        collect_sorted_column(_load_bronze(warehouse, tmp_path), "id")
        == ["1"] * 15 + ["id"] * 15
    )


def test_lines_are_numbered_across_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 100, "spark.sql.files.openCostInBytes": 0}
    )
    for name, line_count in {"long.csv": 300, "short.csv": 3, "shorter.csv": 2}.items():
        write_landing_file(
            tmp_path, name, *map(str, range(2, line_count + 1)), header="1"
        )
    lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 305 and all(row.line_text == str(row.line_no) for row in lines)


def test_silver_deduplicates_to_latest_row_per_url_and_price(spark):
    bronze_df = make_bronze_df(
        spark,
        {"id": "1", "fecha": "2026-01-01", "antiguedad": "1"},
        {"id": "9", "antiguedad": "2"},
        {"id": "10", "antiguedad": "4"},
        {"id": "10", "antiguedad": "3"},
        {"id": None, "antiguedad": "0"},
        *[{"precio": "90000", "antiguedad": "7"}] * 2,
    )
    silver_df = build_silver(bronze_df, RULES, SETTINGS)
    assert dict(silver_df.select("precio_usd", "antiguedad").collect()) == {
        100_000: 3,
        90_000: 7,
    }

    rejected_df = rejected_rows(materialize(bronze_df), RULES, SETTINGS)
    assert rejected_df.columns == [*bronze_df.columns, "reason"]
    assert collect_sorted_column(rejected_df, "antiguedad") == ["0", "1", "2", "4", "7"]


def test_silver_uses_configured_exchange_rate_and_run_date(spark):
    bronze_df = make_bronze_df(
        spark, {"moneda": "ARS", "precio": "100050", "fecha": "ayer"}
    )
    (row,) = build_silver(
        bronze_df, RULES, LoadSettings(1000.5, date(2030, 1, 2))
    ).collect()
    assert (row.precio_usd, row.precio_por_m2, row.fecha_publicacion) == (
        100,
        2,
        date(2030, 1, 2),
    )


def test_null_region_fails_star_load_before_fact_write(spark, warehouse):
    warehouse.create(STAR_TABLES)
    with pytest.raises(RequiredColumnError):
        gold.load_star(warehouse, silver_rows(spark, {"region": None}))
    assert warehouse.read(DIM_ZONE).isEmpty() and warehouse.read(FACT).isEmpty()


def test_star_integrity_detects_orphans_and_duplicates(spark):
    silver_df = silver_rows(
        spark, {}, {"partido": "pilar"}, {"fecha_publicacion": None}
    )
    warehouse = gold.build_temporary_star(silver_df)
    warehouse.overwrite(DIM_ZONE, warehouse.read(DIM_ZONE).where("partido = 'tigre'"))
    warehouse.overwrite(FACT, warehouse.read(FACT).union(warehouse.read(FACT)))

    assert dict(star_integrity(warehouse, silver_df).collect()) == {
        "silver_rows": 3,
        "fact_rows": 6,
        "view_rows": 2,
        "repeated_row_hash": 3,
        "unresolved_zona": 2,
        "unresolved_tipo_operacion": 0,
        "unresolved_fecha": 2,
        "unresolved_caracteristicas": 0,
    }


def test_gross_yield_requires_rentals_and_nonzero_sale_price(spark):
    rent = {"tipo_operacion": "alquiler", "precio_usd": 500}
    zero_price = {"partido": "pilar", "precio_usd": 0}
    listings_df = silver_rows(
        spark,
        {},
        rent,
        rent | {"precio_usd": 500.01},
        {"partido": "merlo"},
        zero_price,
        rent | zero_price,
    )
    assert views.gross_yield(listings_df).drop("region").orderBy(
        "partido"
    ).collect() == [
        ("pilar", 0.0, 0.0, None),
        ("tigre", 100_000.0, 500.01, 6.0),
    ]


@pytest.mark.parametrize(
    "cheap, sign, mean",
    [(10_001, 1, 100.0), (10_000, 1, 100.01), (10_000, -1, -100.01)],
)
def test_market_means_are_rounded_once(spark, cheap, sign, mean):
    replicated_df = silver_rows(spark, {}).withColumn(
        "n", F.expr(f"explode(sequence(-{cheap}, 9999))")
    )
    amount = F.expr(f"CAST({sign} * if(n < 0, 100.00, 100.01) AS decimal(15,2))")
    listings_df = replicated_df.withColumns(
        dict.fromkeys(["precio_usd", "precio_por_m2", "m2_totales"], amount)
    )
    row = views.market_by_zone(listings_df).first()
    assert (
        row.precio_promedio_usd == row.precio_m2_promedio_usd == row.m2_promedio == mean
    )


def test_every_dashboard_filter_is_optional(spark):
    overrides = {
        "ambientes": "3",
        "estado": None,
        "fecha_publicacion": date(2025, 3, 5),
    }
    warehouse = gold.build_temporary_star(
        silver_rows(spark, {}, {"cochera": True}, overrides)
    )
    cases = [
        (dashboard.Selection(), 3),
        (dashboard.Selection(parking=False), 2),
        (dashboard.Selection(rooms=["3"], conditions=["No Especificado"]), 1),
        (dashboard.Selection(first_day=date(2025, 3, 5)), 1),
        (dashboard.Selection(last_day=date(2025, 3, 4)), 2),
        (dashboard.Selection(regions=[]), 0),
    ]
    for selection, expected in cases:
        kpis_df = dashboard.market_kpis(
            dashboard.selected_listings(warehouse, selection)
        )
        assert kpis_df.first().total_publicaciones == expected


def test_failed_refresh_preserves_star_tables_until_rerun(
    spark, warehouse, tmp_path, monkeypatch
):
    write_landing_file(tmp_path, "first.csv", make_csv_line())
    refresh.refresh_warehouse(warehouse, str(tmp_path), RULES, SETTINGS)
    write_landing_file(
        tmp_path, "second.csv", make_csv_line(url="https://ads.example/2", zona="caba")
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gold, "build_fact", lambda *_: 1 / 0)
        refresh.refresh_warehouse(warehouse, str(tmp_path), RULES, SETTINGS)
    assert warehouse.read(FACT).count() == 1
    assert collect_sorted_column(
        warehouse.read_view(views.LISTINGS_VIEW), "partido"
    ) == ["tigre"]

    restarted = Warehouse(spark, warehouse.root, f"{warehouse.prefix}restarted_")
    refresh.refresh_warehouse(restarted, str(tmp_path), RULES, SETTINGS)
    view = restarted.view_name(views.MARKET_VIEW)
    market_df = spark.sql(f"SELECT partido, total_publicaciones FROM {view}")
    assert dict(market_df.collect()) == {"capital federal": 1, "tigre": 1}


@pytest.mark.parametrize(
    "renames, districts", [(4, ["tigre"]), (5, ["tigre"]), (6, ["escobar", "tigre"])]
)
def test_interrupted_commit_leaves_star_tables_consistent(
    spark, monkeypatch, renames, districts
):
    warehouse = gold.build_temporary_star(silver_rows(spark, {}))
    original_move_to = OwnedFolder.move_to
    completed_moves = []

    def move_with_interrupt(folder, path):
        completed_moves.append(original_move_to(folder, path))
        if len(completed_moves) == renames:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(OwnedFolder, "move_to", move_with_interrupt)
        gold.load_star(warehouse, silver_rows(spark, {}, {"partido": "escobar"}))

    refresh.register_in_catalog(warehouse)
    assert (
        collect_sorted_column(warehouse.read_view(views.LISTINGS_VIEW), "partido")
        == districts
    )


def test_star_build_scans_silver_three_times(spark):
    silver_df = silver_rows(spark, {}, {})
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    gold.build_temporary_star(silver_df.mapInArrow(count_rows, silver_df.schema))
    assert rows_read.value == 3 * 2


def test_initialize_preserves_bronze_and_resets_silver_and_gold(spark, warehouse):
    refresh.initialize_warehouse(warehouse)
    warehouse.overwrite(BRONZE, make_bronze_df(spark, {}))
    warehouse.overwrite(SILVER, silver_rows(spark, {}))
    spark.range(1).createOrReplaceTempView("not_a_table")

    refresh.initialize_warehouse(warehouse)

    inventory = refresh.layer_inventory(warehouse).collect()
    assert [(row.capa, row.registros) for row in inventory] == [
        ("BRONZE", 1),
        *[("GOLD", 0)] * 5,
        ("SILVER", 0),
    ]


def test_insert_only_merge_does_not_rewrite_existing_files(spark):
    warehouse = gold.build_temporary_star(silver_rows(spark, {}, {}))
    existing_files = set(warehouse.read(FACT).inputFiles())
    incremental.merge_into_star(
        warehouse, silver_rows(spark, {"url": "https://ads.example/new"})
    )
    fact_df = warehouse.read(FACT)
    assert existing_files < set(fact_df.inputFiles()) and fact_df.count() == 3


def test_merges_preserve_surrogate_keys_and_are_idempotent(spark):
    existing_df = silver_rows(spark, {}, {}, {"propiedad_id": 40})
    updated_listing = {"fecha_publicacion": date(2025, 6, 1), "m2_totales": 55}
    new_listing = {"url": "https://ads.example/new", "partido": "escobar"}
    incoming_df = silver_rows(
        spark, updated_listing, {"m2_totales": 99}, new_listing
    ).select(*CLEANED_COLUMNS)
    warehouse = gold.build_temporary_star(existing_df)
    warehouse.create([SILVER])
    warehouse.overwrite(SILVER, existing_df)

    merge = incremental.merge_into_silver(warehouse, incoming_df)
    incremental.merge_into_star(warehouse, incoming_df)

    capped_id = F.least("propiedad_id", F.lit(41))
    merged_df = warehouse.read(SILVER).select(capped_id, "m2_totales", merge.action())
    assert sorted(merged_df.collect()) == [
        (1, 55, "updated"),
        (2, 50, "kept"),
        (40, 50, "kept"),
        (41, 50, "inserted"),
    ]
    zone_ids = dict(warehouse.read(DIM_ZONE).select("partido", "zona_id").collect())
    assert zone_ids == {"tigre": 1, "escobar": 2}
    assert collect_sorted_column(views.denormalize_star(warehouse), "m2_totales") == [
        50,
        50,
        50,
        Decimal(55),
    ]

    rows_after_first_merge = {
        table: warehouse.read(table).collect() for table in (SILVER, *STAR_TABLES)
    }
    incremental.merge_into_silver(warehouse, incoming_df)
    incremental.merge_into_star(warehouse, incoming_df)
    for table, rows in rows_after_first_merge.items():
        assert_same_rows(warehouse.read(table).collect(), rows)
