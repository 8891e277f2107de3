"""End-to-end CLI tests, from ingesting landing files to running named queries."""

import pytest

from ochava.catalogue import get_named_queries
from ochava.cli import main
from ochava.plans.views import LISTINGS_VIEW, MARKET_VIEW, YIELD_VIEW
from tests.builders import collect_sorted_column, make_csv_line, write_landing_file


def test_load_merge_extract_and_query(spark, tmp_path, capsys):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    for landing_dir in (first_dir, second_dir):
        landing_dir.mkdir()
    write_landing_file(
        first_dir, "a.csv", make_csv_line(moneda="ARS", precio="90000000")
    )
    caba_line = make_csv_line(url="https://ads.example/2", zona="caba")
    write_landing_file(second_dir, "b.csv", caba_line, make_csv_line(moneda="EUR"))
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "the warehouse"),
        "--prefix",
        "cli_",
    ]
    extract_args = ["--extracts", str(tmp_path / "extracts")]
    output_dir = str(tmp_path / "output")

    main(["inspect", "--landing", str(first_dir)])
    main(["setup", *warehouse_args])
    main(
        [
            "watch",
            *warehouse_args,
            "--landing",
            str(first_dir),
            "--rate",
            "1000",
            "--delivery-unit",
            "day",
        ]
    )
    main(
        [
            "refresh",
            *warehouse_args,
            "--landing",
            str(second_dir),
            "--merge",
            "--quarantine",
        ]
    )
    main(["audit", *warehouse_args])
    main(
        [
            "sql",
            *warehouse_args,
            "SELECT sum(precio_usd) FROM cli_semantic.v_propiedades_analytics",
        ]
    )
    main(["extract", *warehouse_args, *extract_args])
    main(["query", "gold_dim_zona", *extract_args, "--output", output_dir])
    main(["query", "approx_distinct_listings", *extract_args])

    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("accepted", "repeated_row_hash", "190000.00")
    )
    assert collect_sorted_column(spark.table("cli_silver.quarantine"), "reason") == [
        "currency"
    ]
    assert collect_sorted_column(spark.read.parquet(output_dir), "partido") == [
        "capital federal",
        "tigre",
    ]


def test_individual_stages_produce_same_views_as_full_refresh(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    write_landing_file(
        landing_dir,
        "a.csv",
        make_csv_line(),
        make_csv_line(url="https://ads.example/2", cochera="tiene"),
    )
    write_landing_file(
        landing_dir, "b.csv", make_csv_line(tipo_de_operacion="alquiler", precio="500")
    )
    refresh_args, staged_args = (
        ["--warehouse", str(tmp_path / prefix), "--prefix", prefix]
        for prefix in ("whole_", "staged_")
    )

    main(["refresh", *refresh_args, "--landing", str(landing_dir)])
    main(["watch", *staged_args, "--landing", str(landing_dir), "--append"])
    main(["silver", *staged_args])
    main(["gold", *staged_args])
    main(["bronze", *staged_args, "--landing", str(landing_dir)])

    for view in (LISTINGS_VIEW, MARKET_VIEW, YIELD_VIEW):
        expected = sorted(spark.table(f"whole_semantic.{view}").collect())
        assert (
            sorted(spark.table(f"staged_semantic.{view}").collect()) == expected != []
        )

    filter_args = ["--operations", "venta", "--no-parking", "--first-day", "2026-03-04"]
    main(
        [
            "dashboard",
            *staged_args,
            *filter_args,
            "--by",
            "partido",
            "--output",
            str(tmp_path / "figures"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "figures")).collect() == [
        ("tigre", 1, 100_000, 2000, 50)
    ]


def test_watch_requires_delivery_unit(capsys):
    with pytest.raises(SystemExit):
        main(["watch", "--warehouse", "unused", "--landing", "unused"])
    assert "--delivery-unit is required" in capsys.readouterr().err


def test_lists_every_query_with_one_line_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)
