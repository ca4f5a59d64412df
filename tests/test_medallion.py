"""Tests for the CSV-to-gold medallion pipeline, its configuration, resume support and CLI."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from ordermart import cli
from ordermart.errors import ConfigError, TableError
from ordermart.jobs import discover_jobs, parse_options
from ordermart.operators.categories import categorical_columns
from ordermart.operators.columns import money_as_double
from ordermart.plans import medallion
from ordermart.plans.bronze import parse_timestamps
from ordermart.plans.config import JobConfig, Layout, load_config
from ordermart.plans.gold import gold_table
from ordermart.plans.medallion import CsvExports, load_bronze, run_medallion
from ordermart.quality.reconciliation import payment_reconciliation
from ordermart.sources import schemas
from tests.support import assert_rows_equal, list_data_files, to_sorted_rows
from tests.tables import write_csv_exports, write_tables
from tests.test_gold import SAMPLE_TABLES

SETTINGS = {
    "paths": {
        "input_folder": "in",
        "output_folder": "out",
        "bronze_layer": "b",
        "silver_layer": "s",
        "gold_layer": "g",
    },
    "files": ["acme_orders_dataset.csv", "acme_sellers_dataset.csv", "names.csv"],
    "partition_columns": ["customer_state"],
}


@pytest.fixture
def config(tmp_path):
    files = write_csv_exports(tmp_path / "in", SAMPLE_TABLES)
    return JobConfig(str(tmp_path / "in"), files, Layout(str(tmp_path / "out")))


def test_config_parses_settings_and_infers_file_prefix():
    config = JobConfig.from_mapping(SETTINGS)
    assert config.layout == Layout("out", "b", "s", "g", ("customer_state",))
    assert config.layout.silver("data_orders") == "out/s/data_orders_silver.parquet"
    assert config.layout.gold == "out/g/big_table_gold.parquet"
    assert config.file_prefix == "acme_"
    assert JobConfig.from_mapping({**SETTINGS, "file_prefix": ""}).file_prefix == ""


@pytest.mark.parametrize(
    "settings", [None, {**SETTINGS, "paths": {}}, {**SETTINGS, "files": "one.csv"}]
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ConfigError):
        JobConfig.from_mapping(settings)


def test_default_config_lists_all_exports(spark):
    pytest.importorskip("yaml")
    default_path = cli.parse_arguments([]).config_file
    config = load_config(str(Path(__file__).parent.parent / default_path))
    assert set(CsvExports(spark, config).paths) == set(schemas.EXPORTS)


def test_cli_builds_layers_and_runs_job_on_bronze(
    spark, config, tmp_path, monkeypatch, capsys
):
    yaml = pytest.importorskip("yaml")
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    folders = {"input_folder": config.input_folder, "output_folder": str(tmp_path)}
    settings = {
        **SETTINGS,
        "paths": SETTINGS["paths"] | folders,
        "files": list(config.files),
    }
    (tmp_path / "job.yaml").write_text(yaml.safe_dump(settings))

    assert cli.main(["--config_file", str(tmp_path / "job.yaml")]) == 0
    assert "order_approved_at: timestamp_ntz" in capsys.readouterr().out
    assert len(list((tmp_path / "s").glob("data_*_silver.parquet"))) == 8

    bronze_args = ["--data", str(tmp_path / "b"), "--output", str(tmp_path)]
    assert cli.main(["run", "payment_reconciliation", *bronze_args]) == 0
    result = spark.read.parquet(
        str(tmp_path / "results" / "payment_reconciliation.parquet")
    )
    raw_path = write_tables(tmp_path / "raw", SAMPLE_TABLES)
    assert_rows_equal(result, to_sorted_rows(payment_reconciliation(spark, raw_path)))


def test_cli_lists_jobs_and_fails_on_missing_config(capsys, tmp_path):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    assert cli.main(["--config_file", str(tmp_path / "absent.yaml")]) == 1


def test_job_option_types_are_inferred_from_defaults():
    jobs = discover_jobs()
    date_options = parse_options(
        jobs["late_delivery_model"], ["scoring_start=2018-07-01"]
    )
    assert date_options == {"scoring_start": date(2018, 7, 1)}
    country_options = parse_options(jobs["country_unified_items"], ["countries=XA,XB"])
    assert country_options == {"countries": ["XA", "XB"]}
    for invalid_option in ("top=many", "bottom=3"):
        with pytest.raises(ConfigError):
            parse_options(jobs["top_products_by_city"], [invalid_option])


def test_resume_skips_completed_tables_and_rebuilds_stale_or_partial_tables(
    spark, config, tmp_path, monkeypatch
):
    layout = config.layout
    write_csv_exports(
        tmp_path / "in",
        {**SAMPLE_TABLES, schemas.ITEMS: SAMPLE_TABLES[schemas.ITEMS][:1]},
    )
    run_medallion(spark, config)

    write_csv_exports(tmp_path / "in", SAMPLE_TABLES)
    original_write_table = medallion.write_table

    def fail_silver_write(df, path, partition_by):
        if path == layout.silver(schemas.PAYMENTS):
            original_write_table(df.limit(1), path, partition_by)
        if path in (layout.silver(schemas.PAYMENTS), layout.silver(schemas.ITEMS)):
            raise OSError("stopped")
        return original_write_table(df, path, partition_by)

    with monkeypatch.context() as patch, pytest.raises(TableError, match="stopped"):
        patch.setattr(medallion, "write_table", fail_silver_write)
        run_medallion(spark, config)

    completed_paths = [
        *map(layout.bronze, schemas.EXPORTS),
        layout.silver(schemas.ORDERS),
    ]
    files_before = [list_data_files(path) for path in completed_paths]
    layers = run_medallion(spark, config, resume=True)
    assert [list_data_files(path) for path in completed_paths] == files_before

    expected = gold_table(spark, write_tables(tmp_path / "raw", SAMPLE_TABLES))
    assert_rows_equal(money_as_double(layers.gold), to_sorted_rows(expected))
    assert categorical_columns(layers.silver[schemas.PRODUCTS]) == [
        "product_category_name"
    ]
    assert_rows_equal(
        layers.control_totals().select("layer", "table_name", "row_count"),
        [
            (layer, name, len(SAMPLE_TABLES[name]))
            for name in SAMPLE_TABLES
            for layer in ("bronze", "silver")
        ]
        + [("gold", "big_table", 5)],
    )

    gold_files = list_data_files(layout.gold)
    assert run_medallion(spark, config, resume=True).gold.columns == expected.columns
    assert list_data_files(layout.gold) == gold_files


# Inject synthetic corruption into the orders file.
@pytest.mark.parametrize(
    ("damage", "problem"),
    [
        (
            lambda text: text.replace("order_approved_at", "approved"),
            "order_approved_at",
        ),
        (lambda text: text + "o6,c1,created,yesterday\n", "yesterday"),
        (lambda text: text + 'o6,"c1\n', "unclosed quote"),
    ],
)
def test_malformed_file_raises_error_with_table_name(spark, config, damage, problem):
    file = Path(config.input_folder) / "shop_orders_dataset.csv"
    file.write_text(damage(file.read_text()))
    with pytest.raises(TableError, match=f"(?s)table data_orders: .*{problem}"):
        load_bronze(spark, replace(config, files=(file.name,)))


def test_export_can_omit_optional_columns_and_use_custom_timestamp_format(
    spark, tmp_path
):
    header = ",".join(list(schemas.EXPORTS[schemas.REVIEWS].columns)[1:])
    file = tmp_path / "order_reviews.csv"
    folders = {"input_folder": str(tmp_path), "output_folder": str(tmp_path)}
    overrides = {"files": [file.name], "time_layout": "MM/dd/yyyy HH:mm:ss"}
    config = JobConfig.from_mapping(
        {**SETTINGS, "paths": SETTINGS["paths"] | folders, **overrides}
    )

    file.write_text(f"{header}\no1,5,,,10/15/2017 00:30:00,\n")
    reviews = load_bronze(spark, config)[schemas.REVIEWS]
    assert_rows_equal(
        reviews, [("o1", 5, None, None, datetime(2017, 10, 15, 0, 30), None)]
    )
    file.write_text(f"{header}\no1,5,,,2017-10-15 00:30:00,\n")
    with pytest.raises(TableError, match="2017-10-15"):
        load_bronze(spark, config)


def test_missing_file_or_failed_write_raises(spark, config):
    with pytest.raises(ConfigError, match="data_orders"):
        run_medallion(spark, replace(config, files=config.files[1:]))
    with pytest.raises(TableError, match="data_absent"):
        load_bronze(spark, replace(config, files=("absent.csv",)))
    (Path(config.layout.output_folder) / config.layout.bronze_layer).write_text(
        "in the way"
    )
    with pytest.raises(TableError, match="data_orders"):
        load_bronze(spark, replace(config, files=config.files[:1]))


def test_invalid_timestamps_raise_instead_of_becoming_null(spark, awkward):
    with pytest.raises(Exception, match="unreadable time"):
        parse_timestamps(spark, awkward).collect()
