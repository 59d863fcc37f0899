"""Tests for the command-line interface."""

from datetime import date
from inspect import signature

import pytest

from tests.compare import assert_matches_sql, collect_rows
from tests.tables import SHOP, make_customer, make_feed_record, raw_line, make_sale
from tillsight.catalog import JOBS
from tillsight.cli import EXPORT_FORMATS, OPTION_HELP, build_parser, main
from tillsight.quality import card_duplicates
from tillsight.sources.stored import StoredTable

WEDNESDAY = date(2020, 11, 18)


@pytest.fixture(scope="module")
def parser():
    return build_parser(WEDNESDAY)


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_subcommand_with_help(parser, capsys, name):
    with pytest.raises(SystemExit, match="0"):
        parser.parse_args([name, "--help"])
    assert JOBS[name].__doc__.splitlines()[0] in capsys.readouterr().out
    assert name in parser.format_help()
    for option in list(signature(JOBS[name]).parameters)[2:]:
        assert option in OPTION_HELP or option in JOBS[name].__doc__


def test_dates_default_to_today(parser):
    assert parser.parse_args(["weekly_kpi_refresh", "tables"]).run_date == WEDNESDAY
    midweek_args = parser.parse_args(["midweek_kpis", "tables"])
    assert (midweek_args.measure_date, midweek_args.refresh_date) == (WEDNESDAY, None)
    cycle_args = parser.parse_args(["scheduled_refresh_cycle", "tables"])
    assert cycle_args.first_sunday == cycle_args.last_sunday == date(2020, 11, 15)


def test_options_are_parsed_using_parameter_types(parser):
    sweep_args = parser.parse_args(
        ["new_customer_threshold_sweep", "tables", "--thresholds", "5", "20"]
    )
    assert sweep_args.thresholds == [5, 20]
    cluster_args = parser.parse_args(
        ["behaviour_clusters", "tables", "--no-refit", "--segments=3"]
    )
    assert (cluster_args.refit, cluster_args.segments) == (False, 3)


def test_refresh_accepts_run_date_target_and_rules(
    spark, tables, target, tmp_path, capsys
):
    source = tables(
        fact_sales=[make_sale(1, "2020-01-10")], dim_customer=[make_customer(1)]
    )
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text(f'online_stores = ["{SHOP}"]')
    options = ["--run-date=2020-02-01", f"--target={target}", f"--rules={rules_path}"]
    main(["weekly_kpi_refresh", source, *options])
    stored_df = StoredTable(spark, target).read()
    assert collect_rows(stored_df, "channel_ytd", "channel_fytd") == [("Online", None)]
    assert "channel_ytd" in capsys.readouterr().out


def test_weekly_refresh_reads_upstream_job_outputs(spark, tables, target):
    source = tables(
        sales_feed=[make_feed_record(1, raw_line("U", make_sale(7, "2020-12-01")))]
    )
    sales_option = f"--sales={target}/sales"
    master_option = f"--master={target}/master"
    main(["daily_sales_refresh", source, f"--target={target}/sales"])
    main(["first_purchase_upsert", source, sales_option, f"--target={target}/master"])
    options = [sales_option, master_option, "--run-date=2021-01-03"]
    main(["weekly_kpi_refresh", source, *options, f"--target={target}/kpis"])
    stored_df = StoredTable(spark, f"{target}/kpis").read()
    assert collect_rows(stored_df, "first_purchase_date", "channel_std") == [
        (date(2020, 12, 1), "Offline")
    ]


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_exports_job_result(spark, awkward_tables, target, file_format):
    main(
        ["card_duplicates", awkward_tables, "--output", target, "--format", file_format]
    )
    schema = card_duplicates(spark, awkward_tables).schema
    exported_df = spark.read.load(target, file_format, schema, header=True)
    assert_matches_sql(exported_df, card_duplicates, awkward_tables)


def test_export_does_not_overwrite_existing_table(spark, awkward_tables):
    command = ["card_duplicates", awkward_tables, "--output", "catalog:repeated_cards"]
    main(command)
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        main(command)
    assert_matches_sql(spark.table("repeated_cards"), card_duplicates, awkward_tables)
