"""Tests for the command-line interface."""

from datetime import date

import pytest

from panelcast.cli import JOBS, main
from panelcast.plans.forecasting_sql import FORECAST_FROM_PARAMS
from panelcast.sources.tables import read_table_by_name, table_path
from tests.support import assert_matches_sql, read_output_table


def test_scheduled_forecast_uses_data_and_output_dir_options(spark, small_dir, out_dir):
    main(["forecast_from_params", "--data-dir", small_dir, "--output-dir", out_dir])
    assert_matches_sql(
        read_table_by_name(spark, out_dir, "forecast"), FORECAST_FROM_PARAMS, small_dir
    )


@pytest.mark.usefixtures("spark")
def test_applies_horizon_and_grid_options(small_dir, out_dir):
    grid_args = ["--lags", "1", "2", "--windows", "4", "--strict"]
    main(
        [
            "feature_grid",
            "--data-dir",
            small_dir,
            *grid_args,
            "--save-result",
            table_path(out_dir, "grid"),
        ]
    )
    assert list(read_output_table(out_dir, "grid").columns[3:]) == [
        "lag_1",
        "lag_2",
        "rmean_1_4",
        "rmean_2_4",
    ]
    horizon_args = ["--cutoff", "2018-09-10", "--days", "2"]
    main(
        [
            "segmented_forecast",
            "--data-dir",
            small_dir,
            "--output-dir",
            out_dir,
            *horizon_args,
        ]
    )
    assert set(read_output_table(out_dir, "forecast")["sale_date"]) == {
        date(2018, 9, 10),
        date(2018, 9, 11),
    }


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
