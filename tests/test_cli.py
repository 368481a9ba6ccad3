"""Tests for the command-line interface."""

import pytest

from ledgercast.catalog import JOBS
from ledgercast.cli import build_parser, main
from ledgercast.operators.features.history import Lookback
from ledgercast.sources.files import read_table
from tests.samples import BALANCE_SCHEMA, day, rows, make_mean_reverting_ledger


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "options" in capsys.readouterr().out


def test_jobs_accept_parameters_and_settings_as_options(spark, tmp_path, out):
    (tmp_path / "raw.csv").write_text(
        "Day,Net\n2021-01-01,1\n2021-01-02,2\n2021-01-03,4\n"
    )
    options = "--layout-date-column day --layout-single-series --panel-target net"
    main(f"preprocess --source {tmp_path}/raw.csv --output {out} {options}".split())
    options = "--panel-target net --lookback-lags 2 --lookback-windows"
    main(
        f"build-feature-table --source {out}/ledger.parquet --output {out} {options}".split()
    )
    assert rows(
        read_table(spark, f"{out}/features.parquet"),
        "value_date",
        "target_lag_2",
        "net",
    ) == [(day(3), 1.0, 4.0)]


def test_dataframe_parameter_is_loaded_from_path(spark, table, stored, out):
    lagged_path = stored(
        Lookback((1,), ())
        .over_rows(table(BALANCE_SCHEMA, *make_mean_reverting_ledger(2)))
        .dropna(),
        "lagged",
    )
    main(["train-each-series", "--table", lagged_path, "--output", out])
    assert read_table(spark, f"{out}/models.parquet").count() == 2


def test_writes_named_query_to_table(spark, data_dir, out):
    main(
        [
            "query",
            "--name",
            "accuracy_profit_report",
            "--data-dir",
            data_dir,
            "--output",
            f"{out}.csv",
        ]
    )
    assert not read_table(spark, f"{out}.csv").isEmpty()
    with pytest.raises(ValueError, match="Unknown query"):
        main(["query", "--name", "nothing", "--data-dir", data_dir])
