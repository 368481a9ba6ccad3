"""Jobs that write date-partitioned monitoring reports and act on them. A rerun overwrites only its date's partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgercast.operators.monitoring import anomalies, predictions, reports
from ledgercast.operators.monitoring.decisions import make_retrain_decisions
from ledgercast.operators.monitoring.isolation import IsolationForestSettings
from ledgercast.operators.monitoring.thresholds import Thresholds
from ledgercast.operators.skew import Grouping
from ledgercast.panel import LEDGER, Panel
from ledgercast.plans.monitoring import inputs
from ledgercast.session import run_concurrently
from ledgercast.sources.files import (
    create_empty_table,
    read_table,
    create_small_table,
    write_partitioned_by_date,
    write_table,
)
from ledgercast.sources.storage import write_json_atomic, exists, list_dir, materialize
from ledgercast.sources.tables import AMOUNT_COLUMNS, SCHEMAS


@dataclass(frozen=True)
class _ReportCheck:
    """A prepared check: its input metadata, the series in those inputs, and a function to evaluate any set of series.

    ``annexes`` are detail tables too large to embed in a report row. Each is written partitioned by date, and its
    path is stored in a report column of the same name.
    """

    kind: str
    inputs: Column
    series: DataFrame
    assess: Callable[[DataFrame], DataFrame]
    annexes: Mapping[str, DataFrame] = field(default_factory=dict)

    def publish(
        self, series: DataFrame, output: str, report_date: date, thresholds: Thresholds
    ) -> DataFrame:
        detail_paths = {name: f"{output}/{name}.json" for name in self.annexes}

        def write_report() -> DataFrame:
            report = reports.add_report_metadata(
                self.assess(series),
                self.kind,
                report_date,
                datetime.now(timezone.utc),
                thresholds,
            )
            location_columns = {
                "inputs": self.inputs,
                **{name: lit(path) for name, path in detail_paths.items()},
            }
            return write_partitioned_by_date(
                report.withColumns(location_columns),
                f"{output}/{self.kind}s.json",
                report_date,
            )

        def write_detail_table(name: str) -> None:
            write_partitioned_by_date(
                self.annexes[name].withColumn("report_date", lit(report_date)),
                detail_paths[name],
            )

        return run_concurrently(
            series.sparkSession,
            write_report,
            *[partial(write_detail_table, name) for name in detail_paths],
        )[0]


def check_data(
    spark: SparkSession,
    current: str,
    baseline: str,
    output: str,
    report_date: date | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Check current raw data for quality issues and drift from the baseline, writing ``<output>/data_reports.json``.

    Changes in category shares are written to ``<output>/category_shares.json``, which the report references.
    An unreadable input does not fail the job. It is treated as empty, and the ``inputs`` column records the error.
    """
    sources = inputs.MonitoringInputs(spark, current=current, history=baseline)
    check_builders = [partial(_build_data_check, sources, thresholds)]
    return _publish_reports(
        spark, sources, check_builders, output, report_date or _utc_today(), thresholds
    )[0]


def check_predictions(
    spark: SparkSession,
    prediction_log: str,
    output: str,
    baseline: str | None = None,
    actuals: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    baseline_mae: float | None = None,
    report_date: date | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Check served predictions for drift, anomalies, change points and error, writing ``prediction_reports.json``.

    The log is a table or a date-partitioned directory, and only the given date range is read. An unreadable log,
    baseline or actuals table produces a warning rather than a failure, and the ``inputs`` column records the error.
    """
    sources = inputs.MonitoringInputs(
        spark, prediction_log=prediction_log, baseline=baseline, actuals=actuals
    )
    check_builders = [
        partial(
            _build_prediction_check,
            sources,
            first_day,
            last_day,
            baseline_mae,
            thresholds,
        )
    ]
    return _publish_reports(
        spark,
        sources,
        check_builders,
        output,
        report_date or last_day or _utc_today(),
        thresholds,
    )[0]


def decide_retraining(
    spark: SparkSession,
    data_reports: str,
    prediction_reports: str,
    output: str,
    report_date: date | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Derive retraining decisions from stored reports and write them to ``<output>/decisions.json``.

    Covers all dates unless ``report_date`` is given. Either report table may be missing.
    """
    schema = SCHEMAS["monitor_reports"]
    report_dfs = [
        read_table(spark, path, schema)
        for path in {data_reports, prediction_reports}
        if exists(spark, path)
    ]
    combined_df = reduce(
        DataFrame.unionByName, report_dfs, create_empty_table(spark, schema)
    )
    if report_date:
        combined_df = combined_df.filter(col("report_date") == report_date)
    return write_partitioned_by_date(
        make_retrain_decisions(combined_df, thresholds),
        f"{output}/decisions.json",
        report_date,
    )


def publish_statuses(
    spark: SparkSession, stored_reports: str, output: str
) -> DataFrame:
    """Aggregate stored reports into one status per series and date, writing ``<output>/statuses.json``."""
    statuses = reports.get_daily_status(
        read_table(spark, stored_reports, SCHEMAS["monitor_reports"])
    )
    return write_partitioned_by_date(statuses, f"{output}/statuses.json")


def run_daily_cycle(
    spark: SparkSession,
    report_date: date,
    current: str,
    history: str,
    prediction_log: str,
    output: str,
    baseline: str | None = None,
    actuals: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    thresholds: Thresholds = Thresholds(),
    retrain: Callable[[str], object] | None = None,
) -> DataFrame:
    """Write both reports for a date, derive decisions from the stored reports, and request retraining where needed.

    The series to retrain are written as a table under ``<output>/training_requests``, and ``retrain`` is called
    with its path, which can be passed as the training workflow's ``only_series`` argument. A rerun for the same date
    requests only series that were not already requested. Returns the decisions with both reports' statuses.
    """
    sources = inputs.MonitoringInputs(
        spark,
        current=current,
        history=history,
        prediction_log=prediction_log,
        baseline=baseline,
        actuals=actuals,
    )
    check_builders = [
        partial(_build_data_check, sources, thresholds),
        partial(
            _build_prediction_check, sources, first_day, last_day, None, thresholds
        ),
    ]
    data_report, prediction_report = _publish_reports(
        spark, sources, check_builders, output, report_date, thresholds
    )
    report_paths = [
        f"{output}/{kind}s.json"
        for kind in (reports.DATA_REPORT, reports.PREDICTION_REPORT)
    ]
    decisions = decide_retraining(spark, *report_paths, output, report_date, thresholds)
    _request_training(
        decisions.filter("need_retrain"),
        f"{output}/training_requests/{report_date}",
        retrain,
    )

    def select_summary(
        report: DataFrame, status_alias: str, count_alias: str
    ) -> DataFrame:
        return report.select(
            "series_id",
            col("report_status").alias(status_alias),
            col("metrics.row_count").alias(count_alias),
        )

    decisions = decisions.join(
        select_summary(data_report, "data_status", "data_rows"), "series_id", "left"
    )
    return decisions.join(
        select_summary(prediction_report, "prediction_status", "n_predictions"),
        "series_id",
        "left",
    )


def _request_training(
    retrain_df: DataFrame, request_dir: str, retrain: Callable[[str], object] | None
) -> None:
    """Write a numbered request for series not yet requested, then call ``retrain``, if given, on each pending request."""
    spark = retrain_df.sparkSession
    request_paths = [
        f"{request_dir}/{name.removesuffix('.filed')}"
        for name in list_dir(spark, request_dir)
        if name.endswith(".filed")
    ]
    requested_series = spark.read.schema("series_id bigint").parquet(
        *[f"{path}.parquet" for path in request_paths]
    )
    new_series = retrain_df.select("series_id").join(
        requested_series, "series_id", "left_anti"
    )
    if not new_series.isEmpty():
        request_paths.append(f"{request_dir}/request-{len(request_paths) + 1:04d}")
        write_table(new_series, f"{request_paths[-1]}.parquet")
        write_json_atomic(
            spark,
            f"{request_paths[-1]}.filed",
            {"filed_at": datetime.now(timezone.utc).isoformat()},
        )
    for path in request_paths if retrain else ():
        if not exists(spark, f"{path}.trained"):
            retrain(f"{path}.parquet")
            write_json_atomic(
                spark,
                f"{path}.trained",
                {"trained_at": datetime.now(timezone.utc).isoformat()},
            )


def remove_anomalies(
    spark: SparkSession,
    source: str,
    output: str,
    columns: tuple[str, ...] = AMOUNT_COLUMNS,
    forest: IsolationForestSettings = IsolationForestSettings(),
    panel: Panel = LEDGER,
) -> DataFrame:
    """Flag each series' most unusual days, and write the ledger without them to ``<output>/ledger.parquet``.

    The fitted forests are kept in ``detectors.parquet`` for testing new rows. Returns the flags.
    """
    ledger = read_table(spark, source)
    detectors = anomalies.fit_detectors(ledger, columns, forest, panel)
    flags = anomalies.flag_training_rows(
        anomalies.save_detectors(detectors, f"{output}/detectors.parquet"), panel
    )
    write_table(
        anomalies.drop_anomalies(ledger, flags, panel), f"{output}/ledger.parquet"
    )
    return flags


def report_anomalous_predictions(
    spark: SparkSession,
    prediction_log: str,
    baseline: str,
    output: str,
    forest: IsolationForestSettings = IsolationForestSettings(),
) -> DataFrame:
    """Count each series' anomalous predictions, writing every checked one's flag to ``<output>/flags.parquet``."""
    log_df = inputs.read_prediction_log(spark, prediction_log)
    baseline_df = read_table(spark, baseline, SCHEMAS["baseline_predictions"])
    predictions_df = predictions.deduplicate_predictions(log_df, "created_at")
    flags = anomalies.flag_predictions(
        predictions_df, baseline_df, Grouping.measure(log_df), forest
    )
    return anomalies.build_anomaly_report(
        write_table(flags, f"{output}/flags.parquet"), LEDGER.keys
    )


def _publish_reports(
    spark: SparkSession,
    sources: inputs.MonitoringInputs,
    check_builders: list[Callable[[], _ReportCheck]],
    output: str,
    report_date: date,
    thresholds: Thresholds,
) -> list[DataFrame]:
    """Build the checks and write each one's report for the union of their series."""

    def run_checks() -> list[DataFrame]:
        checks = run_concurrently(spark, *check_builders)
        series = _get_checked_series(*checks)
        return run_concurrently(
            spark,
            *[
                partial(check.publish, series, output, report_date, thresholds)
                for check in checks
            ],
        )

    return sources.surviving(run_checks)


def _build_data_check(
    sources: inputs.MonitoringInputs, thresholds: Thresholds
) -> _ReportCheck:
    history = sources.history()
    raw_df = sources.fresh_data()
    parsed_df, grouping, has_dates = (
        inputs.parse_with_history_schema(raw_df, history),
        Grouping.measure(raw_df),
        bool(inputs.date_column(raw_df)),
    )
    parsed_df = materialize(parsed_df) if grouping.skewed else parsed_df
    return _ReportCheck(
        reports.DATA_REPORT,
        sources.described(inputs.DATA_INPUTS),
        raw_df.select(*LEDGER.keys).union(history.select(*LEDGER.keys)),
        lambda series: reports.data_report(
            series, parsed_df, history, grouping, thresholds, has_dates
        ),
        {"category_shares": reports.category_changes(parsed_df, history, grouping)},
    )


def _build_prediction_check(
    sources: inputs.MonitoringInputs,
    first: date | None,
    last: date | None,
    baseline_mae: float | None,
    thresholds: Thresholds,
) -> _ReportCheck:
    log_df = sources.prediction_log(first, last)
    baseline_df = sources.baseline()
    grouping = Grouping.measure(log_df)
    predictions_df = materialize(sources.with_actuals(log_df, grouping))
    actuals_unreadable = "actuals" in sources.failures
    return _ReportCheck(
        reports.PREDICTION_REPORT,
        sources.described(inputs.PREDICTION_INPUTS),
        log_df.select(*LEDGER.keys).union(baseline_df.select(*LEDGER.keys)),
        lambda series: reports.prediction_report(
            series,
            predictions_df,
            baseline_df,
            grouping,
            baseline_mae,
            actuals_unreadable,
            thresholds,
        ),
    )


def _get_checked_series(*checks: _ReportCheck) -> DataFrame:
    """Return the distinct series across all checks.

    If there are none, return one row with a null ID so that the report can still show what is missing.
    """
    series = reduce(DataFrame.union, [check.series for check in checks])
    return (
        create_small_table(series.sparkSession, [(None,)], "series_id bigint")
        if series.isEmpty()
        else series.distinct()
    )


def _utc_today() -> date:
    return datetime.now(timezone.utc).date()
