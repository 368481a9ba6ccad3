"""Fault-tolerant readers for monitoring inputs.

Monitoring must report a broken input rather than fail on it. An input that cannot be opened, or that contains any
corrupt file, is treated as empty and the error is recorded in the report. Partially read inputs are never evaluated.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from datetime import date
from typing import TypeVar
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from ledgercast.functions.calendar import utc_midnight
from ledgercast.functions.columns import named, numeric_columns, require_columns
from ledgercast.operators import cleaning
from ledgercast.operators.monitoring import predictions
from ledgercast.operators.skew import Grouping
from ledgercast.panel import LEDGER
from ledgercast.sources.day_log import DayLog
from ledgercast.sources.files import (
    FORMATS,
    conform_to_schema,
    create_empty_table,
    read_table,
)
from ledgercast.sources.storage import absolute, exists
from ledgercast.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

T = TypeVar("T")

DATE_COLUMNS = ("value_date", "date_text", "date")
DATA_INPUTS = ("current", "history")
PREDICTION_INPUTS = ("prediction_log", "baseline", "actuals")


def date_column(df: DataFrame) -> str | None:
    """Return the first name in ``DATE_COLUMNS`` that the DataFrame has, or None."""
    return next((name for name in DATE_COLUMNS if name in df.columns), None)


def parse_with_history_schema(raw_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Parse raw rows to the history's types, keeping only the shared columns. Missing dates are null."""
    dated_df = (
        raw_df
        if date_column(raw_df)
        else raw_df.withColumn(LEDGER.time, lit(None).cast("date"))
    )
    amount_columns = [
        name
        for name in numeric_columns(history_df, LEDGER.keys)
        if name in raw_df.columns
    ]
    parsed_df = cleaning.parse_raw_records(
        dated_df, date_column(dated_df), amount_columns
    )
    return parsed_df.select(
        *[named(name) for name in history_df.columns if name in parsed_df.columns]
    )


def read_prediction_log(
    spark: SparkSession,
    path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read the predictions in an inclusive UTC date range from a table or a date-partitioned log."""
    if not path.lower().endswith(tuple(f".{suffix}" for suffix in FORMATS)):
        if not exists(spark, path):
            raise FileNotFoundError(f"There is no log at {path}")
        return (
            DayLog(spark, path)
            .read(first_day or date.min, last_day or date.max)
            .drop("log_date")
        )
    df = conform_to_schema(read_table(spark, path), SCHEMAS["prediction_log"])
    created_at = col("created_at")
    if first_day:
        df = df.filter(created_at >= utc_midnight(lit(first_day)))
    return df.filter(created_at < utc_midnight(lit(last_day) + 1)) if last_day else df


class MonitoringInputs:
    """The named input paths of a monitoring run, with their read errors recorded in ``failures``."""

    def __init__(self, spark: SparkSession, **locations: str | None):
        self._spark = spark
        self._locations = {name: path for name, path in locations.items() if path}
        self.failures: dict[str, str] = {}

    def surviving(self, action: Callable[[], T]) -> T:
        """Run ``action``. Whenever an input file cannot be read, retry with that input treated as empty."""
        while True:
            try:
                return action()
            except (PySparkException, Py4JJavaError) as exc:
                if not self._blame(exc):
                    raise

    def described(self, names: tuple[str, ...]) -> Column:
        """Build a report column with the ``name``, ``location`` and read ``error`` of each given input."""
        records = [
            {
                "name": n,
                "location": self._locations.get(n),
                "error": self.failures.get(n),
            }
            for n in names
        ]
        struct_fields = [
            [lit(value).cast("string").alias(key) for key, value in record.items()]
            for record in records
        ]
        return array(*map(struct, struct_fields))

    def fresh_data(self, name: str = "current") -> DataFrame:
        """Read raw ledger rows and normalise their column names."""

        def read(path: str) -> DataFrame:
            df = cleaning.normalize_column_names(read_table(self._spark, path))
            require_columns(df, LEDGER.keys)
            return df

        return self._open(name, read, SCHEMAS["ledger_days"])

    def history(self) -> DataFrame:
        """Read the cleaned reference ledger that current data is compared with. Dates are unused and may be missing."""
        return (
            self.fresh_data("history")
            .drop(*DATE_COLUMNS)
            .withColumn(LEDGER.time, lit(None).cast("date"))
        )

    def prediction_log(
        self, first_day: date | None, last_day: date | None
    ) -> DataFrame:
        """Read the logged predictions in an inclusive UTC date range."""

        def read(path: str) -> DataFrame:
            return read_prediction_log(self._spark, path, first_day, last_day)

        return self._open("prediction_log", read, SCHEMAS["prediction_log"])

    def baseline(self) -> DataFrame:
        """Read held-out baseline predictions, such as those saved by a training run, excluding the train split."""

        def read(path: str) -> DataFrame:
            df = _standardise_column_names(read_table(self._spark, path))
            require_columns(df, [*LEDGER.keys, "prediction"])
            holdout_df = (
                df.filter(col("split") != "train") if "split" in df.columns else df
            )
            return conform_to_schema(holdout_df, SCHEMAS["baseline_predictions"])

        return self._open("baseline", read, SCHEMAS["baseline_predictions"])

    def with_actuals(self, log_df: DataFrame, grouping: Grouping) -> DataFrame:
        """Deduplicate logged predictions and join actuals by prediction ID if available, else by series and date."""

        def read(path: str) -> DataFrame:
            df = _standardise_column_names(read_table(self._spark, path))
            require_columns(
                df,
                (
                    ["actual"]
                    if "prediction_id" in df.columns
                    else ["actual", *LEDGER.index]
                ),
            )
            return df

        raw_actuals_df = self._open("actuals", read, SCHEMAS["actuals"])
        predictions_df = predictions.deduplicate_predictions(
            log_df, "created_at", "actual"
        )
        actuals_df = conform_to_schema(raw_actuals_df, SCHEMAS["actuals"])
        if "prediction_id" in raw_actuals_df.columns:
            return predictions.attach_actuals_by_id(predictions_df, actuals_df).select(
                *predictions_df.columns
            )
        feature_date = predictions.feature_date(col("features")).alias("feature_date")
        dated_df = predictions.deduplicate_predictions(
            log_df, "created_at", "actual", feature_date
        )
        return predictions.attach_actuals_by_date(
            dated_df, actuals_df, grouping
        ).select(*predictions_df.columns)

    def _open(
        self, name: str, read: Callable[[str], DataFrame], schema: str
    ) -> DataFrame:
        if name in self._locations and name not in self.failures:
            try:
                return read(self._locations[name])
            except (PySparkException, Py4JJavaError, OSError, ValueError) as exc:
                self._give_up(
                    name, _extract_file_error(exc) or str(exc).partition("\n")[0]
                )
        return create_empty_table(self._spark, schema)

    def _blame(self, exc: Exception) -> bool:
        """Mark inputs containing the file named in the exception as failed, and return whether any were newly marked."""
        error = _extract_file_error(exc) or ""
        previous_failure_count = len(self.failures)
        for name in self._locations.keys() - self.failures.keys():
            input_path = urlparse(absolute(self._spark, self._locations[name])).path
            if re.search(re.escape(input_path) + r"(/|\.?(\s|$))", unquote(error)):
                self._give_up(name, error)
        return len(self.failures) > previous_failure_count

    def _give_up(self, name: str, error: str) -> None:
        log.warning(
            "%s cannot be read and is treated as absent: %s",
            self._locations[name],
            error,
        )
        self.failures[name] = error


def _extract_file_error(exc: Exception) -> str | None:
    match = re.search(r"\[FAILED_READ_FILE.*", str(exc))
    return match and match[0]


def _standardise_column_names(df: DataFrame) -> DataFrame:
    aliases = {LEDGER.target: "actual", "date": LEDGER.time}
    return df.withColumnsRenamed(
        {old: new for old, new in aliases.items() if new not in df.columns}
    )
