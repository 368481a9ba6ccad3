"""The feature table used for training and serving, and the fitted state that reproduces it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgercast.functions.calendar import CALENDAR_FIELDS, calendar_fields
from ledgercast.functions.columns import align_columns, quote, require_columns
from ledgercast.operators.features.covariates import TAX_FLAG_COL, SideInputs
from ledgercast.operators.features.history import Lookback
from ledgercast.operators.features.scaling import (
    Scaling,
    apply_scaling,
    apply_shared_scaling,
    fit_shared_scaling,
)
from ledgercast.panel import LEDGER, Panel
from ledgercast.sources.files import write_table
from ledgercast.sources.storage import absolute, read_json, write_json


@dataclass(frozen=True)
class FeatureState:
    """The fitted state needed to reproduce the features: settings, covariate scaling and column order.

    It also records the inputs used at fit time: the shared ``covariates``, whether a ``tax_calendar`` was provided,
    and the ledger's ``own_columns``, whose per-series scaling table is stored at the path ``own_scaling``.
    """

    panel: Panel
    lookback: Lookback
    scaling: Scaling
    columns: tuple[str, ...]
    covariates: tuple[str, ...] = ()
    tax_calendar: bool = False
    own_columns: tuple[str, ...] = ()
    own_scaling: str | None = None

    @classmethod
    def fit(
        cls,
        side_inputs: SideInputs = SideInputs(),
        lookback: Lookback = Lookback(),
        use_calendar: bool = True,
        use_tax_days: bool = True,
        panel: Panel = LEDGER,
        own_columns: Sequence[str] = (),
    ) -> FeatureState:
        """Determine the feature columns and fit the covariate scaling.

        ``own_columns`` are ledger columns to use as features. To avoid leakage, they must be known before the target.
        """
        covariate_cols = (
            side_inputs.covariates.columns if side_inputs.covariates else []
        )
        columns = (
            *lookback.names,
            *(CALENDAR_FIELDS if use_calendar else ()),
            *((TAX_FLAG_COL,) if use_tax_days else ()),
            *covariate_cols,
            *own_columns,
        )
        if (
            len({*columns, *panel.index, panel.target})
            != len(columns) + len(panel.index) + 1
        ):
            raise ValueError(
                f"A covariate among {[*covariate_cols, *own_columns]} repeats the name of another column."
            )
        scaling = (
            fit_shared_scaling(side_inputs.covariates.rows, covariate_cols)
            if covariate_cols
            else {}
        )
        return cls(
            panel,
            lookback,
            scaling,
            columns,
            tuple(covariate_cols),
            side_inputs.tax_days is not None,
            tuple(own_columns),
        )

    def with_own_scaling(self, scaling_df: DataFrame, output_dir: str) -> FeatureState:
        """Write ``scaling_df`` to ``output_dir`` and return a state that uses it to standardise ``own_columns``."""
        write_table(scaling_df, f"{output_dir}/own_scaling.parquet")
        return replace(
            self,
            own_scaling=absolute(
                scaling_df.sparkSession, f"{output_dir}/own_scaling.parquet"
            ),
        )

    def absent_sides(
        self, side_inputs: SideInputs, features: Sequence[str]
    ) -> list[str]:
        """List the inputs that ``features`` were fitted with but that are missing from ``side_inputs``."""
        missing = [
            f"covariates ({name})"
            for name in self.covariates
            if name in features and name not in side_inputs.names
        ]
        return missing + ["tax_calendar"] * (
            self.tax_calendar
            and TAX_FLAG_COL in features
            and side_inputs.tax_days is None
        )

    def describe_days(
        self, df: DataFrame, side_inputs: SideInputs, date_col: str
    ) -> DataFrame:
        """Add the features that do not depend on target history: calendar fields, the tax flag and scaled covariates."""
        df = side_inputs.attach(
            df.withColumns(calendar_fields(col(date_col))),
            replace(self.panel, time=date_col),
        )
        df = align_columns(df, dict.fromkeys((*df.columns, *self.columns)))
        if self.own_scaling:
            df = apply_scaling(
                df, df.sparkSession.read.parquet(self.own_scaling), self.panel.keys
            )
        return apply_shared_scaling(df, self.scaling)

    def transform(
        self, ledger_df: DataFrame, side_inputs: SideInputs = SideInputs()
    ) -> DataFrame:
        """Return the index columns, the fitted feature columns in order, and the target for each ledger row.

        Features that cannot be computed are null, such as lags without a target or a covariate that is not supplied.
        The plan has a single shuffle, on the series keys.
        """
        panel = self.panel
        require_columns(ledger_df, panel.index)
        df = align_columns(
            ledger_df,
            [
                *panel.index,
                panel.target,
                *[c for c in self.columns if c in ledger_df.columns],
            ],
        )
        df = self.describe_days(
            self.lookback.over_rows(df, panel), side_inputs, panel.time
        )
        return align_columns(df, [*panel.index, *self.columns, panel.target])

    def training_rows(
        self, ledger_df: DataFrame, side_inputs: SideInputs = SideInputs()
    ) -> DataFrame:
        """Return the transformed rows with no null features, which excludes each series' warm-up period."""
        require_columns(ledger_df, [self.panel.target])
        return self.transform(ledger_df, side_inputs).dropna(
            subset=[quote(name) for name in self.columns]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the state as a JSON document."""
        write_json(spark, path, asdict(self))

    def save_into(self, spark: SparkSession, output_dir: str) -> None:
        """Save ``feature_state.json`` and a copy of any per-series scaling table to a self-contained directory."""
        state = (
            self.with_own_scaling(spark.read.parquet(self.own_scaling), output_dir)
            if self.own_scaling
            else self
        )
        state.save(spark, f"{output_dir}/feature_state.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureState:
        """Load a state written by :meth:`save`."""
        saved = read_json(spark, path)
        return cls(
            Panel(**{**saved["panel"], "keys": tuple(saved["panel"]["keys"])}),
            Lookback(
                **{name: tuple(values) for name, values in saved["lookback"].items()}
            ),
            {name: tuple(moments) for name, moments in saved["scaling"].items()},
            tuple(saved["columns"]),
            tuple(saved["covariates"]),
            saved["tax_calendar"],
            tuple(saved["own_columns"]),
            saved["own_scaling"],
        )
