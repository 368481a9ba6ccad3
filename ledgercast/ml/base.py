"""Base classes for ML stages: shared panel parameters and persistence of fitted state."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import SparkSession

from ledgercast.panel import LEDGER, Panel


class ParamWithDefault(Param):
    """A ``Param`` declared with its default value. An unset parameter with no default reads as None."""

    def __init__(
        self,
        name: str,
        doc: str,
        type_converter: Callable[[Any], Any],
        default: Any = None,
    ):
        super().__init__(Params._dummy(), name, doc, type_converter)
        self.default = default if default is None else type_converter(default)


class PanelStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage for panel data. Parameters are passed as keyword arguments; None keeps the default."""

    keyCols = ParamWithDefault(
        "keyCols",
        "the columns that name a series",
        TypeConverters.toListString,
        LEDGER.keys,
    )
    timeCol = ParamWithDefault(
        "timeCol", "the day of a row", TypeConverters.toString, LEDGER.time
    )
    labelCol = ParamWithDefault(
        "labelCol", "the forecast target", TypeConverters.toString, LEDGER.target
    )

    def __init__(self, **values: Any):
        super().__init__()
        self._setDefault(
            **{
                param.name: param.default
                for param in self.params
                if param.default is not None
            }
        )
        self._set(
            **{name: value for name, value in values.items() if value is not None}
        )

    def __getitem__(self, name: str) -> Any:
        value = self.getOrDefault(name) if self.isDefined(name) else None
        return tuple(value) if isinstance(value, list) else value

    @property
    def panel(self) -> Panel:
        """The key, time and label columns as the ``Panel`` that operators expect."""
        return Panel(self["keyCols"], self["timeCol"], self["labelCol"])


class FittedStage(Model, PanelStage):
    """A model with fitted state beyond its parameters, persisted as separate files in the stage's directory."""

    @abstractmethod
    def save_fitted(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state under ``path``."""

    @abstractmethod
    def load_fitted(self, spark: SparkSession, path: str) -> None:
        """Load the fitted state from ``path`` into this instance."""

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the parameters and the fitted state."""
        return _FittedWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads the parameters and the fitted state."""
        return _FittedReader(cls)


class _FittedWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_fitted(self.sparkSession, path)


class _FittedReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        stage = super().load(path)
        stage.load_fitted(self.sparkSession, path)
        return stage
