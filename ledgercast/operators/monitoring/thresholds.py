"""Monitoring thresholds for warnings, alerts and retraining."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from ledgercast.functions.status import status_from_conditions


@dataclass(frozen=True)
class Thresholds:
    """Check thresholds. A check fires at or above its threshold, except ``min_rows``, which fires below it.

    A critical data report blocks retraining if it has any data quality issue, even just a warning alongside critical
    drift. With ``block_on_alert_only``, only critical data quality blocks retraining.
    """

    min_rows: int = 30
    psi_warning: float = 0.1
    psi_critical: float = 0.25
    mean_shift: float = 3.0
    category_share_delta: float = 0.2
    outlier_share: float = 0.1
    mae_ratio: float = 1.2
    streak_days: int = 2
    block_on_alert_only: bool = False

    def psi_status(self, psi: Column) -> Column:
        """Return the status for a population stability index (PSI). A null PSI is treated as ok."""
        return status_from_conditions(psi >= self.psi_critical, psi >= self.psi_warning)
