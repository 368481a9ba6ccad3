"""Versioned release schedule that maps effective dates to model bundles."""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import SparkSession

from ledgercast.ml.bundle import bundle_signature, load_bundle
from ledgercast.panel import LEDGER
from ledgercast.sources.storage import absolute, write_json_atomic, list_dir, read_json


@dataclass(frozen=True)
class Release:
    """A saved ``bundle`` path, its effective date ``since``, and the number of history rows its model requires."""

    bundle: str
    since: date
    lookback: int


def release_bundle(
    spark: SparkSession, bundle: str, schedule: str, since: date
) -> list[Release]:
    """Release a saved bundle with effective date ``since`` and return the updated schedule.

    It replaces any releases scheduled on or after that date, so re-releasing an older bundle performs a rollback.
    Bundles that are corrupt or were fitted on a panel other than ``LEDGER`` are rejected before they reach a stream.
    The ``schedule`` directory retains all previous versions. Save each new bundle to its own directory.
    """
    model = load_bundle(spark, bundle)
    if model.stages[0].panel != LEDGER:
        raise ValueError(
            f"{bundle} was fitted on {model.stages[0].panel}, not on {LEDGER}"
        )
    versions = _list_versions(spark, schedule)
    releases = [
        release
        for release in _read_latest_releases(spark, schedule, versions)
        if release.since < since
    ]
    releases.append(
        Release(absolute(spark, bundle), since, bundle_signature(model)["history_rows"])
    )
    write_json_atomic(
        spark,
        f"{schedule}/{max(versions, default=-1) + 1:08d}.json",
        list(map(asdict, releases)),
    )
    return releases


def read_schedule(spark: SparkSession, schedule: str) -> list[Release]:
    """Return the current schedule's releases ordered by effective date, or an empty list if there are none."""
    return _read_latest_releases(spark, schedule, _list_versions(spark, schedule))


def _list_versions(spark: SparkSession, schedule: str) -> list[int]:
    return [
        int(match[1])
        for name in list_dir(spark, schedule)
        if (match := re.fullmatch(r"(\d+)\.json", name))
    ]


def _read_latest_releases(
    spark: SparkSession, schedule: str, versions: list[int]
) -> list[Release]:
    entries = (
        read_json(spark, f"{schedule}/{max(versions):08d}.json") if versions else []
    )
    return [
        Release(entry["bundle"], date.fromisoformat(entry["since"]), entry["lookback"])
        for entry in entries
    ]
