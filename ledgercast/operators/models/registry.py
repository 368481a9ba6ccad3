"""Operations on the model registry table: one row per series and version, with its metrics, aliases and model.

A version's model is either an inline linear model (``intercept`` and ``model_inputs``), or a ``Forecaster`` or
``ExternalModel`` saved at ``model_uri``. The number of versions and requests per series is unbounded, so no operation
here collects an entire series in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    substring_index,
    timestamp_millis,
    transform,
    unix_millis,
    when,
)

from ledgercast.functions.calendar import ceil_to_utc_date
from ledgercast.operators.features.history import Lookback
from ledgercast.operators.series import repartition_if_large
from ledgercast.operators.skew import Grouping, running_max, running_min, running_sum

SERIES_KEY = "series_id"
CHAMPION_ALIAS = "champion"
PROMOTION_METRICS = ("mae", "rmse", "mape")
# Columns that a persisted registry has in addition to the standard schema.
METADATA_COLUMNS = {
    "model_uri": "string",
    "env": "string",
    "promoted_by": "string",
    "promoted_at": "timestamp",
}


def add_metadata_columns(versions: DataFrame) -> DataFrame:
    """Add any missing metadata columns as nulls."""
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in METADATA_COLUMNS.items()
        if name not in versions.columns
    }
    return versions.withColumns(missing_columns)


def has_alias(alias: str) -> Column:
    """Return whether a version has an exact match for ``alias``. The result is never null."""
    return coalesce(array_contains("aliases", alias), lit(False))


def get_recent_runs(versions: DataFrame, limit: int = 10) -> DataFrame:
    """Return each series' latest runs, ranked by ``recency`` from 1. Spark limits each partition before the shuffle."""
    recency = row_number().over(
        Window.partitionBy(SERIES_KEY).orderBy(desc("start_time"), "run_id")
    )
    recent_runs = versions.withColumn("recency", recency).filter(
        col("recency") <= limit
    )
    return recent_runs.withColumn("started_at", timestamp_millis("start_time"))


def get_serving_models(versions: DataFrame, alias: str = CHAMPION_ALIAS) -> DataFrame:
    """Return the ``model`` of each series' highest version with ``alias``, falling back to its highest version.

    ``served_as`` is the alias, or ``latest`` for the fallback.
    """
    precedence = struct(has_alias(alias), "model_version", "run_id")
    served_as = (
        when(bool_or(has_alias(alias)), alias).otherwise("latest").alias("served_as")
    )
    return versions.groupBy(SERIES_KEY).agg(
        max_by(_model_struct(versions), precedence).alias("model"), served_as
    )


def get_required_lookback(versions: DataFrame) -> Lookback:
    """Return a lookback covering all lags and windows required by these versions' model signatures."""
    feature_names = versions.select(explode("model_inputs.feature")).distinct()
    return Lookback.covering(name for (name,) in feature_names.collect())


def resolve_models(
    requests: DataFrame, versions: DataFrame, as_of_request: bool = False
) -> DataFrame:
    """Return one row per ``request_id``, with its serving ``model`` and the resolution method in ``resolved_by``.

    A pinned version must match exactly and has no fallback. Other requests use the highest version with the requested
    alias, falling back to the highest version. With ``as_of_request``, only versions started by ``received_at`` qualify.

    Each lookup method (pinned version, alias or latest) has a routing key, ``route``. Versions and requests are
    unioned and ordered by time within each route, and each request takes the highest preceding version. This avoids
    joining every request to all versions of its series.
    """
    pinned_version = col("pinned_version")
    alias = col("model_alias")
    version_routes = concat(
        array(_routing_key("pinned", col("model_version")), lit("latest")),
        transform(array_compact("aliases"), lambda name: _routing_key("alias", name)),
    )
    request_routes = when(
        pinned_version.isNotNull(), array(_routing_key("pinned", pinned_version))
    )
    request_routes = request_routes.otherwise(
        array_compact(array(_routing_key("alias", alias), lit("latest")))
    )

    unique_requests = repartition_if_large(requests, ["request_id"]).dropDuplicates(
        ["request_id"]
    )
    routed_versions = versions.select(
        SERIES_KEY,
        explode(version_routes).alias("route"),
        (col("start_time") if as_of_request else lit(0)).alias("at"),
        _model_struct(versions).alias("model"),
    )
    routed_requests = unique_requests.select(
        SERIES_KEY,
        "request_id",
        posexplode(request_routes).alias("preference", "route"),
        (unix_millis("received_at") if as_of_request else lit(0)).alias("at"),
    )
    route_grouping = Grouping.measure(
        requests.select(SERIES_KEY).union(versions.select(SERIES_KEY))
    ).by("route")
    merged = routed_versions.unionByName(
        routed_requests, allowMissingColumns=True
    ).withColumn("run_id", col("model.run_id"))
    merged = route_grouping.with_running(
        merged, ["at", "request_id", "run_id"], best=running_max(col("model"))
    )

    resolution = struct(
        col("best").alias("model"),
        substring_index("route", ":", 1).alias("resolved_by"),
    )
    matches_by_request = merged.filter(
        col("request_id").isNotNull() & col("best").isNotNull()
    ).groupBy("request_id")
    resolved = matches_by_request.agg(
        min_by(resolution, "preference").alias("answer")
    ).select("request_id", "answer.*")
    return unique_requests.join(resolved, "request_id", "left").fillna(
        {"resolved_by": "none"}
    )


def decide_promotions(versions: DataFrame, min_improvement: float = 0.0) -> DataFrame:
    """Decide whether each series' highest version should replace the champion, and record the reason.

    The candidate's ``gate_metric`` selects the metric. The candidate is promoted if the champion has no value for it,
    or if the candidate's value is lower by at least ``min_improvement``. By default, a tie results in promotion.
    """
    version = struct("model_version", "run_id", "gate_metric", *PROMOTION_METRICS)
    pairs = versions.groupBy(SERIES_KEY).agg(
        F.max(version).alias("candidate"),
        F.max(when(has_alias(CHAMPION_ALIAS), version)).alias("incumbent"),
    )
    metric = coalesce(lower("candidate.gate_metric"), lit("mae"))

    def get_metric_value(version_col: str) -> Column:
        return coalesce(
            *[
                when(metric == name, col(version_col)[name])
                for name in PROMOTION_METRICS
            ]
        )

    candidate_value = get_metric_value("candidate")
    incumbent_value = get_metric_value("incumbent")
    candidate_version = col("candidate.model_version")
    incumbent_version = col("incumbent.model_version")
    reason = (
        when(candidate_version == incumbent_version, "already_champion")
        .when(~metric.isin(*PROMOTION_METRICS), "unsupported_metric")
        .when(candidate_value.isNull(), "no_candidate_metric")
        .when(
            incumbent_value.isNull()
            | (candidate_value <= incumbent_value - min_improvement),
            "new_model_better",
        )
        .otherwise("new_model_not_better")
    )
    should_promote = reason == "new_model_better"
    return pairs.select(
        SERIES_KEY,
        candidate_version.alias("candidate_version"),
        incumbent_version.alias("incumbent_version"),
        metric.alias("metric"),
        candidate_value.alias("candidate_value"),
        incumbent_value.alias("incumbent_value"),
        should_promote.alias("promote"),
        reason.alias("reason"),
        when(should_promote, candidate_version)
        .otherwise(incumbent_version)
        .alias("champion_version"),
    )


def apply_promotion_decisions(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Make each promoted candidate the champion, and mark the version that it replaces as ``previous``."""
    promotions = decisions.filter("promote").select(
        SERIES_KEY, col("candidate_version").alias("winner")
    )
    reassigned = _reassign_alias(
        add_metadata_columns(versions), promotions, CHAMPION_ALIAS
    )
    gained_alias = col("gained")
    tags = {
        "env": when(gained_alias, "production")
        .when(col("lost"), "previous")
        .otherwise(col("env")),
        "promoted_by": when(gained_alias, "promotion_gate").otherwise(
            col("promoted_by")
        ),
    }
    return reassigned.withColumns(tags).drop("gained", "lost")


def is_promotion_pending(requested_at: Column) -> Column:
    """Return whether a version has a manual promotion request that has not been applied yet."""
    return requested_at.isNotNull() & coalesce(
        col("promoted_at") < requested_at, lit(True)
    )


def apply_manual_promotions(
    versions: DataFrame, requested_at: Column, alias: str = CHAMPION_ALIAS
) -> DataFrame:
    """Apply manual promotions. ``requested_at`` is the time of a version's promotion request, or null if it has none.

    In each series, the alias moves to the version with the latest request, with ties broken by highest version.
    Requests that were already applied are skipped, so they cannot revert a later promotion.
    """
    versions = add_metadata_columns(versions)
    is_pending = is_promotion_pending(requested_at)
    request = struct(
        requested_at, col("model_version").alias("winner"), is_pending.alias("pending")
    )
    latest_requests = (
        versions.filter(requested_at.isNotNull())
        .groupBy(SERIES_KEY)
        .agg(F.max(request).alias("order"))
    )
    reassigned = _reassign_alias(
        versions,
        latest_requests.filter("order.pending").select(SERIES_KEY, "order.winner"),
        alias,
    )
    tags = {
        "env": lit("production"),
        "promoted_by": lit("manual_cli"),
        "promoted_at": requested_at,
    }
    tag_updates = {
        name: when(is_pending, tag).otherwise(col(name)) for name, tag in tags.items()
    }
    return reassigned.withColumns(tag_updates).drop("gained", "lost")


def get_champion_changes(versions: DataFrame) -> DataFrame:
    """Replay runs and manual promotions in time order, and return the events that changed a series' champion.

    A manual promotion always takes effect; a run does if its MAE is at most the champion's. Between manual promotions
    the champion's MAE is therefore a running minimum, so the replay needs no iteration.
    """
    event_times = array(timestamp_millis("start_time"), col("promote_at"))
    events = versions.select(
        SERIES_KEY,
        "model_version",
        "run_id",
        "mae",
        posexplode(event_times).alias("manual", "at"),
    )
    grouping = Grouping.measure(versions)
    order_cols = ["at", "manual", "model_version", "run_id"]

    events = grouping.with_running(
        events.dropna(subset="at"), order_cols, orders=running_sum(col("manual"))
    )
    mae_since_manual_promotion = struct(
        (-col("orders")).alias("age"), coalesce("mae", lit(math.inf)).alias("mae")
    )
    events = grouping.with_running(
        events, order_cols, best=running_min(mae_since_manual_promotion)
    )
    promotions = events.filter((col("manual") == 1) | (col("mae") <= col("best.mae")))
    promotions = grouping.with_running(
        promotions,
        order_cols,
        before=running_max(struct(*order_cols), include_own_row=False),
    )
    changes = promotions.filter(
        ~col("model_version").eqNullSafe(col("before.model_version"))
    )
    changes = grouping.with_running(changes, order_cols, change_no=running_sum(lit(1)))
    return grouping.with_totals(changes, "run_id", n_changes=count("*")).select(
        SERIES_KEY,
        col("change_no").cast("int").alias("change_no"),
        col("at").alias("changed_at"),
        when(col("manual") == 1, "manual").otherwise("automatic").alias("change_kind"),
        "model_version",
        col("before.model_version").alias("previous_version"),
        (col("change_no") == col("n_changes")).alias("is_current"),
    )


def get_champion_periods(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each ``model`` that was a series' champion at a UTC midnight, with its effective date in ``since``.

    ``changes`` has the output schema of :func:`get_champion_changes`. Only the last change before each midnight is
    kept, so a series has at most one period per day. Versions missing from the registry get a null model.
    """
    by_day = changes.groupBy(
        SERIES_KEY, ceil_to_utc_date(col("changed_at")).alias("since")
    )
    periods = by_day.agg(
        max_by("model_version", struct("changed_at", "change_no")).alias(
            "model_version"
        )
    )
    models = versions.groupBy(SERIES_KEY, "model_version").agg(
        max_by(_model_struct(versions), "run_id").alias("model")
    )
    return periods.join(models, [SERIES_KEY, "model_version"], "left").select(
        SERIES_KEY, "since", "model"
    )


def assign_new_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign the next version number to each run, skipping those already registered. Expects one new run per series."""
    max_versions = versions.groupBy(SERIES_KEY).agg(
        F.max("model_version").alias("model_version")
    )
    unregistered = runs.join(versions.select("run_id"), "run_id", "left_anti").join(
        max_versions, SERIES_KEY, "left"
    )
    return unregistered.withColumns(
        {
            "model_version": coalesce("model_version", lit(0)) + 1,
            "aliases": array().cast("array<string>"),
        }
    )


def _model_struct(versions: DataFrame) -> Column:
    optional_cols = ["model_uri"] if "model_uri" in versions.columns else []
    return struct(
        "model_version", "run_id", "intercept", "model_inputs", *optional_cols
    )


def _routing_key(kind: str, name: Column) -> Column:
    return concat(lit(f"{kind}:"), name.cast("string"))


def _reassign_alias(
    versions: DataFrame, promotions: DataFrame, alias: str
) -> DataFrame:
    """Assign the alias exclusively to each series' ``winner`` version, and flag which ones ``gained`` or ``lost`` it."""
    joined = Grouping.measure(versions).attach(versions, promotions, "run_id")
    is_promoted = col("model_version") == col("winner")
    other_aliases = array_remove("aliases", alias)
    updates = {
        "aliases": when(is_promoted, array_append(other_aliases, alias))
        .when(~is_promoted, other_aliases)
        .otherwise(col("aliases")),
        "gained": is_promoted & ~has_alias(alias),
        "lost": ~is_promoted & has_alias(alias),
    }
    return joined.withColumns(updates).drop("winner")
