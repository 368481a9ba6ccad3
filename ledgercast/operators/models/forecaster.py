"""A global regression model for the whole panel, together with its input signature and imputation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, col, expr, lit, when

from ledgercast.functions.columns import quote, require_columns
from ledgercast.operators.features.scaling import pooled_medians
from ledgercast.operators.models.forest import Forest
from ledgercast.operators.models.large_boosting import (
    fit_boosted_trees,
    is_large_boosting,
)
from ledgercast.operators.models.large_forest import ForestTrainer, is_large_forest
from ledgercast.panel import LEDGER, Panel
from ledgercast.session import is_local, get_task_count
from ledgercast.sources.storage import (
    exists,
    materialize,
    read_json,
    write_json,
    write_dir_staged,
)

SEED = 42
FEATURE_VECTOR_COL = "feature_vector"
DEFAULT_FOREST_DEPTH = 5
# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30
# At this depth and above, cache each row's node ID per tree instead of traversing from the root on every pass.
# The cache is checkpointed every few passes, so losing an executor does not recompute the full lineage.
NODE_CACHE_DEPTH = 8
CHECKPOINT_INTERVAL = 5

# MLlib samples per partition, so the partition count affects the fitted tree model. It therefore has its own
# config key and is saved with the model.
TRAINING_PARTITIONS_KEY = "spark.ledgercast.trainingPartitions"
LOCAL_PARTITIONS = 8
PARTITION_ROWS = 250_000


@dataclass(frozen=True)
class CandidateModel:
    """A named, unfitted MLlib regressor."""

    name: str
    family: str
    estimator: Estimator


def get_training_partitions(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the number of partitions used for training.

    Unless configured, a cluster uses the smallest multiple of its shuffle parallelism that bounds the rows per task.
    """
    parallelism = LOCAL_PARTITIONS if is_local(spark) else get_task_count(spark)
    return int(
        spark.conf.get(
            TRAINING_PARTITIONS_KEY,
            str(
                parallelism * max(1, math.ceil(n_rows / (parallelism * PARTITION_ROWS)))
            ),
        )
    )


def random_forest(
    trees: int = 300, depth: int = DEFAULT_FOREST_DEPTH
) -> CandidateModel:
    """Create a random forest candidate that uses bootstrap sampling and considers all features at each split."""
    estimator = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="all",
        cacheNodeIds=depth >= NODE_CACHE_DEPTH,
        checkpointInterval=CHECKPOINT_INTERVAL,
        seed=SEED,
    )
    return CandidateModel(f"random_forest_{trees}x{depth}", "random_forest", estimator)


def gradient_boosting(
    trees: int = 100, depth: int = 3, learning_rate: float = 0.1
) -> CandidateModel:
    """Create a gradient-boosted trees candidate with squared-error loss."""
    estimator = GBTRegressor(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        lossType="squared",
        seed=SEED,
    )
    return CandidateModel(
        f"gradient_boosting_{trees}x{depth}", "gradient_boosting", estimator
    )


def make_ridge_candidate(reg_param: float) -> CandidateModel:
    """Create a ridge regression candidate on standardised features, solved in one pass."""
    return CandidateModel(
        f"ridge_{reg_param}",
        "linear",
        LinearRegression(regParam=reg_param, solver="normal"),
    )


def huber(epsilon: float = 1.35, max_iter: int = 20) -> CandidateModel:
    """Create an outlier-robust Huber regression candidate. Loss is linear for scaled residuals beyond ``epsilon``."""
    estimator = LinearRegression(
        loss="huber", regParam=0.001, maxIter=max_iter, epsilon=epsilon
    )
    return CandidateModel(f"huber_{epsilon}", "robust_linear", estimator)


@dataclass(frozen=True)
class Forecaster:
    """A fitted model with its ordered feature names, imputation medians and training partition count."""

    name: str
    features: tuple[str, ...]
    medians: dict[str, float]
    model: Transformer | Forest
    partitions: int

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` to every row."""
        require_columns(df, self.features)
        return self._predicted(df, _build_feature_vector(self.features, self.medians))

    def predict_from_array(self, df: DataFrame, inputs: Column) -> DataFrame:
        """Add a ``prediction`` from ``inputs``, an array of all features in signature order. Null arrays yield null."""
        predictions_df = self._predicted(
            df, coalesce(inputs, array_repeat(lit(0.0), len(self.features)))
        )
        return predictions_df.withColumn(
            "prediction", when(inputs.isNotNull(), col("prediction"))
        )

    def _predicted(self, df: DataFrame, inputs: Column) -> DataFrame:
        if isinstance(self.model, Forest):
            return df.withColumn("prediction", self.model.predict(inputs))
        return self.model.transform(
            df.withColumn(FEATURE_VECTOR_COL, array_to_vector(inputs))
        ).drop(FEATURE_VECTOR_COL)

    def depth(self) -> int:
        """Return the depth of the deepest tree. Only valid for tree ensembles."""
        return (
            self.model.depth
            if isinstance(self.model, Forest)
            else max(tree.depth for tree in self.model.trees)
        )

    def importances(self) -> dict[str, float] | None:
        """Return each feature's share of the reduction in squared error, or None if the model is not tree-based."""
        if isinstance(self.model, Forest):
            return dict(zip(self.features, self.model.importances))
        if not hasattr(type(self.model), "featureImportances"):
            return None
        return dict(
            zip(self.features, self.model.featureImportances.toArray().tolist())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, writing ``signature.json`` last so that a partially written model cannot be loaded."""
        is_forest = isinstance(self.model, Forest)
        write_model = (
            partial(self.model.save, spark)
            if is_forest
            else PipelineModel([self.model]).save
        )
        write_dir_staged(spark, f"{path}/stages", write_model)
        signature = {
            "name": self.name,
            "features": self.features,
            "dtype": "double",
            "medians": self.medians,
        }
        write_json(
            spark,
            f"{path}/signature.json",
            {**signature, "partitions": self.partitions},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        """Load a model written by :meth:`save`."""
        signature = read_json(spark, f"{path}/signature.json")
        is_forest = exists(spark, f"{path}/stages/forest.json")
        model = (
            Forest.load(spark, f"{path}/stages")
            if is_forest
            else PipelineModel.load(f"{path}/stages").stages[0]
        )
        features = tuple(signature["features"])
        return cls(
            signature["name"],
            features,
            signature["medians"],
            model,
            signature["partitions"],
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors, materialised in shared storage for reuse across candidates."""

    vectors: DataFrame
    n_rows: int
    features: tuple[str, ...]
    medians: dict[str, float]
    partitions: int

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        features: Sequence[str],
        panel: Panel = LEDGER,
        impute: bool = True,
    ) -> TrainingSet:
        """Vectorise labelled rows, imputing nulls with exact pooled medians. Disable ``impute`` for null-free input.

        Rows are repartitioned and sorted by series and date, so training does not depend on input order.
        """
        medians = pooled_medians(df, features) if impute else {}
        partitions = get_training_partitions(df.sparkSession, n_rows := df.count())
        sorted_df = df.repartition(partitions, *panel.index).sortWithinPartitions(
            *panel.index
        )
        label = col(panel.target).cast("double").alias("label")
        vectors = materialize(
            sorted_df.select(
                array_to_vector(_build_feature_vector(features, medians)).alias(
                    FEATURE_VECTOR_COL
                ),
                label,
            )
        )
        return cls(vectors, n_rows, tuple(features), medians, partitions)

    def restricted_to(self, feature_indices: Sequence[int]) -> TrainingSet:
        """Return the same rows with only the features at ``feature_indices``."""
        arrays_df = self.vectors.select(
            vector_to_array(col(FEATURE_VECTOR_COL)).alias("cells"), "label"
        )
        sliced_vector = array_to_vector(
            expr(f"array({', '.join(f'cells[{i}]' for i in feature_indices)})")
        )
        features = tuple(self.features[i] for i in feature_indices)
        return replace(
            self,
            vectors=arrays_df.select(sliced_vector.alias(FEATURE_VECTOR_COL), "label"),
            features=features,
        )

    def fit(
        self,
        candidate: CandidateModel,
        trainer_cache: dict[tuple[int, int], ForestTrainer] | None = None,
    ) -> Forecaster:
        """Fit one candidate.

        If given, ``trainer_cache`` holds large-forest trainers so that a later, deeper fit only adds the extra levels.
        """
        if not self.n_rows:
            raise ValueError("No series has enough labelled rows to train on.")
        estimator = (
            candidate.estimator.copy()
            .setFeaturesCol(FEATURE_VECTOR_COL)
            .setLabelCol("label")
        )
        if is_large_forest(
            estimator.setPredictionCol("prediction"), self.n_rows, len(self.features)
        ):
            model = self._large_forest(estimator, trainer_cache)
        elif is_large_boosting(estimator, self.n_rows, len(self.features)):
            model = fit_boosted_trees(estimator, self.vectors, self.n_rows)
        else:
            model = estimator.fit(self.vectors)
        return Forecaster(
            candidate.name, self.features, self.medians, model, self.partitions
        )

    def _large_forest(
        self, estimator: RandomForestRegressor, trainer_cache: dict | None
    ) -> Forest:
        cache_key = (estimator.getNumTrees(), estimator.getSeed())
        depth = estimator.getMaxDepth()
        if trainer_cache is None:
            return ForestTrainer(estimator, self.vectors, self.n_rows).grow(depth)
        if cache_key not in trainer_cache or trainer_cache[cache_key].depth > depth:
            trainer_cache[cache_key] = ForestTrainer(
                estimator, self.vectors, self.n_rows
            )
        return trainer_cache[cache_key].grow(depth, goes_on=True)


def _build_feature_vector(features: Sequence[str], medians: dict[str, float]) -> Column:
    """Build the imputed feature array. Features that were all null in training were set to 0 and carry no weight."""
    elements_sql = ", ".join(
        f"coalesce(double({quote(name)}), double('{medians.get(name, 0.0)!r}'))"
        for name in features
    )
    return expr(f"array({elements_sql})")
