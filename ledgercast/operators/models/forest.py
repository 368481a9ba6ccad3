"""A fitted forest stored as NumPy arrays for vectorised batch prediction."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from ledgercast.operators.models.routing import SPLIT_DTYPE, TreeRouter
from ledgercast.sources.storage import read_bytes, read_json, write_bytes, write_json

NODE_DTYPE = np.dtype([*SPLIT_DTYPE.descr, ("mean", "<f8")])
FILE_NODES = 1 << 18


@dataclass(frozen=True, eq=False)
class Forest:
    """Trees as ``NODE_DTYPE`` arrays, their maximum ``depth``, and each feature's share of squared-error reduction."""

    trees: list[np.ndarray]
    depth: int
    importances: list[float]

    @cached_property
    def predict(self) -> Callable[[Column], Column]:
        """Return a UDF that maps a feature array to the mean prediction of all trees. The trees are broadcast once."""
        broadcast_router = SparkSession.active().sparkContext.broadcast(
            TreeRouter(self.trees, self.depth)
        )
        n_trees = len(self.trees)

        @arrow_udf("double")
        def predict_batch(inputs: pa.Array) -> pa.Array:
            if not len(inputs):
                return pa.array([], pa.float64())
            feature_matrix = (
                inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), -1)
            )
            return pa.array(
                broadcast_router.value.total(
                    np.ascontiguousarray(feature_matrix.T, float)
                )
                / n_trees
            )

        return predict_batch

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the nodes in files of bounded size, writing ``forest.json`` last."""
        nodes = np.concatenate(self.trees)
        shards = {
            f"nodes-{start}.bin": nodes[start : start + FILE_NODES]
            for start in range(0, len(nodes), FILE_NODES)
        }
        for name, shard in shards.items():
            write_bytes(spark, f"{path}/{name}", shard.tobytes())
        manifest = {"files": list(shards), "tree_sizes": list(map(len, self.trees))}
        write_json(
            spark,
            f"{path}/forest.json",
            {**manifest, "depth": self.depth, "importances": self.importances},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a forest written by :meth:`save`."""
        manifest = read_json(spark, f"{path}/forest.json")
        nodes = np.concatenate(
            [
                np.frombuffer(read_bytes(spark, f"{path}/{name}"), NODE_DTYPE)
                for name in manifest["files"]
            ]
        )
        return cls(
            np.split(nodes, np.cumsum(manifest["tree_sizes"])[:-1]),
            manifest["depth"],
            manifest["importances"],
        )
