"""An isolation forest on Spark (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Spark samples the data, fits the trees in parallel and scores rows within their partitions. The model has fewer
than ``2 * trees * sample_size`` nodes regardless of data size, so it is serialized with the scoring tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimforge.anomaly.sampling import sample_rows_per_tree
from claimforge.anomaly.scaling import FeatureScale, fit_scales, standardize
from claimforge.tasks.trees import PackedForest, average_path_length, grow_tree
from claimforge.workspace import materialize_with_count

NODE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int32(),
        "node_id": pa.int32(),
        "depth": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_id": pa.int32(),
        "right_id": pa.int32(),
        "size": pa.int32(),
    }
)
SCALING_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "mean": pa.float64(),
        "deviation": pa.float64(),
        "cutoff": pa.float64(),
    }
)

MAX_SAMPLED_ROWS = 1_000_000
NEUTRAL_SCORE = -0.5


@dataclass(frozen=True)
class ForestOptions:
    """Isolation forest hyperparameters: number of trees, sample size per tree and random seed."""

    trees: int = 100
    sample_size: int = 256
    seed: int = 42

    def __post_init__(self):
        if (
            min(self.trees, self.sample_size) < 1
            or self.trees * self.sample_size > MAX_SAMPLED_ROWS
        ):
            raise ValueError(
                f"trees and sample_size must be positive and draw at most {MAX_SAMPLED_ROWS} rows"
            )


@dataclass(frozen=True)
class Forest:
    """A fitted isolation forest model.

    Attributes:
        scales: Standardization parameters for each input feature.
        nodes: One row per tree node. Values at or below the threshold go left; leaves have no feature.
        cutoff: The raw score below which a row is flagged, or ``None`` until the model is calibrated.
    """

    scales: Sequence[FeatureScale]
    nodes: pa.Table
    cutoff: float | None = None

    @property
    def features(self) -> list[str]:
        """The input column names."""
        return [scale.feature for scale in self.scales]

    @property
    def sample_size(self) -> int:
        """The number of training rows per tree."""
        return max(self.nodes["size"].to_pylist(), default=0)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``mean_path_length`` and ``raw_score``, between -1 (most anomalous) and 0, without a shuffle."""
        if self.nodes.num_rows == 0:
            return df.withColumns(
                {"mean_path_length": F.lit(0.0), "raw_score": F.lit(NEUTRAL_SCORE)}
            )
        packed_forest = PackedForest(
            self.nodes.to_pylist(), [scale.z_name for scale in self.scales]
        )

        @F.arrow_udf("double")
        def mean_path_length(*z_scores: pa.Array) -> pa.Array:
            return pa.array(packed_forest.mean_path_length(np.column_stack(z_scores)))

        expected_length = average_path_length(self.sample_size)
        raw_score = (
            -F.pow(2.0, -F.col("mean_path_length") / expected_length)
            if expected_length
            else F.lit(NEUTRAL_SCORE)
        )
        path_length_col = mean_path_length(
            *(F.expr(scale.z_score) for scale in self.scales)
        )
        return df.withColumn("mean_path_length", path_length_col).withColumn(
            "raw_score", raw_score
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ``nodes`` and ``scaling`` tables to a new directory. Never overwrites an existing model."""
        scaling_rows = [
            {**scale._asdict(), "cutoff": self.cutoff} for scale in self.scales
        ]
        tables = {
            "nodes": self.nodes,
            "scaling": pa.Table.from_pylist(scaling_rows, SCALING_SCHEMA),
        }
        for name, table in tables.items():
            spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a model written by :meth:`save`."""
        scaling_rows = (
            spark.read.schema(from_arrow_schema(SCALING_SCHEMA))
            .parquet(f"{path}/scaling")
            .collect()
        )
        scales = [
            FeatureScale(row.feature, row.mean, row.deviation) for row in scaling_rows
        ]
        return cls(scales, read_nodes(spark, path).toArrow(), scaling_rows[0].cutoff)


def read_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Read the tree nodes of a saved model."""
    return spark.read.schema(from_arrow_schema(NODE_SCHEMA)).parquet(
        f"{model_path}/nodes"
    )


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    options: ForestOptions = ForestOptions(),
    row_count: int | None = None,
) -> Forest:
    """Standardize ``features``, which must be non-null, and fit an isolation forest on them.

    The features are materialized and counted first, unless the caller has done so and passes ``row_count``.
    """
    if row_count is None:
        df, row_count = materialize_with_count(df.select(*features))
    scales = fit_scales(df, features)
    if row_count == 0:
        return Forest(scales, NODE_SCHEMA.empty_table())
    z_names = [scale.z_name for scale in scales]
    seed = options.seed

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree_id"][0].as_py()
        rng = np.random.default_rng(np.random.SeedSequence(seed, spawn_key=(tree_id,)))
        nodes = grow_tree(np.column_stack(sample.select(z_names).columns), z_names, rng)
        return pa.Table.from_pylist(
            [{"tree_id": tree_id, **node} for node in nodes], NODE_SCHEMA
        )

    samples_df = sample_rows_per_tree(
        df,
        row_count,
        features,
        options.trees,
        min(options.sample_size, row_count),
        seed,
    )
    # Repartition explicitly, or Spark would coalesce the small samples into a single task.
    num_partitions = min(options.trees, df.sparkSession.sparkContext.defaultParallelism)
    by_tree = (
        standardize(samples_df, scales)
        .repartition(num_partitions, "tree_id")
        .groupBy("tree_id")
    )
    return Forest(
        scales, by_tree.applyInArrow(fit_tree, from_arrow_schema(NODE_SCHEMA)).toArrow()
    )
