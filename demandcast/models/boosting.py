"""The forecaster: histogram-based gradient-boosted trees with squared-error loss, stored as a Spark ML model."""

import json
import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from demandcast.columns import SHOP_ITEM_MONTH_KEYS
from demandcast.functions.numbers import clip
from demandcast.models.binning import (
    ColumnSelection,
    build_binned_blocks,
    build_encoded_blocks,
    plan_bins,
)
from demandcast.models.ensemble import as_spark_model
from demandcast.models.growing import (
    SAMPLING_BUCKETS,
    GrowthConfig,
    BlockCache,
    Node,
    compute_rmse_by_tree,
    grow_trees,
)
from demandcast.session import (
    NARROW_ROW_ARROW_SETTINGS,
    run_concurrently,
    session_settings,
)
from demandcast.settings import DEFAULTS
from demandcast.sources import files
from demandcast.sources.outputs import Outputs
from demandcast.sources.scratch import get_checkpoint_root

# Fixed boosting hyperparameters, excluded from tuning.
LEARNING_RATE = 0.1
SEED = 0
MAX_BINS = 255

# Replaces null features. It exceeds every 64-bit id, so a single split can isolate missing values, and
# it takes the same branch as the NaN that a saved model's VectorAssembler substitutes for null.
MISSING_SENTINEL = 1e19

# Training uses one core per MIN_PARTITION_ROWS rows, and adds a task wave when partitions would exceed MAX_PARTITION_ROWS.
MIN_PARTITION_ROWS = 250_000
MAX_PARTITION_ROWS = 12_000_000

# Fewer rows than this do not justify the overhead of a separate task, regardless of the requested partition count.
MIN_TASK_ROWS = 100_000

_FIT_METADATA_FILE = "_fit.json"


@dataclass(frozen=True)
class TreeParams:
    """Ensemble hyperparameters. The first tree is applied without shrinkage, so few trees are needed.

    Attributes:
        min_leaf_weight: Minimum weight of a leaf; under squared error every row has weight 1.
        max_depth: Maximum number of splits from the root to a leaf.
        max_leaves: Maximum number of leaves per tree. Trees grow level-wise, so this acts as a second depth limit.
        row_fraction: Fraction of rows sampled for each tree.
        feature_fraction: Fraction of features considered at each split.
        trees: Number of trees.
    """

    min_leaf_weight: float = 20.0
    max_depth: int = 6
    max_leaves: int = 512
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    trees: int = 10

    @property
    def fitted_depth(self) -> int:
        """The effective depth limit, given both ``max_depth`` and ``max_leaves``."""
        return min(self.max_depth, int(math.log2(self.max_leaves)))

    def regressor(self) -> GBTRegressor:
        """Return the equivalent Spark ML regressor, whose params are recorded on the fitted model."""
        return GBTRegressor(
            predictionCol="raw_prediction",
            lossType="squared",
            # Spark fits each tree to twice the residual, so halving the step size gives the intended learning rate.
            stepSize=LEARNING_RATE / 2,
            seed=SEED,
            maxBins=MAX_BINS,
            maxIter=self.trees,
            maxDepth=self.fitted_depth,
            minInstancesPerNode=math.ceil(self.min_leaf_weight),
            subsamplingRate=self.row_fraction,
            featureSubsetStrategy=str(float(self.feature_fraction)),
        )


@dataclass(frozen=True)
class FitSpec:
    """Training specification for one forecaster. ``where`` is an optional SQL predicate that filters the rows."""

    features: Sequence[str]
    params: TreeParams = TreeParams()
    label: str = "label"
    where: str | None = None


@dataclass(frozen=True)
class Forecaster:
    """A fitted tree ensemble with its ordered feature columns and its training row and partition counts.

    ``train_errors`` holds the training RMSE after each tree, and is only available without row subsampling.
    If ``formula`` (the sum of the trees as a SQL expression) is set, it is used for scoring.
    """

    features: list[str]
    trees: GBTRegressionModel
    train_rows: int | None = None
    fit_partitions: int | None = None
    train_errors: list[float] | None = None
    formula: str | None = None

    def to_spark_ml(self) -> PipelineModel:
        """Convert to a Spark ML pipeline that can be saved and used without this package."""
        assembler = VectorAssembler(
            inputCols=self.features, outputCol="features", handleInvalid="keep"
        )
        return PipelineModel([assembler, self.trees])

    def save(self, outputs: Outputs, name: str = "model") -> None:
        """Save the model as a job output. Refuses to overwrite a directory that was not written by a job."""
        path = outputs.claim(name)
        self.to_spark_ml().write().overwrite().save(path)
        metadata = {
            "train_rows": self.train_rows,
            "fit_partitions": self.fit_partitions,
        }
        files.write_text(
            outputs.spark, files.child(path, _FIT_METADATA_FILE), json.dumps(metadata)
        )

    @classmethod
    def load(cls, path: str) -> "Forecaster":
        spark = SparkSession.active()
        metadata_path = files.child(path, _FIT_METADATA_FILE)
        assembler, trees = PipelineModel.load(path).stages
        metadata = (
            json.loads(files.read_text(spark, metadata_path))
            if files.exists(spark, metadata_path)
            else {}
        )
        return cls(assembler.getInputCols(), trees, **metadata)


def _to_double_sql(name: str) -> str:
    return f"coalesce(nanvl(double({name}), NULL), {MISSING_SENTINEL}D)"


def assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column. Converting from an array is twice as fast as using VectorAssembler."""
    features_sql = ", ".join(map(_to_double_sql, features))
    return rows.withColumn("features", array_to_vector(expr(f"array({features_sql})")))


def get_training_partition_count(rows: int, cores: int, at_least: int) -> int:
    """Return the training partition count, using full task waves once there are enough rows for every core."""
    num_waves = math.ceil(rows / (cores * MAX_PARTITION_ROWS))
    return max(at_least, min(num_waves * cores, rows // MIN_PARTITION_ROWS))


def _validate_params(params: TreeParams) -> None:
    if not (0 < params.row_fraction <= 1 and 0 < params.feature_fraction <= 1):
        raise ValueError(
            "row_fraction and feature_fraction must be above 0 and at most 1"
        )
    if params.trees < 1 or params.min_leaf_weight <= 0 or params.fitted_depth < 0:
        raise ValueError(
            "trees and min_leaf_weight must be positive, and max_depth must not be negative"
        )


def _get_distinct_features(fits: Sequence[FitSpec]) -> list[str]:
    return list(dict.fromkeys(name for fit in fits for name in fit.features))


def _build_selection(
    fits: Sequence[FitSpec], keys: Sequence[str], aliases: dict[str, str]
) -> ColumnSelection:
    """Select the columns for fits on the same rows, updating ``aliases`` (SQL expression -> column name) in place."""

    def get_or_create_alias(expression: str) -> str:
        return aliases.setdefault(expression, f"value_{len(aliases)}")

    label_cols, bucket_cols = [], []
    for fit in fits:
        label_sql = f"coalesce(double({fit.label}), double('NaN'))"
        # Hash values in single precision so that a table with downcast types samples the same rows.
        hash_inputs = [
            *map(_to_double_sql, keys),
            *(
                f"float({value})"
                for value in [*map(_to_double_sql, fit.features), label_sql]
            ),
        ]
        label_cols.append(get_or_create_alias(label_sql))
        bucket_cols.append(
            get_or_create_alias(
                f"pmod(xxhash64({', '.join(hash_inputs)}), {SAMPLING_BUCKETS})"
            )
            if fit.params.row_fraction < 1
            else None
        )
    flag_col = (
        get_or_create_alias(f"if({fits[0].where}, 1, 0)") if fits[0].where else None
    )
    return ColumnSelection(
        [
            get_or_create_alias(_to_double_sql(name))
            for name in _get_distinct_features(fits)
        ],
        label_cols,
        bucket_cols,
        flag_col,
    )


def _fit_group(
    spark: SparkSession,
    cache: BlockCache,
    coded: RDD,
    fits: Sequence[FitSpec],
    selection: ColumnSelection,
    partitions: int,
) -> list[Forecaster]:
    binning = plan_bins(spark, coded, selection, MAX_BINS)
    features = _get_distinct_features(fits)
    partitions = get_training_partition_count(
        binning.rows, spark.sparkContext.defaultParallelism, partitions
    )
    blocks = build_binned_blocks(
        coded,
        selection,
        binning,
        min(partitions, math.ceil(binning.rows / MIN_TASK_ROWS)),
    )
    configs = [
        GrowthConfig(
            list(map(features.index, fit.features)),
            [1.0] + [LEARNING_RATE] * (fit.params.trees - 1),
            fit.params.fitted_depth,
            math.ceil(fit.params.min_leaf_weight),
            fit.params.row_fraction,
            fit.params.feature_fraction,
        )
        for fit in fits
    ]

    def build_forecaster(
        fit: FitSpec, config: GrowthConfig, trees: list[list[Node]]
    ) -> Forecaster:
        model = as_spark_model(
            spark,
            trees,
            [binning.edges[idx] for idx in config.features],
            fit.params.regressor(),
        )
        train_errors = (
            compute_rmse_by_tree(trees, config.rates)
            if config.row_fraction == 1
            else None
        )
        return Forecaster(
            list(fit.features), model, binning.rows, partitions, train_errors
        )

    fit_results = zip(fits, configs, grow_trees(cache, blocks, binning, configs, SEED))
    return run_concurrently(
        spark, [partial(build_forecaster, *result) for result in fit_results], len(fits)
    )


def fit_forecasters(
    train_df: DataFrame,
    fits: Sequence[FitSpec],
    partitions: int = DEFAULTS.fit_partitions,
    parallelism: int = 4,
) -> list[Forecaster]:
    """Fit one forecaster per spec in a single scan of ``train_df``, with the same results as fitting each separately.

    Up to ``parallelism`` fits with the same row filter train together, sharing one cached copy of the features and every
    pass over it. Fits with different filters run sequentially, so the cache size does not grow with their number.
    """
    if parallelism < 1:
        raise ValueError("parallelism must be positive")
    if not fits:
        return []
    spark = train_df.sparkSession
    fits_by_filter = {}
    aliases = {}
    models = {}
    for fit_idx, fit in enumerate(fits):
        _validate_params(fit.params)
        fits_by_filter.setdefault(fit.where, {})[fit_idx] = fit
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_root(spark))
    fit_batches = [
        dict(batch)
        for group in fits_by_filter.values()
        for batch in batched(group.items(), parallelism)
    ]
    keys = [name for name in SHOP_ITEM_MONTH_KEYS if name in train_df.columns]
    selections = [
        _build_selection(list(batch.values()), keys, aliases) for batch in fit_batches
    ]
    examples_df = train_df.selectExpr(
        *(f"{expression} AS {name}" for expression, name in aliases.items())
    )
    with (
        session_settings(spark, NARROW_ROW_ARROW_SETTINGS),
        closing(BlockCache(spark)) as source_cache,
        source_cache.replaced_by(
            build_encoded_blocks(examples_df, partitions)
        ) as encoded_rdd,
    ):
        for batch, selection in zip(fit_batches, selections):
            # The last batch reuses the source cache, so its binned blocks evict the encoded ones.
            with closing(
                source_cache if batch is fit_batches[-1] else BlockCache(spark)
            ) as cache:
                models.update(
                    zip(
                        batch,
                        _fit_group(
                            spark,
                            cache,
                            encoded_rdd,
                            list(batch.values()),
                            selection,
                            partitions,
                        ),
                    )
                )
    return [models[fit_idx] for fit_idx in range(len(fits))]


def fit_forecaster(
    train_df: DataFrame,
    features: Sequence[str],
    params: TreeParams = TreeParams(),
    label: str = "label",
    partitions: int = DEFAULTS.fit_partitions,
) -> Forecaster:
    """Fit a forecaster on all rows of ``train_df``, treating ``features`` as continuous.

    The input is read once and cached as compressed blocks. The partition count starts at ``partitions`` and scales up
    for large inputs or down for small ones. The model depends only on the data, not on file layout, partitioning or core
    count: rows are sampled by a hash of their keys and values, so duplicates are included or excluded together.
    """
    return fit_forecasters(train_df, [FitSpec(features, params, label)], partitions)[0]


def formula_input_name(feature_idx: int) -> str:
    """Return the column name that a forecaster's ``formula`` uses to reference a feature."""
    return f"_feature_{feature_idx}"


def predict_sales(
    model: Forecaster, rows: DataFrame, max_units: float = DEFAULTS.max_units
) -> DataFrame:
    """Add ``raw_prediction`` and ``prediction``, which is clipped to the range from 0 to ``max_units``."""
    if model.formula is None:
        scored_df = model.trees.transform(assemble_features(rows, model.features)).drop(
            "features"
        )
    else:
        input_cols = {
            formula_input_name(idx): expr(_to_double_sql(name))
            for idx, name in enumerate(model.features)
        }
        scored_df = (
            rows.withColumns(input_cols)
            .withColumn("raw_prediction", expr(model.formula))
            .drop(*input_cols)
        )
    return scored_df.withColumn("prediction", clip("raw_prediction", max_units))
