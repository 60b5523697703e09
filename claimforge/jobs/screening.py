"""Screen new inpatient claims against saved provider baselines and a model trained on historical claims."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.anomaly.detection import (
    CONTAMINATION,
    apply_model,
    check_contamination,
    detect_anomalies,
)
from claimforge.anomaly.features import (
    CLAIM_FEATURES,
    add_baseline_deviation,
    compute_provider_baselines,
    build_review_queue,
)
from claimforge.anomaly.forest import Forest, ForestOptions
from claimforge.jobs.exports import Exports, export_tables
from claimforge.layout import INPATIENT
from claimforge.sources import files
from claimforge.sources.delimited import write_table
from claimforge.sources.staged import StagedTables

log = logging.getLogger(__name__)

BASELINES = "provider_baselines"
SCORED = "scored_claims"
REVIEW_QUEUE = "review_queue"


def run_claim_screening(
    spark: SparkSession,
    staged_dir: str,
    out_dir: str,
    start_date: date,
    contamination: float = CONTAMINATION,
    seed: int = ForestOptions.seed,
    model_dir: str | None = None,
) -> Exports:
    """Screen staged inpatient claims from ``start_date`` onward, overwriting ``scored_claims`` and ``review_queue``.

    A model is trained on all other claims, including undated ones, and saved to a new versioned directory under
    ``out_dir/models``. If ``model_dir`` points to a previous run's model, it is reused and no history is read.
    """
    claims = StagedTables(spark, staged_dir).claims(INPATIENT).drop("claim_type")
    is_new = F.col("clm_from_dt") >= start_date
    if model_dir is None:
        latest_version = next(
            files.list_names_descending(spark, f"{out_dir}/models", "[0-9]*"), "0"
        )
        model_dir = f"{out_dir}/models/{int(latest_version) + 1:06d}"
        save_screening_model(
            claims.filter(~is_new | F.isnull("clm_from_dt")),
            model_dir,
            contamination,
            seed,
        )
    return screen_claims(claims.filter(is_new), model_dir, out_dir)


def save_screening_model(
    training_df: DataFrame,
    model_dir: str,
    contamination: float = CONTAMINATION,
    seed: int = ForestOptions.seed,
) -> None:
    """Fit the provider baselines, scaling parameters, forest and threshold, and save them to a new directory."""
    check_contamination(contamination)
    spark = training_df.sparkSession
    baselines = write_table(
        compute_provider_baselines(training_df),
        f"{model_dir}/{BASELINES}",
        "parquet",
        overwrite=False,
    )
    features = add_baseline_deviation(training_df, baselines.read(spark)).select(
        *CLAIM_FEATURES
    )
    detection = detect_anomalies(
        features, CLAIM_FEATURES, contamination, ForestOptions(seed=seed)
    )
    detection.model.save(spark, model_dir)
    files.write_success_marker(spark, model_dir)
    log.info(
        "Fitted %d claims and saved the model in %s", detection.row_count, model_dir
    )


def screen_claims(claims: DataFrame, model_dir: str, out_dir: str) -> Exports:
    """Score each claim using only the saved model, so new claims never affect each other's scores.

    Claims with complete features are written to ``scored_claims``, and the rest to ``review_queue`` with a
    ``reason``. If the model was trained on fewer than two claims, claims with complete features are queued as
    well, with the reason ``no_model``.
    """
    spark = claims.sparkSession
    files.require(spark, f"{model_dir}/{files.SUCCESS_MARKER}")
    model = Forest.load(spark, model_dir)
    claims_with_baselines = add_baseline_deviation(
        claims, spark.read.parquet(f"{model_dir}/{BASELINES}")
    )
    claims_with_baselines = claims_with_baselines.withColumnRenamed(
        "provider_claims", "history_claims"
    )
    can_score = model.sample_size > 1
    builders = {
        SCORED: lambda: apply_model(
            claims_with_baselines if can_score else claims_with_baselines.limit(0),
            model,
        ),
        REVIEW_QUEUE: lambda: build_review_queue(
            claims_with_baselines, otherwise=None if can_score else "no_model"
        ),
    }
    return export_tables(spark, builders, out_dir, "parquet").raise_failures()
