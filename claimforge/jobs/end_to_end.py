"""Run all batch jobs in dependency order, from raw files to appeal letters, as a resumable pipeline."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.appeals import Drafter
from claimforge.functions.columns import alias_expressions
from claimforge.functions.frames import union_by_name
from claimforge.functions.measures import MONEY_TOTAL, REVENUE_AT_RISK, TOTAL_COLLECTED
from claimforge.jobs import appeals, cleaning, dashboards, reports, scoring, staging
from claimforge.jobs.exports import JobError
from claimforge.session import run_concurrently
from claimforge.sources import files
from claimforge.sources.delimited import read_delimited

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = {
    "clean_lines": "BIGINT",
    "claim_count": "BIGINT",
    "total_payment": MONEY_TOTAL,
    "revenue_at_risk": MONEY_TOTAL,
    "transition_count": "BIGINT",
    "scored_claims": "BIGINT",
    "flagged_claims": "BIGINT",
    "appeal_count": "BIGINT",
}


class Stage(NamedTuple):
    """A pipeline stage: a job that takes an output directory, and its upstream dependencies."""

    run: Callable[[str], object]
    needs: tuple[str, ...] = ()


@dataclass
class PipelineStatus:
    """Stages that have finished, failed in this run, or were blocked by an upstream failure."""

    finished: list[str] = field(default_factory=list)
    failed: dict[str, BaseException] = field(default_factory=dict)
    blocked: list[str] = field(default_factory=list)

    def raise_failures(self) -> None:
        """Raise :class:`JobError` if any stage failed."""
        if self.failed:
            message = f"Failed: {', '.join(self.failed)}. Not started: {', '.join(self.blocked) or 'none'}."
            raise JobError(message) from next(iter(self.failed.values()))


def run_end_to_end(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    drafter: Drafter = Drafter(),
    compression: str = "gzip",
) -> PipelineStatus:
    """Run all stages, writing each stage's output and success marker to its own directory under ``out_dir``.

    Independent stages run concurrently. A failed stage blocks only its downstream stages.
    Rerunning with the same ``out_dir`` skips finished stages, so new raw data requires a new ``out_dir``.
    ``compression`` applies to the cleaned files, which uncompressed are larger than all other outputs combined.
    """
    stages = _build_stages(spark, raw_dir, out_dir, drafter, compression)
    status = PipelineStatus(
        finished=[
            name
            for name in stages
            if files.has_success_marker(spark, f"{out_dir}/{name}")
        ]
    )

    def run_stage(name: str) -> None:
        stages[name].run(f"{out_dir}/{name}")
        files.write_success_marker(spark, f"{out_dir}/{name}")

    pending = [name for name in stages if name not in status.finished]
    while ready := [
        name for name in pending if set(stages[name].needs) <= set(status.finished)
    ]:
        for name, future in run_concurrently(
            spark, {name: partial(run_stage, name) for name in ready}
        ).items():
            pending.remove(name)
            if (error := future.exception()) is not None:
                log.error("Stage %s failed: %s", name, error)
                status.failed[name] = error
            else:
                status.finished.append(name)
    status.blocked = pending
    return status


def _build_stages(
    spark: SparkSession, raw_dir: str, out_dir: str, drafter: Drafter, compression: str
) -> Mapping[str, Stage]:
    staged_dir = f"{out_dir}/staged"
    scores_path = f"{out_dir}/scores/{scoring.ALL_SCORES}"
    flags_path = f"{out_dir}/scores/{scoring.SEVERE_FLAGS}"
    return {
        "clean": Stage(
            lambda out: cleaning.run_cleaning(
                spark, raw_dir, out, scored_file=False, compression=compression
            )
        ),
        "staged": Stage(lambda out: staging.run_staging(spark, raw_dir, out)),
        "financial": Stage(
            lambda out: reports.run_financial_reports(
                spark, staged_dir, out
            ).raise_failures(),
            ("staged",),
        ),
        "clinical": Stage(
            lambda out: reports.run_clinical_reports(
                spark, staged_dir, out
            ).raise_failures(),
            ("staged",),
        ),
        "scores": Stage(
            lambda out: scoring.run_anomaly_detection(spark, staged_dir, out),
            ("staged",),
        ),
        "revenue_dashboard": Stage(
            lambda out: dashboards.run_revenue_dashboard(spark, staged_dir, out),
            ("staged",),
        ),
        "executive_dashboard": Stage(
            lambda out: dashboards.run_executive_dashboard(
                spark, staged_dir, out, flags_path
            ),
            ("staged", "scores"),
        ),
        "appeals": Stage(
            lambda out: appeals.run_appeal_batch(
                spark, scores_path, out, drafter=drafter
            ),
            ("scores",),
        ),
    }


def summarize_run(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return one row of control totals from the outputs in ``out_dir``. Totals for unfinished stages are 0."""

    def read_export(path: str) -> DataFrame:
        return read_delimited(spark, f"{out_dir}/{path}", separator=",")

    readers = {
        "clean": lambda: read_export(f"clean/{cleaning.REPORT}")
        .filter(F.col("output_name").isin(*cleaning.CLAIM_OUTPUTS))
        .selectExpr("bigint(rows_out) AS clean_lines"),
        "revenue_dashboard": lambda: spark.read.parquet(
            f"{out_dir}/revenue_dashboard/claims"
        ).agg(
            *alias_expressions(
                claim_count="count(*)",
                total_payment=TOTAL_COLLECTED,
                revenue_at_risk=REVENUE_AT_RISK,
            )
        ),
        "clinical": lambda: read_export("clinical/care_transitions").selectExpr(
            "count(*) AS transition_count"
        ),
        "scores": lambda: read_export(f"scores/{scoring.FLAG_SUMMARY}").selectExpr(
            "bigint(scored_claims) AS scored_claims",
            "bigint(flagged_claims) AS flagged_claims",
        ),
        "appeals": lambda: spark.read.parquet(f"{out_dir}/appeals/appeals").selectExpr(
            "count(*) AS appeal_count"
        ),
    }
    defaults = spark.range(1).selectExpr(
        *(f"CAST(0 AS {dtype}) AS {name}" for name, dtype in SUMMARY_COLUMNS.items())
    )
    metric_dfs = [
        read()
        for stage, read in readers.items()
        if files.has_success_marker(spark, f"{out_dir}/{stage}")
    ]
    totals = {
        name: f"CAST(sum({name}) AS {dtype})" for name, dtype in SUMMARY_COLUMNS.items()
    }
    return union_by_name([defaults, *metric_dfs]).agg(*alias_expressions(**totals))
