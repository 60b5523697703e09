"""Refresh the tables for the executive and revenue-cycle dashboards."""

from pyspark.sql import SparkSession

from claimforge.anomaly.flags import get_most_severe_claims
from claimforge.functions.measures import get_measure_columns
from claimforge.jobs.exports import Exports, export_tables
from claimforge.jobs.scoring import read_scored_file
from claimforge.layout import INPATIENT, INSTITUTIONAL
from claimforge.operators import financial, revenue
from claimforge.operators.exposure import executive_summary
from claimforge.sources.delimited import write_table
from claimforge.sources.staged import StagedTables, claims_table

KPI_CARD_MEASURES = (
    "total_billed_amount",
    "total_revenue_collected",
    "revenue_at_risk",
    "denial_rate_pct",
)


def run_executive_dashboard(
    spark: SparkSession, staged_dir: str, out_dir: str, scored_path: str | None = None
) -> Exports:
    """Overwrite ``summary``, ``top_denial_codes`` and ``top_hospitals``.

    If the claims have no denied amounts, revenue at risk falls back to the most severe flagged claims in
    ``scored_path`` or, if no scored file is given, to claims with unusually high line counts.

    Raises:
        NotStagedError: If the institutional claims have not been staged.
    """
    staged = StagedTables(spark, staged_dir)
    staged.require(map(claims_table, INSTITUTIONAL))
    flagged_claims = (
        None
        if scored_path is None
        else get_most_severe_claims(read_scored_file(spark, scored_path))
    )
    inpatient_claims = staged.claims(INPATIENT)
    builders = {
        "summary": lambda: executive_summary(
            staged.claims(*INSTITUTIONAL), flagged_claims
        ),
        "top_denial_codes": lambda: financial.top_denial_codes(inpatient_claims),
        "top_hospitals": lambda: financial.top_providers_in_setting(
            inpatient_claims
        ).drop("claim_type"),
    }
    return export_tables(spark, builders, out_dir).raise_failures()


def run_revenue_dashboard(
    spark: SparkSession, staged_dir: str, out_dir: str
) -> Exports:
    """Overwrite the Parquet table ``claims``, then ``cards``, ``denial_codes``, ``months`` and ``providers``.

    The aggregates are computed from the written claims, so they are consistent with the drill-through data.
    """
    staged = StagedTables(spark, staged_dir)
    drill_through_df = staged.claims(*INSTITUTIONAL).select(
        *revenue.DRILL_THROUGH_COLUMNS, "line_item_count"
    )
    written_claims = write_table(drill_through_df, f"{out_dir}/claims", "parquet")
    claims = written_claims.read(spark)
    builders = {
        "cards": lambda: claims.agg(*get_measure_columns(*KPI_CARD_MEASURES)),
        "denial_codes": lambda: revenue.risk_by_denial_code(claims),
        "months": lambda: revenue.monthly_denial_trend(claims),
        "providers": lambda: revenue.top_providers_at_risk(claims),
    }
    exports = export_tables(spark, builders, out_dir).raise_failures()
    exports.written["claims"] = written_claims
    return exports
