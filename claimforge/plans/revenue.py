"""Revenue-cycle measures for institutional claims."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.anomaly.flags import get_most_severe_claims
from claimforge.functions.frames import union_by_name
from claimforge.jobs.selection import (
    RECORDS,
    DashboardSelection,
    run_dashboard_selection,
)
from claimforge.layout import HHA, INPATIENT, INSTITUTIONAL
from claimforge.operators import exposure, financial, revenue
from claimforge.operators.claims import CLAIM_KEY, filter_has_provider
from claimforge.plans import inputs
from claimforge.session import run_all
from claimforge.sources.staged import SNAPSHOTS, StagedTables
from claimforge.workspace import materialize, new_scratch_path


def revenue_measures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the eight revenue-cycle measures, overall and by setting and year."""
    return revenue.revenue_measures(inputs.facility_claims(spark, raw_dir))


def risk_by_denial_code(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate revenue at risk by denial code."""
    return revenue.risk_by_denial_code(inputs.facility_claims(spark, raw_dir))


def monthly_denial_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute claim volume and the dollar-weighted denial rate by month."""
    return revenue.monthly_denial_trend(inputs.facility_claims(spark, raw_dir))


def top_providers_at_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top ten providers by revenue at risk from denied claims."""
    return revenue.top_providers_at_risk(inputs.facility_claims(spark, raw_dir))


def provider_risk_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank all providers by revenue at risk to prioritize audits."""
    return revenue.provider_risk_rank(inputs.facility_claims(spark, raw_dir))


def provider_drill_through(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return claim and patient details for the top ten providers by revenue at risk."""
    claims = materialize(
        inputs.facility_claims(spark, raw_dir).select(*revenue.DRILL_THROUGH_COLUMNS)
    )
    top_providers = F.broadcast(revenue.top_providers_at_risk(claims, limit=10))
    return revenue.provider_drill_through(
        claims, inputs.snapshots(spark, raw_dir), top_providers
    )


def dashboard_selection_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return detail records for three selections: providers outside the top ten, the top denial codes, and both."""
    staged = StagedTables(
        spark, inputs.stage_inputs(spark, raw_dir, INSTITUTIONAL, SNAPSHOTS)
    )
    claims = staged.claims(*INSTITUTIONAL)
    providers = (
        claims.select("prvdr_num")
        .distinct()
        .join(revenue.top_providers_at_risk(claims), "prvdr_num", "anti")
    )
    denial_codes = financial.top_denial_codes(staged.claims(INPATIENT)).select(
        "denial_code"
    )
    combined = DashboardSelection(materialize(providers), materialize(denial_codes))
    selections = {
        "providers": combined._replace(denial_codes=None),
        "codes": combined._replace(providers=None),
        "both": combined,
    }

    def run_selection(name: str) -> DataFrame:
        exports = run_dashboard_selection(
            spark, staged.path, new_scratch_path(spark, name), selections[name]
        )
        records_df = exports.written[RECORDS].read(spark)
        return records_df.select(
            F.lit(name).alias("selection"),
            *CLAIM_KEY,
            *records_df.drop(*CLAIM_KEY).columns
        )

    return union_by_name(
        run_all(
            spark, {name: partial(run_selection, name) for name in selections}
        ).values()
    )


def mom_volume_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the month-over-month change in claim volume."""
    return revenue.mom_volume_change(inputs.facility_claims(spark, raw_dir))


def period_variance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute monthly volume and exposure per provider, with month-over-month changes."""
    return revenue.period_variance(
        filter_has_provider(inputs.facility_claims(spark, raw_dir)), ["prvdr_num"]
    )


def overall_period_variance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the monthly volume, exposure and month-over-month changes shown when no provider is selected."""
    return revenue.period_variance(inputs.facility_claims(spark, raw_dir))


def denial_code_slices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the provider ranking and monthly trend for each denial code."""
    return revenue.denial_code_slices(inputs.facility_claims(spark, raw_dir))


def provider_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build one risk profile per provider and setting."""
    amount_columns = ("clm_pmt_amt", "clm_tot_chrg_amt")
    required_columns = (
        "claim_type",
        "bene_id",
        "prvdr_num",
        *amount_columns,
        "clm_mdcr_non_pmt_rsn_cd",
        "line_item_count",
    )
    return revenue.provider_scorecard(
        materialize(inputs.facility_claims(spark, raw_dir).select(*required_columns))
    )


def risk_exposure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute baseline revenue at risk and the estimates for scenarios without denial codes or scores."""
    required_columns = (
        "claim_type",
        "clm_pmt_amt",
        "clm_mdcr_non_pmt_rsn_cd",
        "line_item_count",
    )
    claims = materialize(
        inputs.claims(spark, raw_dir, INPATIENT, HHA).select(*required_columns)
    )
    return exposure.exposure_scenarios(
        claims, get_most_severe_claims(inputs.scored_claims(spark, raw_dir))
    )
