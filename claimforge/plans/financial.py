"""Financial reports and payment distributions."""

from pyspark.sql import DataFrame, SparkSession

from claimforge.functions.text import is_present
from claimforge.layout import ALL_SETTINGS, DME, INPATIENT, REPORTED_SETTINGS, SNF
from claimforge.operators import distributions, financial, sketches
from claimforge.operators.claims import aggregate_claim_lines
from claimforge.plans import inputs
from claimforge.sources.raw import RawFolder
from claimforge.workspace import materialize


def top_providers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top ten facilities by total payment across all institutional settings."""
    return financial.top_providers(inputs.facility_claims(spark, raw_dir))


def payment_by_claim_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate claim counts, payments and average lines per claim by institutional setting."""
    return financial.payment_by_claim_type(inputs.facility_claims(spark, raw_dir))


def high_complexity_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top 25 claims by line count among those exceeding five times their setting's mean."""
    required_columns = (
        "claim_type",
        "clm_id",
        "prvdr_num",
        "clm_pmt_amt",
        "line_item_count",
    )
    return financial.high_complexity_claims(
        materialize(inputs.facility_claims(spark, raw_dir).select(*required_columns))
    )


def top_dme_suppliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top ten durable medical equipment (DME) suppliers by total payment."""
    return financial.top_suppliers(inputs.claims(spark, raw_dir, DME))


def drug_cost_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize prescription volume, total cost, and the amounts paid by plans and patients."""
    return financial.drug_cost_overview(inputs.drug_events(spark, raw_dir))


def cost_of_care(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top ten patients by total cost, broken down into institutional, DME and drug costs."""
    return financial.cost_of_care(inputs.ledger(spark, raw_dir))


def yearly_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate claim counts and payments by year for the institutional settings and DME."""
    return financial.yearly_spend(inputs.claims(spark, raw_dir, *REPORTED_SETTINGS))


def all_setting_spend_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute year-over-year payment growth for all seven settings."""
    return financial.spend_growth(inputs.claims(spark, raw_dir, *ALL_SETTINGS))


def provider_revenue_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the 25 largest gaps between billed and paid amounts among inpatient and SNF providers."""
    return financial.provider_revenue_gap(inputs.claims(spark, raw_dir, INPATIENT, SNF))


def top_denial_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the five most frequent denial codes on inpatient claims."""
    # Lines without a denial code cannot affect the claim-level code, so filter them out (nearly all) before the shuffle.
    denied_lines = (
        RawFolder(spark, raw_dir)
        .claim_lines(INPATIENT)
        .filter(is_present("clm_mdcr_non_pmt_rsn_cd"))
    )
    return financial.top_denial_codes(aggregate_claim_lines(denied_lines))


def top_providers_in_setting(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top ten providers by total payment in each institutional setting."""
    return financial.top_providers_in_setting(inputs.facility_claims(spark, raw_dir))


def payment_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count positive payments in 40 equal-width bins per institutional setting."""
    return distributions.payment_histogram(inputs.facility_claims(spark, raw_dir))


def payment_density(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute a 200-point kernel density estimate of positive payments per institutional setting."""
    return distributions.payment_density(inputs.facility_claims(spark, raw_dir))


def monthly_claim_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count claims by institutional setting and month, filling missing months with zero."""
    return distributions.monthly_claim_volume(inputs.facility_claims(spark, raw_dir))


def approx_drug_cost_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate drug events and cost by year, with approximate distinct counts of prescriptions and patients."""
    return sketches.approx_drug_cost_overview(inputs.drug_events(spark, raw_dir))


def approx_payment_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute approximate payment percentiles per institutional setting to quantify the high-cost tail."""
    return sketches.approx_payment_quantiles(inputs.facility_claims(spark, raw_dir))
