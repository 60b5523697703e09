"""Export the financial and clinical reports from the staged tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimforge.jobs.exports import Exports, export_tables
from claimforge.layout import DME, INPATIENT, INSTITUTIONAL, REPORTED_SETTINGS, SNF
from claimforge.operators import financial, patients, transitions
from claimforge.sources.staged import StagedTables

ReportBuilder = Callable[[StagedTables], DataFrame]

# The two reports sorted without a limit have one row per setting or year, so each is coalesced to a single file.
FINANCIAL_REPORTS: Mapping[str, ReportBuilder] = {
    "top_providers": lambda staged: financial.top_providers(
        staged.claims(*INSTITUTIONAL)
    ),
    "payment_by_claim_type": lambda staged: (
        financial.payment_by_claim_type(staged.claims(*INSTITUTIONAL)).coalesce(1)
    ),
    "high_complexity_claims": lambda staged: financial.high_complexity_claims(
        staged.claims(*INSTITUTIONAL)
    ),
    "top_dme_suppliers": lambda staged: financial.top_suppliers(staged.claims(DME)),
    "drug_cost_overview": lambda staged: financial.drug_cost_overview(
        staged.drug_events()
    ),
    "cost_of_care": lambda staged: financial.cost_of_care(
        financial.cost_ledger(staged.claims(*REPORTED_SETTINGS), staged.drug_events())
    ),
    "yearly_spend": lambda staged: financial.yearly_spend(
        staged.claims(*REPORTED_SETTINGS)
    ).coalesce(1),
}

CLINICAL_REPORTS: Mapping[str, ReportBuilder] = {
    "patient_admissions": lambda staged: patients.patient_admissions(
        staged.claims(INPATIENT), staged.snapshots()
    ),
    "care_transitions": lambda staged: transitions.care_transitions(
        staged.claims(INPATIENT), staged.claims(SNF)
    ),
    "provider_revenue_gap": lambda staged: financial.provider_revenue_gap(
        staged.claims(INPATIENT, SNF)
    ),
    "denied_claim_details": lambda staged: patients.denied_claim_details(
        staged.claims(INPATIENT), staged.snapshots()
    ),
}


def run_reports(
    spark: SparkSession,
    reports: Mapping[str, ReportBuilder],
    staged_dir: str,
    out_dir: str,
) -> Exports:
    """Overwrite one CSV output per report. Failures are recorded without stopping the remaining reports."""
    staged = StagedTables(spark, staged_dir)
    return export_tables(
        spark,
        {name: partial(builder, staged) for name, builder in reports.items()},
        out_dir,
    )


def run_financial_reports(
    spark: SparkSession, staged_dir: str, out_dir: str
) -> Exports:
    """Export the seven reports on providers, suppliers, drugs, patient costs and yearly spending."""
    return run_reports(spark, FINANCIAL_REPORTS, staged_dir, out_dir)


def run_clinical_reports(spark: SparkSession, staged_dir: str, out_dir: str) -> Exports:
    """Export the four reports on admissions, care transitions, revenue gaps and denied claims."""
    return run_reports(spark, CLINICAL_REPORTS, staged_dir, out_dir)
