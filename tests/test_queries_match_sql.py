"""Every query with an exact result agrees with its independent statement in DuckDB's SQL."""

from functools import partial

import pytest

from claimforge.plans import (
    anomalies,
    anomalies_sql,
    clinical,
    clinical_sql,
    exports,
    exports_sql,
    financial,
    financial_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    revenue,
    revenue_sql,
)
from claimforge.session import run_concurrently
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    ingest.cleaning_job: ingest_sql.CLEANING_TOTALS,
    ingest.delivery_import_job: ingest_sql.IMPORT_REPORT,
    ingest.delivery_refresh_job: ingest_sql.DELIVERED_CLAIMS,
    ingest.read_claim_files: ingest_sql.DELIVERED_CLAIM_LINES,
    ingest.read_beneficiary_years: ingest_sql.DELIVERED_BENEFICIARY_YEARS,
    ingest.duplicate_upload_check: ingest_sql.DUPLICATE_UPLOADS,
    ingest.clean_claim_lines: ingest_sql.CLEAN_INPATIENT_LINES,
    ingest.clean_beneficiary_years: ingest_sql.CLEAN_BENEFICIARY_YEARS,
    financial.top_providers: financial_sql.TOP_PROVIDERS,
    financial.payment_by_claim_type: financial_sql.PAYMENT_BY_CLAIM_TYPE,
    financial.high_complexity_claims: financial_sql.HIGH_COMPLEXITY_CLAIMS,
    financial.top_dme_suppliers: financial_sql.TOP_DME_SUPPLIERS,
    financial.drug_cost_overview: financial_sql.DRUG_COST_OVERVIEW,
    financial.cost_of_care: financial_sql.COST_OF_CARE,
    financial.yearly_spend: financial_sql.YEARLY_SPEND,
    financial.all_setting_spend_growth: financial_sql.SPEND_GROWTH,
    financial.provider_revenue_gap: financial_sql.PROVIDER_REVENUE_GAP,
    financial.top_denial_codes: financial_sql.TOP_DENIAL_CODES,
    financial.top_providers_in_setting: financial_sql.TOP_PROVIDERS_IN_SETTING,
    financial.payment_histogram: financial_sql.PAYMENT_HISTOGRAM,
    financial.payment_density: financial_sql.PAYMENT_DENSITY,
    financial.monthly_claim_volume: financial_sql.MONTHLY_CLAIM_VOLUME,
    clinical.patient_admissions: clinical_sql.PATIENT_ADMISSIONS,
    clinical.denied_claim_details: clinical_sql.DENIED_CLAIM_DETAILS,
    clinical.denial_equity_rates: clinical_sql.DENIAL_EQUITY_RATES,
    clinical.cost_per_enrollee: clinical_sql.COST_PER_ENROLLEE,
    clinical.care_transitions: clinical_sql.CARE_TRANSITIONS,
    clinical.hospital_transition_rates: clinical_sql.HOSPITAL_TRANSITION_RATES,
    clinical.referral_networks: clinical_sql.REFERRAL_NETWORKS,
    clinical.patient_journeys: clinical_sql.PATIENT_JOURNEYS,
    clinical.care_episodes: clinical_sql.CARE_EPISODES,
    revenue.revenue_measures: revenue_sql.REVENUE_MEASURES,
    revenue.risk_by_denial_code: revenue_sql.RISK_BY_DENIAL_CODE,
    revenue.monthly_denial_trend: revenue_sql.MONTHLY_DENIAL_TREND,
    revenue.top_providers_at_risk: revenue_sql.TOP_PROVIDERS_AT_RISK,
    revenue.provider_risk_rank: revenue_sql.PROVIDER_RISK_RANK,
    revenue.provider_drill_through: revenue_sql.PROVIDER_DRILL_THROUGH,
    revenue.dashboard_selection_job: revenue_sql.SELECTED_RECORDS,
    revenue.mom_volume_change: revenue_sql.MOM_VOLUME_CHANGE,
    revenue.period_variance: revenue_sql.PERIOD_VARIANCE,
    revenue.overall_period_variance: revenue_sql.OVERALL_PERIOD_VARIANCE,
    revenue.denial_code_slices: revenue_sql.DENIAL_CODE_SLICES,
    revenue.provider_scorecard: revenue_sql.PROVIDER_SCORECARD,
    revenue.risk_exposure: revenue_sql.RISK_EXPOSURE,
    quality.cleaning_audit: quality_sql.CLEANING_AUDIT,
    quality.duplicate_claim_check: quality_sql.REUSED_CLAIM_IDS,
    quality.claim_line_conflicts: quality_sql.LINE_CONFLICTS,
    quality.line_overcount_audit: quality_sql.LINE_OVERCOUNT,
    quality.row_count_reconciliation: quality_sql.ROW_COUNTS,
    quality.null_payment_check: quality_sql.NULL_PAYMENTS,
    anomalies.feature_coverage_audit: anomalies_sql.FEATURE_COVERAGE,
    anomalies.unscored_claims: anomalies_sql.UNSCORED_CLAIMS,
    anomalies.provider_baselines: anomalies_sql.PROVIDER_BASELINES,
    anomalies.claim_features: anomalies_sql.CLAIM_FEATURES,
    anomalies.standardize_features: anomalies_sql.STANDARDIZED_FEATURES,
    anomalies.most_severe_claims: anomalies_sql.MOST_SEVERE_CLAIMS,
    anomalies.flag_summary: anomalies_sql.FLAG_SUMMARY,
    anomalies.contamination_sweep: anomalies_sql.CONTAMINATION_SWEEP,
    exports.financial_report_job: exports_sql.FINANCIAL_REPORT_ROWS,
    exports.clinical_report_job: exports_sql.CLINICAL_REPORT_ROWS,
    exports.chart_data_job: exports_sql.CHART_POINTS,
    exports.executive_dashboard_job: exports_sql.EXECUTIVE_SUMMARY,
    exports.revenue_dashboard_job: exports_sql.REVENUE_DASHBOARD_FIGURES,
}

# Where a double can be all but 0, a relative comparison means nothing.
ABSOLUTE_TOLERANCE = {
    financial.payment_density: 1e-290,
    exports.chart_data_job: 1e-290,
    anomalies.provider_baselines: 1e-7,
    anomalies.claim_features: 1e-7,
    anomalies.standardize_features: 1e-7,
    anomalies.contamination_sweep: 1e-12,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, query, sample_dir, messy_dir, empty_dir, subtests):
    def check(raw_dir: str) -> None:
        result = query(spark.newSession(), raw_dir)
        assert_matches_sql(
            result, REFERENCE_SQL[query], raw_dir, ABSOLUTE_TOLERANCE.get(query, 0.0)
        )

    folders = {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}
    outcomes = run_concurrently(
        spark, {name: partial(check, raw_dir) for name, raw_dir in folders.items()}
    )
    for name, outcome in outcomes.items():
        with subtests.test(name):
            outcome.result()
