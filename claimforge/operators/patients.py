"""Reports that combine claims with patient demographics.

Claims are reduced per patient before the join to demographics, so patients with many claims
do not cause skew. ``snapshots`` is the output of ``beneficiaries.beneficiary_snapshots``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.columns import ranking_order, alias_expressions
from claimforge.functions.measures import (
    DENIED_CLAIM_COUNT,
    REVENUE_AT_RISK,
    average_amount,
    percent,
    sum_amount,
)
from claimforge.operators.beneficiaries import latest_patients, patient_years
from claimforge.operators.claims import denied_claims
from claimforge.operators.ordering import top_k, top_k_per_group

PATIENT_YEAR_KEY = ["bene_id", "file_year"]

EQUITY_DIMENSIONS = {
    "sex": "sex_ident_cd",
    "race": "bene_race_cd",
    "state": "state_code",
    "esrd": "esrd_ind",
    "age": "string(floor(age_at_end_ref_yr / 10) * 10)",
}


def patient_admissions(
    stays: DataFrame, snapshots: DataFrame, limit: int | None = 20
) -> DataFrame:
    """Return the top patients in ``snapshots`` by hospital admissions, with latest recorded sex and total cost."""
    admission_totals = stays.groupBy("bene_id").agg(
        *alias_expressions(
            total_hospital_admissions="count(*)", total_cost_of_care="sum(clm_pmt_amt)"
        )
    )
    matched_patients = admission_totals.join(
        latest_patients(snapshots), "bene_id"
    ).selectExpr(
        "bene_id AS patient_id",
        "sex_ident_cd AS gender",
        "total_hospital_admissions",
        "total_cost_of_care",
    )
    return top_k(
        matched_patients,
        ranking_order("total_hospital_admissions", "patient_id"),
        limit,
    )


def denied_claim_details(
    claims: DataFrame, snapshots: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the largest denied claims of patients enrolled in the claim year, with their sex and age that year."""
    denied_df = denied_claims(claims).withColumn("file_year", F.year("clm_from_dt"))
    # Claims in a patient-year share a join key and either all match or none do, so top-k is safe before the join.
    candidates = top_k_per_group(
        denied_df, PATIENT_YEAR_KEY, ranking_order("clm_pmt_amt", "clm_id"), limit
    )
    details = candidates.join(patient_years(snapshots), PATIENT_YEAR_KEY).selectExpr(
        "bene_id",
        "sex_ident_cd AS gender",
        "age_at_end_ref_yr AS age",
        "clm_id",
        "clm_mdcr_non_pmt_rsn_cd AS denial_reason_code",
        "clm_pmt_amt AS payment_amount",
        "clm_from_dt AS claim_start_date",
    )
    return top_k(details, ranking_order("payment_amount", "bene_id", "clm_id"), limit)


def denial_equity_rates(claims: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute denial rates by sex, race, state, ESRD status and 10-year age band, as recorded in the claim year.

    Claims with no patient record for that year fall into the null group of every dimension.
    """
    patient_year_totals = claims.groupBy(
        "bene_id", *alias_expressions(file_year="year(clm_from_dt)")
    ).agg(
        *alias_expressions(
            all_claims="count(*)", denied=DENIED_CLAIM_COUNT, at_risk=REVENUE_AT_RISK
        )
    )
    measure_columns = ["all_claims", "denied", "at_risk"]
    return (
        patient_year_totals.join(patient_years(snapshots), PATIENT_YEAR_KEY, "left")
        .select(*measure_columns, *alias_expressions(**EQUITY_DIMENSIONS))
        .unpivot(measure_columns, list(EQUITY_DIMENSIONS), "dimension", "group_value")
        .groupBy("dimension", "group_value")
        .agg(
            *alias_expressions(
                claims="sum(all_claims)",
                denied_claims="sum(denied)",
                denied_pct=percent("sum(denied)", "sum(all_claims)"),
                revenue_at_risk=sum_amount("at_risk"),
            )
        )
    )


def cost_per_enrollee(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the cost of care per enrollee by year and state, including enrollees who received no care."""
    patient_year_costs = ledger.groupBy(
        "bene_id", *alias_expressions(file_year="year(cost_date)")
    ).agg(*alias_expressions(spent=sum_amount("total_cost")))
    return (
        patient_years(snapshots)
        .join(patient_year_costs, PATIENT_YEAR_KEY, "left")
        .groupBy("file_year", "state_code")
        .agg(
            *alias_expressions(
                enrollees="count(*)",
                enrollees_with_care="count(spent)",
                total_cost=sum_amount("spent"),
                cost_per_enrollee=average_amount(sum_amount("spent"), "count(*)"),
            )
        )
    )
