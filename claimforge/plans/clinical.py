"""Reports on patients and their care pathways."""

from pyspark.sql import DataFrame, SparkSession

from claimforge.layout import INPATIENT, SNF
from claimforge.operators import journeys, networks, patients, transitions
from claimforge.plans import inputs


def _load_stays_and_nursing_claims(
    spark: SparkSession, raw_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.claims(spark, raw_dir, INPATIENT), inputs.claims(spark, raw_dir, SNF)


def _load_stays_and_snapshots(
    spark: SparkSession, raw_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.claims(spark, raw_dir, INPATIENT), inputs.snapshots(spark, raw_dir)


def patient_admissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the 20 patients with the most hospital admissions."""
    return patients.patient_admissions(*_load_stays_and_snapshots(spark, raw_dir))


def denied_claim_details(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top 50 denied inpatient claims by payment, with the patient's sex and age in the claim year."""
    return patients.denied_claim_details(*_load_stays_and_snapshots(spark, raw_dir))


def denial_equity_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute inpatient denial rates by sex, race, age, state and end-stage renal disease (ESRD) status."""
    return patients.denial_equity_rates(*_load_stays_and_snapshots(spark, raw_dir))


def cost_per_enrollee(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the cost of care per enrollee by year and state."""
    return patients.cost_per_enrollee(
        inputs.ledger(spark, raw_dir), inputs.snapshots(spark, raw_dir)
    )


def care_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return all transitions from a hospital to a skilled nursing facility (SNF) within 30 days of discharge."""
    return transitions.care_transitions(*_load_stays_and_nursing_claims(spark, raw_dir))


def hospital_transition_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute each hospital's SNF transition rate and mean days from discharge to SNF admission."""
    return transitions.hospital_transition_rates(
        *_load_stays_and_nursing_claims(spark, raw_dir)
    )


def referral_networks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Group hospitals and SNFs into connected components linked by repeated patient transfers."""
    return networks.referral_networks(
        networks.referral_edges(*_load_stays_and_nursing_claims(spark, raw_dir))
    )


def patient_journeys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sequence each patient's facility claims by date, with days between claims and cumulative payment."""
    return journeys.patient_journeys(inputs.facility_claims(spark, raw_dir))


def care_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessionize each patient's facility claims into episodes, split at gaps over 30 days, and total their payments."""
    return journeys.care_episodes(inputs.facility_claims(spark, raw_dir))
