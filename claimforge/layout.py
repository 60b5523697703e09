"""Names and expected string columns of the raw inputs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class CareSetting:
    """A care setting and the layout of its claim line file."""

    name: str
    claim_type: str
    columns: tuple[str, ...]


_FACILITY_COLUMNS = (
    "bene_id",
    "clm_id",
    "prvdr_num",
    "clm_from_dt",
    "clm_thru_dt",
    "nch_wkly_proc_dt",
    "fi_clm_proc_dt",
    "clm_pmt_amt",
    "clm_tot_chrg_amt",
    "nch_prmry_pyr_clm_pd_amt",
    "clm_mdcr_non_pmt_rsn_cd",
    "prncpal_dgns_cd",
)
_ADMISSION_COLUMNS = ("clm_admsn_dt",)
_DISCHARGE_COLUMNS = ("nch_bene_dschrg_dt", "clm_utlztn_day_cnt")
_HOSPITAL_COLUMNS = ("clm_drg_cd", "ptnt_dschrg_stus_cd")
_FACILITY_LINE_COLUMNS = ("line_num", "rev_cntr", "line_note")
_SUPPLIER_COLUMNS = ("bene_id", "clm_id", "carr_num")
_SUPPLY_COLUMNS = (
    "clm_from_dt",
    "clm_thru_dt",
    "nch_wkly_proc_dt",
    "clm_pmt_amt",
    "prncpal_dgns_cd",
    "line_num",
    "hcpcs_cd",
)

INPATIENT = CareSetting(
    "inpatient",
    "Inpatient",
    _FACILITY_COLUMNS
    + _ADMISSION_COLUMNS
    + _DISCHARGE_COLUMNS
    + _HOSPITAL_COLUMNS
    + _FACILITY_LINE_COLUMNS,
)
SNF = CareSetting(
    "snf",
    "SNF",
    _FACILITY_COLUMNS
    + _ADMISSION_COLUMNS
    + _DISCHARGE_COLUMNS
    + _FACILITY_LINE_COLUMNS,
)
HHA = CareSetting(
    "hha", "HHA", _FACILITY_COLUMNS + _ADMISSION_COLUMNS + _FACILITY_LINE_COLUMNS
)
HOSPICE = CareSetting(
    "hospice",
    "Hospice",
    _FACILITY_COLUMNS + _DISCHARGE_COLUMNS + _FACILITY_LINE_COLUMNS,
)
DME = CareSetting("dme", "DME", (*_SUPPLIER_COLUMNS, "prvdr_num", *_SUPPLY_COLUMNS))
OUTPATIENT = CareSetting(
    "outpatient", "Outpatient", _FACILITY_COLUMNS + _FACILITY_LINE_COLUMNS
)
CARRIER = CareSetting("carrier", "Carrier", _SUPPLIER_COLUMNS + _SUPPLY_COLUMNS)

# DME is separate from the institutional settings because suppliers have their own ID namespace.
INSTITUTIONAL = (INPATIENT, SNF, HHA, HOSPICE)
REPORTED_SETTINGS = (*INSTITUTIONAL, DME)
ALL_SETTINGS = (*REPORTED_SETTINGS, OUTPATIENT, CARRIER)
SETTINGS_BY_NAME = {setting.name: setting for setting in ALL_SETTINGS}

DRUG_EVENTS = "pde"
DRUG_EVENT_COLUMNS = (
    "pde_id",
    "bene_id",
    "srvc_dt",
    "prod_srvc_id",
    "qty_dspnsd_num",
    "days_suply_num",
    "tot_rx_cst_amt",
    "cvrd_d_plan_pd_amt",
    "ptnt_pay_amt",
    "brnd_gnrc_cd",
)

BENEFICIARIES = "beneficiary"
BENEFICIARY_YEARS = range(2015, 2026)
BENEFICIARY_COLUMNS = (
    "bene_id",
    "bene_enrollmt_ref_yr",
    "state_code",
    "sex_ident_cd",
    "bene_race_cd",
    "esrd_ind",
    "age_at_end_ref_yr",
    "bene_birth_dt",
    "bene_death_dt",
)

SCORED_CLAIMS = "scored_claims"
SCORED_CLAIMS_FILE = "flagged_claims_sample.csv"
SCORED_CLAIM_COLUMNS = (
    "bene_id",
    "clm_id",
    "prvdr_num",
    "clm_from_dt",
    "clm_thru_dt",
    "clm_pmt_amt",
    "clm_mdcr_non_pmt_rsn_cd",
    "anomaly_score",
    "anomaly_severity",
    "risk_category",
)
# The two values of risk_category.
HIGH_RISK = "High Risk / Fraud Flag"
NORMAL = "Normal Claim"


def beneficiary_file(year: int) -> str:
    """Return the input name of the beneficiary file for ``year``."""
    return f"{BENEFICIARIES}_{year}"


BENEFICIARY_INPUTS = (BENEFICIARIES, *map(beneficiary_file, BENEFICIARY_YEARS))


def build_string_schema(columns: tuple[str, ...]) -> str:
    """Build a DDL schema that types every column as STRING, as in a delimited file."""
    return ", ".join(f"{column} STRING" for column in columns)
