"""Query tests on a small set of synthetic claims, with hand-computed expected values and column types."""

from datetime import date
from decimal import Decimal as D

import pytest

from claimforge.plans import clinical, financial, revenue
from tests.tables import make_claim_line, write_raw_tables

TYPES = {
    "text": "string",
    "int": "int",
    "count": "bigint",
    "date": "date",
    "ratio": "double",
    "money": "decimal(18,2)",
    "total": "decimal(28,2)",
}
CLAIM_COLUMNS = (
    "prvdr_num",
    "clm_from_dt",
    "clm_pmt_amt",
    "clm_tot_chrg_amt",
    "clm_mdcr_non_pmt_rsn_cd",
    "clm_thru_dt",
    "clm_utlztn_day_cnt",
)


def make_claim(clm_id, bene_id, *values):
    return make_claim_line(clm_id, bene_id, **dict(zip(CLAIM_COLUMNS, values)))


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "raw_inpatient": [
        *[
            make_claim(
                "A", "P1", "H1", "2020-01-05", "100", "150", None, "2020-01-10", "5"
            )
        ]
        * 2,
        make_claim(
            "B", "P1", "H1", "2020-02-01", "50.01", "100", "D1", "2020-02-03", "2"
        ),
        make_claim("C", "P2", "H1", "2020-02-10", None, "50", None, "2020-02-12", "2"),
        make_claim("D", None, None, "undated", "-20", None, " D1 "),
        make_claim(
            "E", "P3", "H2", "2021-03-01", "150.01", "200", "D2", "2021-03-02", "1"
        ),
    ],
    # SNF claim A starts 30 days after inpatient stay A ends and 6 days after B ends. F starts 31 days after C ends.
    "raw_snf": [
        make_claim("A", "P1", "N1", "2020-02-09", "30", "40"),
        make_claim("F", "P2", "N1", "2020-03-14", "50.01", "", "D2"),
    ],
    "raw_dme": [make_claim("A", "P2", None, "2020-06-01", "7")],
    "raw_carrier": [
        make_claim("G", "P1", None, "2020-01-05", "0"),
        make_claim("H", "P1", None, "2021-01-05", "5"),
    ],
    "raw_outpatient": [
        make_claim(f"O{year}", "P1", None, f"{year}-01-05", f"{year - 2016}")
        for year in (2020, 2021, 2023)
    ],
    "raw_pde": table(
        "pde_id bene_id srvc_dt tot_rx_cst_amt cvrd_d_plan_pd_amt ptnt_pay_amt",
        *[("E1", "P1", "2020-01-01", "10", "8", "2")] * 2,
        ("E2", None, "2021-01-01", "-0.005"),
        ("E3", "P1", None, "99"),
    ),
    "raw_beneficiary": table(
        "bene_id file_year sex_ident_cd age_at_end_ref_yr state_code",
        ("P1", 2020, "1", "70", "05"),
        ("P1", 2020, "2", None, "04"),
        ("P1", 2021, "1", "71", "06"),
        ("P2", 2020, None, "69", "05"),
        ("P4", 2020, "2", "80", "05"),
    ),
    "raw_scored_claims": table(
        "anomaly_severity clm_pmt_amt",
        ("-4", "9"),
        *[("0", "1")] * 2,
        ("1",),
        ("2",),
        (None, "5"),
    ),
}

JAN = date(2020, 1, 1)
FEB = date(2020, 2, 1)
MAR = date(2020, 3, 1)
NEXT_MAR = date(2021, 3, 1)
FEB_RATE = 100 * 50.01 / 190


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.mark.parametrize(
    ("query", "limit"),
    [
        (financial.cost_of_care, 10),
        (revenue.top_providers_at_risk, 10),
        (clinical.patient_admissions, 20),
        (financial.provider_revenue_gap, 25),
        (clinical.denied_claim_details, 50),
    ],
)
def test_top_n_breaks_ties_by_ascending_id(spark, tmp_path, query, limit):
    ids = [str(n) for n in range(60)]
    inpatient_rows = [
        make_claim("A", entity_id, entity_id, "2020-01-05", "1", "2", "D1")
        for entity_id in ids
    ]
    beneficiary_rows = table(
        "bene_id file_year", *((entity_id, 2020) for entity_id in ids)
    )
    result_df = query(
        spark,
        write_raw_tables(
            tmp_path, raw_inpatient=inpatient_rows, raw_beneficiary=beneficiary_rows
        ),
    )
    assert [row[0] for row in result_df.collect()] == sorted(ids)[:limit]
