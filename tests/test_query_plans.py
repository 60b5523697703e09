"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from claimforge.plans import clinical, financial, revenue
from claimforge.session import session_config


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that captures a query's physical plan, simulating tables too large to broadcast."""

    def explain(query) -> str:
        large_table_config = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with session_config(spark, large_table_config):
            query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def test_top_providers_uses_top_n_column_pruning_and_filter_pushdown(plan_of):
    plan = plan_of(financial.top_providers)
    assert "TakeOrderedAndProject(limit=10" in plan
    assert set(re.findall(r"(\w+):string", plan)) == {
        "bene_id",
        "clm_id",
        "prvdr_num",
        "clm_from_dt",
        "clm_pmt_amt",
    }
    assert plan.count("PushedFilters: [IsNotNull(clm_id), IsNotNull(clm_from_dt)]") == 4


@pytest.mark.parametrize(
    "query",
    [
        financial.payment_histogram,
        financial.payment_density,
        financial.monthly_claim_volume,
        clinical.care_transitions,
        clinical.hospital_transition_rates,
        clinical.care_episodes,
        clinical.denial_equity_rates,
        revenue.revenue_measures,
        revenue.period_variance,
        revenue.denial_code_slices,
    ],
    ids=lambda query: query.__name__,
)
def test_scans_claim_lines_once_without_cross_joins_or_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert plan.count("raw_inpatient.parquet") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


@pytest.mark.parametrize(
    "query",
    [
        financial.top_providers_in_setting,
        clinical.denied_claim_details,
        revenue.denial_code_slices,
    ],
    ids=lambda query: query.__name__,
)
def test_partial_window_group_limit_applies_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))
