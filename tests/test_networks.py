"""Tests for referral edges and connected components."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pyarrow as pa
import pytest

from claimforge.layout import SNF
from claimforge.operators import joins
from claimforge.operators.components import connected_components
from claimforge.operators.networks import referral_edges
from tests.compare import assert_same_rows
from tests.tables import make_claims_df, make_claim_line


def generate_claims(seed: int, count: int) -> list[dict]:
    """Generate random claims for 12 patients (two are hot keys) and 16 providers, with some missing values."""
    choice = random.Random(seed).choice
    patients = [None, *(f"P{n}" for n in range(12)), *["P0"] * 6, *["P1"] * 3]
    providers = [None, *(f"H{n}" for n in range(16))]
    dates = ["unknown", *(str(date(2020, 1, 1) + timedelta(n)) for n in range(365))]
    return [
        make_claim_line(
            f"C{n}",
            choice(patients),
            prvdr_num=choice(providers),
            clm_from_dt=choice(dates),
            clm_thru_dt=choice(dates),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("min_patients", "cell_rows"), [(1, 1), (2, 1), (3, 2), (2, 256)]
)
def test_referral_edges_match_brute_force(spark, min_patients, cell_rows, monkeypatch):
    monkeypatch.setattr(joins, "CELL_ROWS", cell_rows)
    inpatient_df = make_claims_df(spark, generate_claims(1, 200))
    snf_df = make_claims_df(spark, generate_claims(2, 200), SNF)
    admissions = snf_df.dropna(subset=["bene_id", "prvdr_num", "clm_from_dt"]).collect()
    patients_by_edge = defaultdict(set)
    for stay in inpatient_df.dropna(
        subset=["bene_id", "prvdr_num", "clm_thru_dt"]
    ).collect():
        for admission in admissions:
            if (
                stay.bene_id == admission.bene_id
                and 0 <= (admission.clm_from_dt - stay.clm_thru_dt).days <= 30
            ):
                patients_by_edge[stay.prvdr_num, admission.prvdr_num].add(stay.bene_id)
    directed_edges = [
        edge
        for edge, patients in patients_by_edge.items()
        if len(patients) >= min_patients
    ]
    expected = {tuple(sorted(edge)) for edge in directed_edges if edge[0] != edge[1]}

    assert expected
    assert_same_rows(referral_edges(inpatient_df, snf_df, min_patients), expected)


def test_connected_components_merge_across_partitions(spark):
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(300)]
    edges += [("star hub", f"star {n}") for n in range(300)]
    edges += [(f"pair{n} a", f"pair{n} b") for n in range(20)]
    random.Random(0).shuffle(edges)
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["a", "b"])
    ).repartition(3)

    assignments = connected_components(edges_df, edges_per_task=100).collect()

    subgraph_component_pairs = {
        (node.split()[0], component) for node, component in assignments
    }
    assert sorted(node for node, _ in assignments) == sorted(
        {node for edge in edges for node in edge}
    )
    assert (
        len(subgraph_component_pairs)
        == len({component for _, component in assignments})
        == 22
    )
