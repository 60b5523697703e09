"""Isolation forest tests: tree invariants, a reference scoring implementation and injected outliers."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimforge.anomaly.detection import apply_model, detect_anomalies
from claimforge.anomaly.features import CLAIM_FEATURES, DRUG_FEATURES
from claimforge.anomaly.flags import get_most_severe_claims
from claimforge.anomaly.forest import Forest, ForestOptions, fit_forest
from claimforge.anomaly.sampling import sample_rows_per_tree
from claimforge.anomaly.scaling import fit_scales, standardize
from claimforge.layout import HIGH_RISK
from claimforge.plans import anomalies
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def nodes(spark, sample_dir):
    return {
        (node.tree_id, node.node_id): node
        for node in anomalies.fit_isolation_forest(spark, sample_dir).collect()
    }


@pytest.fixture(scope="module")
def scored_claims(spark, sample_dir):
    return anomalies.anomaly_detection_job(spark, sample_dir).toPandas()


@pytest.fixture(scope="module")
def scored_drug_events(spark, sample_dir):
    return anomalies.drug_event_anomalies(spark, sample_dir).toPandas()


def make_points_df(spark, values):
    return spark.createDataFrame(
        pa.table(list(np.array(values, dtype=float).T), names=["x", "y"])
    )


def expected_path_length(size: int) -> float:
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
    )


def test_trees_are_well_formed(nodes):
    roots = [node for node in nodes.values() if node.node_id == 0]
    assert sorted((root.tree_id, root.depth, root.size) for root in roots) == [
        (t, 0, 256) for t in range(100)
    ]
    internal_nodes = [node for node in nodes.values() if node.feature]
    assert len(nodes) == len(roots) + 2 * len(internal_nodes)
    assert {node.feature for node in internal_nodes} == {
        "z_payment",
        "z_stay",
        "z_lines",
        "z_deviation",
    }
    for node in internal_nodes:
        left = nodes[node.tree_id, node.left_id]
        right = nodes[node.tree_id, node.right_id]
        assert left.depth == right.depth == node.depth + 1 <= 8
        assert min(left.size, right.size) > 0 and left.size + right.size == node.size


def test_small_input_is_fully_sampled_and_split_until_constant_or_max_depth(spark):
    df = make_points_df(spark, [(n % 5, n % 3 // 2) for n in range(30)])
    model = fit_forest(df, ["x", "y"], ForestOptions(trees=10))
    tree_nodes = {
        (node["tree_id"], node["node_id"]): node for node in model.nodes.to_pylist()
    }

    def check_subtree(tree_id: int, node_id: int, rows: list) -> None:
        node = tree_nodes[tree_id, node_id]
        assert node["size"] == len(rows)
        assert (node["feature"] is None) == (len(set(rows)) == 1 or node["depth"] == 5)
        if node["feature"]:
            check_subtree(
                tree_id,
                node["left_id"],
                [row for row in rows if row[node["feature"]] <= node["threshold"]],
            )
            check_subtree(
                tree_id,
                node["right_id"],
                [row for row in rows if row[node["feature"]] > node["threshold"]],
            )

    scaled_rows = standardize(df, model.scales).collect()
    for tree_id in range(10):
        check_subtree(tree_id, 0, scaled_rows)


def test_scores_match_reference_tree_traversal(spark, sample_dir, nodes):
    def path_length(claim: dict, tree_id: int) -> float:
        node = node_dicts[tree_id, 0]
        while node["feature"]:
            node = node_dicts[
                tree_id,
                node[
                    (
                        "left_id"
                        if claim[node["feature"]] <= node["threshold"]
                        else "right_id"
                    )
                ],
            ]
        return node["depth"] + expected_path_length(node["size"])

    node_dicts = {key: node.asDict() for key, node in nodes.items()}
    expected = []
    for claim in (
        anomalies.standardize_features(spark, sample_dir).toArrow().to_pylist()
    ):
        mean = sum(path_length(claim, tree_id) for tree_id in range(100)) / 100
        expected.append(
            (
                claim["bene_id"],
                claim["clm_id"],
                mean,
                -(2 ** (-mean / expected_path_length(256))),
            )
        )
    assert_same_rows(anomalies.score_claims(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("table", "features", "recall"),
    [
        ("scored_claims", CLAIM_FEATURES, 0.8),
        ("scored_drug_events", DRUG_FEATURES, 0.6),
    ],
)
def test_flags_three_percent_including_extreme_outliers(
    request, table, features, recall
):
    scored = request.getfixturevalue(table)
    is_flagged = scored.anomaly_score == -1
    values = scored[list(features)].astype(float)
    distance = (((values - values.mean()) / values.std(ddof=0)) ** 2).sum(axis=1)

    assert (is_flagged == (scored.anomaly_severity < 0)).all()
    assert abs(is_flagged.sum() - 0.03 * len(scored)) <= len(scored) / 1000 + 1
    assert is_flagged[distance.nlargest(len(scored) // 200).index].mean() >= recall
    assert (scored.groupby(list(features)).anomaly_severity.nunique() == 1).all()


def test_provider_profile_aggregates_detection_job_flags(
    spark, sample_dir, scored_claims
):
    expected = []
    for provider, claims in scored_claims.groupby("prvdr_num"):
        flagged = claims[claims.risk_category == HIGH_RISK]
        totals = (
            len(claims),
            claims.clm_pmt_amt.sum(),
            len(flagged),
            flagged.clm_pmt_amt.sum(),
        )
        expected.append((provider, *totals, claims.anomaly_severity.min()))
    profile = anomalies.provider_flag_profile(spark, sample_dir)
    double_casts = {
        column: profile[column].cast("double")
        for column in ("scored_payment", "flagged_payment")
    }
    assert_same_rows(profile.withColumns(double_casts), expected)


def test_saved_model_detects_unseen_outliers(spark, tmp_path):
    rng = np.random.default_rng(0)
    detect_anomalies(
        make_points_df(spark, rng.normal(size=(3000, 2))), ["x", "y"]
    ).model.save(spark, str(tmp_path))
    model = Forest.load(spark, str(tmp_path))

    def get_flag_rate(values) -> float:
        return (
            apply_model(make_points_df(spark, values), model)
            .selectExpr("avg(int(anomaly_score = -1))")
            .first()[0]
        )

    assert get_flag_rate(rng.choice([-6, 6], size=(50, 2))) == 1
    assert 0.015 < get_flag_rate(rng.normal(size=(3000, 2))) < 0.05


def test_model_depends_on_seed_but_not_row_order(spark):
    values = np.random.default_rng(1).lognormal(size=(2000, 2))

    def fit_sorted_nodes(df, seed: int) -> pa.Table:
        forest = fit_forest(df, ["x", "y"], ForestOptions(trees=10, seed=seed))
        return forest.nodes.sort_by(
            [("tree_id", "ascending"), ("node_id", "ascending")]
        )

    baseline = fit_sorted_nodes(make_points_df(spark, values), seed=42)
    assert (
        fit_sorted_nodes(make_points_df(spark, values[::-1]).repartition(7), seed=42)
        == baseline
    )
    assert fit_sorted_nodes(make_points_df(spark, values), seed=43) != baseline


def test_sampling_is_uniform_without_replacement_and_weights_duplicates_by_count(spark):
    df = spark.range(9000).selectExpr("IF(id % 3 = 0, -1, id) AS x")
    sampled_rows = sample_rows_per_tree(
        df, 9000, ["x"], trees=40, sample_size=256, seed=1
    ).collect()
    unique_rows = [row for row in sampled_rows if row.x >= 0]

    assert Counter(row.tree_id for row in sampled_rows) == dict.fromkeys(range(40), 256)
    assert len(set(unique_rows)) == len(unique_rows)
    assert len(unique_rows) / len(sampled_rows) == pytest.approx(2 / 3, abs=0.02)
    assert np.mean([row.x for row in unique_rows]) == pytest.approx(4500, rel=0.03)


@pytest.mark.parametrize("values", [[(1, 2)], [(0.1, 2)] * 7])
def test_zero_variance_input_has_no_anomalies(spark, values):
    df = make_points_df(spark, [*values, (math.nan, 1), (1, math.inf)])
    scored = detect_anomalies(df, ["x", "y"]).scored
    assert_same_rows(
        scored.select("anomaly_severity", "anomaly_score"), [(0.0, 1)] * len(values)
    )
    assert standardize(scored, fit_scales(scored, ["x"])).first().z_x == 0


def test_rejects_invalid_parameters(spark):
    df = make_points_df(spark, [(1, 2)])
    with pytest.raises(ValueError, match="contamination"):
        detect_anomalies(df, ["x"], contamination=0.3)
    with pytest.raises(ValueError, match="5 to 200"):
        get_most_severe_claims(df, 201)
    with pytest.raises(ValueError, match="positive"):
        ForestOptions(trees=0)


@pytest.mark.parametrize("extreme", [1e100, 1e200, 1e308])
def test_flags_outlier_of_extreme_magnitude(spark, extreme):
    values = np.random.default_rng(0).standard_normal((250, 2))
    values[7] = (extreme, 0)
    flagged = detect_anomalies(make_points_df(spark, values), ["x", "y"]).scored.where(
        "anomaly_score = -1"
    )
    assert extreme in [row.x for row in flagged.collect()]
