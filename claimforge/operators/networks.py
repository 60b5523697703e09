"""Networks of hospitals and nursing facilities that are linked by repeated patient transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions
from claimforge.operators.claims import filter_has_provider
from claimforge.operators.components import connected_components, to_undirected_edges
from claimforge.operators.joins import join_lookup, salted_many_to_many_join
from claimforge.operators.transitions import (
    FOLLOW_UP_DAYS,
    PATIENT_BLOCK_KEY,
    admissions,
    date_block_expr,
    discharges,
)
from claimforge.workspace import materialize

_ROUTE_KEY = ["hospital", "facility"]


def referral_edges(
    stays: DataFrame,
    nursing_claims: DataFrame,
    min_patients: int = 2,
    days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Return undirected edges ``(a, b)`` where one provider transferred at least ``min_patients`` to the other."""
    by_route = referral_transfers(stays, nursing_claims, min_patients, days).groupBy(
        _ROUTE_KEY
    )
    patient_counts = by_route.agg(
        *alias_expressions(patients="count(DISTINCT bene_id)")
    )
    return to_undirected_edges(
        patient_counts.filter(f"patients >= {min_patients}"), *_ROUTE_KEY
    )


def referral_transfers(
    stays: DataFrame, nursing_claims: DataFrame, min_patients: int, days: int
) -> DataFrame:
    """Return ``(hospital, facility, bene_id)`` for transfers between providers with at least ``min_patients`` each.

    Within a date block, a patient's first and last dates at a provider are enough to detect a transfer, so claims
    are aggregated to those dates before the join.
    """
    discharge_ranges = _visit_date_ranges(
        discharges(stays, days), "hospital", "discharged", days, min_patients
    )
    admission_ranges = _visit_date_ranges(
        admissions(nursing_claims, days), "facility", "admitted", days, min_patients
    )
    is_transfer = f"last_admitted >= first_discharged AND datediff(first_admitted, last_discharged) <= {days}"
    return (
        salted_many_to_many_join(discharge_ranges, admission_ranges, PATIENT_BLOCK_KEY)
        .filter(is_transfer)
        .select(*_ROUTE_KEY, "bene_id")
    )


def _visit_date_ranges(
    events: DataFrame, role: str, date_column: str, days: int, min_patients: int
) -> DataFrame:
    """Return the min and max ``date_column`` per patient, date block and provider (aliased as ``role``)."""
    agg_exprs = alias_expressions(
        **{
            f"first_{date_column}": f"min({date_column})",
            f"last_{date_column}": f"max({date_column})",
        }
    )
    # Admissions are replicated to the previous block. Also group by the date's own block, because a range
    # spanning two blocks could hide a gap.
    event_block = F.expr(date_block_expr(date_column, days)).alias(f"{date_column}_in")
    grouped = filter_has_provider(events).groupBy(
        *PATIENT_BLOCK_KEY, F.col("prvdr_num").alias(role), event_block
    )
    visits = materialize(grouped.agg(*agg_exprs))
    patient_counts = visits.groupBy(role).agg(
        *alias_expressions(patients="count(DISTINCT bene_id)")
    )
    return join_lookup(
        visits,
        patient_counts.filter(f"patients >= {min_patients}").select(role),
        [role],
        "inner",
    )


def referral_networks(edges: DataFrame) -> DataFrame:
    """Return each linked provider's network ID, network size and number of direct partners.

    A network is a connected component, identified by its minimum provider ID.
    """
    edges = materialize(edges)
    components = connected_components(edges)
    networks = components.groupBy("component").agg(
        *alias_expressions(network_id="min(node)", network_size="count(*)")
    )
    endpoints = edges.selectExpr("explode(array(a, b)) AS node")
    degrees = endpoints.groupBy("node").agg(*alias_expressions(partners="count(*)"))
    return (
        join_lookup(components, networks, ["component"])
        .join(degrees, "node")
        .selectExpr("node AS prvdr_num", "network_id", "network_size", "partners")
    )
