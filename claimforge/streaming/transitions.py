"""Streaming care transitions that pair inpatient stays with subsequent skilled nursing facility (SNF) claims.

A stream-stream join cannot retract a pair, but a late-arriving line may move a claim's date out of range.
Each batch therefore joins the claims whose dates changed twice, using the old and the new dates, and deletes
pairs that match only on the old dates. Pairs of two unchanged claims are not recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimforge.functions.frames import union_by_name
from claimforge.jobs.merging import ClaimStore
from claimforge.layout import INPATIENT, SNF
from claimforge.operators.claims import filter_by_settings
from claimforge.operators.joins import broadcast_if_small
from claimforge.operators.ordering import top_k_per_group
from claimforge.operators.transitions import care_transitions
from claimforge.sources.keyed import KeyedTable
from claimforge.streaming.feeds import (
    Feed,
    compact_in_background,
    for_each_batch,
    start,
)
from claimforge.workspace import materialize, materialize_with_count

_DATE_COLUMNS = ("clm_from_dt", "clm_thru_dt")
_PAIR_KEY = ("patient_id", "inpatient_claim", "snf_claim")
_PAIR_SCHEMA = (
    "patient_id STRING, inpatient_claim STRING, hospital_discharge_date DATE,"
    " snf_claim STRING, snf_admission_date DATE"
)
_DATES_CHANGED_CONDITION = " OR ".join(
    f"{date} IS DISTINCT FROM previous.{date}" for date in _DATE_COLUMNS
)


def start_care_transitions(
    spark: SparkSession,
    inpatient_feed: Feed,
    snf_feed: Feed,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts and deletes transition pairs. Claims may arrive in any order, with any delay."""

    def process_batch(lines: DataFrame, batch_label: str) -> None:
        claim_store = ClaimStore(
            lines.sparkSession,
            f"{out_dir}/claims",
            _DATE_COLUMNS,
            cluster_by=["bene_id"],
        )
        pairs_table = _pairs_table(lines.sparkSession, out_dir)
        claim_store.merge(lines, batch_label)
        if pairs_table.exists():
            pairs_table.upsert(
                _compute_pair_changes(claim_store, batch_label),
                batch_label,
                delete_where="withdrawn",
            )
        else:
            initial_claims = claim_store.table.read()
            pairs_table.upsert(
                _build_transition_pairs(initial_claims, initial_claims), batch_label
            )
        compact_in_background(claim_store.table, pairs_table)

    stream = union_by_name(
        [inpatient_feed.claim_lines(spark, INPATIENT), snf_feed.claim_lines(spark, SNF)]
    )
    return start(for_each_batch(stream, process_batch), out_dir, interval)


def read_care_transitions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest committed transition pairs."""
    return _pairs_table(spark, out_dir).read()


def _pairs_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{out_dir}/pairs", _PAIR_KEY, StructType.fromDDL(_PAIR_SCHEMA)
    )


def _build_transition_pairs(
    inpatient_source: DataFrame, snf_source: DataFrame
) -> DataFrame:
    return care_transitions(
        filter_by_settings(inpatient_source, INPATIENT),
        filter_by_settings(snf_source, SNF),
    )


def _compute_pair_changes(claim_store: ClaimStore, batch_label: str) -> DataFrame:
    """Return pairs added or updated by the batch's date changes, plus invalidated pairs flagged ``withdrawn``."""
    changed_claims = claim_store.table.committed(batch_label).filter(
        f"bene_id IS NOT NULL AND ({_DATES_CHANGED_CONDITION})"
    )
    patients, patient_count = materialize_with_count(
        changed_claims.select("bene_id").distinct()
    )
    patient_claims = claim_store.table.read(
        matching=broadcast_if_small(patients, patient_count)
    )
    id_columns = ["claim_type", "bene_id", "clm_id"]
    unchanged_claims = materialize(
        patient_claims.filter(
            (F.col("delivery") != batch_label) | ~F.expr(_DATES_CHANGED_CONDITION)
        ).select(*id_columns, *_DATE_COLUMNS)
    )

    def find_pairs(df: DataFrame) -> DataFrame:
        return _build_transition_pairs(
            df, df.unionByName(unchanged_claims)
        ).unionByName(_build_transition_pairs(unchanged_claims, df))

    old_pairs = find_pairs(
        changed_claims.select(
            *id_columns, *(f"previous.{date}" for date in _DATE_COLUMNS)
        )
    )
    new_pairs = find_pairs(changed_claims.select(*id_columns, *_DATE_COLUMNS))
    changes = union_by_name(
        [
            new_pairs.withColumn("withdrawn", F.lit(False)),
            old_pairs.withColumn("withdrawn", F.lit(True)),
        ]
    )
    return top_k_per_group(changes, _PAIR_KEY, [F.col("withdrawn")], 1)
