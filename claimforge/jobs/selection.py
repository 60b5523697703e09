"""Apply provider and denial code filters for the revenue-cycle dashboard."""

from collections.abc import Collection
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.jobs.exports import Exports, export_tables
from claimforge.layout import INSTITUTIONAL
from claimforge.operators import revenue
from claimforge.operators.joins import join_lookup
from claimforge.sources.delimited import write_table
from claimforge.sources.staged import StagedTables

RECORDS = "records"
DENIAL_CODE = "clm_mdcr_non_pmt_rsn_cd"

FilterValues = DataFrame | Collection[str | None]


class DashboardSelection(NamedTuple):
    """Filter values, each given as a list or a single-column DataFrame. None disables that filter.

    Case and leading zeros are significant, duplicates are ignored, and null or an empty set matches nothing.
    """

    providers: FilterValues | None = None
    denial_codes: FilterValues | None = None


def run_dashboard_selection(
    spark: SparkSession, staged_dir: str, out_dir: str, selection: DashboardSelection
) -> Exports:
    """Overwrite ``records`` (Parquet) and the derived ``top_providers_at_risk`` and ``monthly_denial_trend``.

    ``records`` contains the claims that match every filter, with the patient's latest demographics and the
    provider's ``risk_rank``. All providers, selected or not, are ranked by revenue at risk under the selected
    denial codes. If no claim matches, the outputs are empty.
    """
    staged = StagedTables(spark, staged_dir)
    claims = staged.claims(*INSTITUTIONAL).select(*revenue.DRILL_THROUGH_COLUMNS)
    filtered_claims = claims
    if selection.denial_codes is not None:
        # Claims denied under other codes keep their provider in the ranking but add no revenue at risk.
        codes = _build_filter_df(spark, selection.denial_codes, DENIAL_CODE).withColumn(
            "chosen_code", F.col(DENIAL_CODE)
        )
        claims = join_lookup(claims, codes, [DENIAL_CODE]).withColumn(
            DENIAL_CODE, F.col("chosen_code")
        )
        filtered_claims = claims.filter("chosen_code IS NOT NULL")
    ranks = revenue.provider_risk_rank(claims).select("prvdr_num", "risk_rank")
    if selection.providers is None:
        ranked_claims = join_lookup(filtered_claims, ranks, ["prvdr_num"])
    else:
        selected_ranks = ranks.join(
            _build_filter_df(spark, selection.providers, "prvdr_num"), "prvdr_num"
        )
        ranked_claims = join_lookup(
            filtered_claims, selected_ranks, ["prvdr_num"], "inner"
        )
    output_df = revenue.with_demographics(ranked_claims, staged.snapshots())
    output_df = output_df.select(
        *revenue.DRILL_THROUGH_COLUMNS, *revenue.DRILL_THROUGH_DEMOGRAPHICS, "risk_rank"
    )

    written_records = write_table(output_df, f"{out_dir}/{RECORDS}", "parquet")
    records = written_records.read(spark)
    builders = {
        "top_providers_at_risk": lambda: revenue.top_providers_at_risk(records),
        "monthly_denial_trend": lambda: revenue.monthly_denial_trend(records),
    }
    exports = export_tables(spark, builders, out_dir).raise_failures()
    exports.written[RECORDS] = written_records
    return exports


def _build_filter_df(
    spark: SparkSession, values: FilterValues, column: str
) -> DataFrame:
    if not isinstance(values, DataFrame):
        values = spark.createDataFrame(
            pa.table({column: pa.array(list(values), pa.string())})
        )
    return values.toDF(column).distinct()
