"""Export the data for the standard charts from a single claims file."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimforge.functions.frames import align_columns, with_claim_type
from claimforge.jobs.exports import Exports
from claimforge.operators import distributions, financial
from claimforge.operators.claims import REQUIRED_FIELDS, aggregate_claim_lines
from claimforge.session import run_all
from claimforge.sources import files
from claimforge.sources.delimited import write_table
from claimforge.sources.raw import open_raw
from claimforge.workspace import materialize, materialize_with_count


class ChartSpec(NamedTuple):
    """A chart's required raw columns (besides the claim ID) and the function that builds its table from claims."""

    columns: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]


CHARTS = {
    "denials": ChartSpec(("clm_mdcr_non_pmt_rsn_cd",), financial.top_denial_codes),
    "providers": ChartSpec(
        ("prvdr_num", "clm_pmt_amt"), financial.top_providers_in_setting
    ),
    "histogram": ChartSpec(("clm_pmt_amt",), distributions.payment_histogram),
    "density": ChartSpec(("clm_pmt_amt",), distributions.payment_density),
    "months": ChartSpec(("clm_from_dt",), distributions.monthly_claim_volume),
}


def run_chart_data(
    spark: SparkSession, claims_path: str, claim_type: str, out_dir: str
) -> Exports:
    """Write one table per chart from a file of claim lines, counting each claim's amounts once.

    Charts with missing columns or no data are skipped and reported. Any existing output for a skipped chart
    is emptied so that stale data is not mistaken for current results. Malformed lines with more fields than
    the header are also skipped and reported.
    """
    raw_df, malformed_df = open_raw(spark, claims_path)
    source_columns = {column.lower() for column in raw_df.columns}
    chart_columns = sorted(
        {column for chart in CHARTS.values() for column in chart.columns}
    )
    lines = with_claim_type(
        align_columns(raw_df, ["bene_id", "clm_id", *chart_columns]), claim_type
    )
    required_fields = [field for field in REQUIRED_FIELDS if field in source_columns]
    claims = materialize(
        aggregate_claim_lines(lines, required_fields).select(
            "claim_type", *chart_columns
        )
    )
    exports = Exports()
    if malformed_count := malformed_df.count():
        exports.skip(
            "overlong lines",
            f"{malformed_count} lines have more fields than the header",
        )

    def export_chart(name: str, chart: ChartSpec) -> None:
        path = f"{out_dir}/{name}"
        missing = [
            column.upper()
            for column in ("clm_id", *chart.columns)
            if column not in source_columns
        ]
        chart_df, row_count = materialize_with_count(
            chart.build(claims.limit(0) if missing else claims)
        )
        if row_count:
            exports.written[name] = write_table(chart_df.coalesce(1), path)
            return
        exports.skip(
            name,
            (
                f"the file lacks {', '.join(missing)}"
                if missing
                else "there is nothing to plot"
            ),
        )
        if files.exists(spark, path):
            write_table(chart_df, path)

    run_all(
        spark,
        {name: partial(export_chart, name, chart) for name, chart in CHARTS.items()},
    )
    return exports
