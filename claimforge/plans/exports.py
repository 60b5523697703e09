"""Run the report, chart and dashboard jobs on raw data and return each job's output as a single DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimforge.functions.frames import union_by_name
from claimforge.functions.measures import MONEY_TOTAL
from claimforge.jobs import charts, dashboards, end_to_end, reports
from claimforge.jobs.exports import Exports
from claimforge.jobs.scoring import NothingToScoreError
from claimforge.layout import INPATIENT, INSTITUTIONAL, REPORTED_SETTINGS, SNF
from claimforge.plans import inputs
from claimforge.sources.raw import RawFolder
from claimforge.sources.staged import DRUG_EVENTS, SNAPSHOTS
from claimforge.workspace import new_scratch_path


def _union_exports(
    spark: SparkSession,
    exports: Exports,
    columns: Mapping[str, str],
    exprs_by_output: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Union all exports into the ``columns`` schema, selecting each output's name followed by its expressions."""

    def select_and_cast(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
        column_specs = zip(expressions, columns.items(), strict=True)
        return df.selectExpr(
            *(
                f"CAST({expr} AS {dtype}) AS {name}"
                for expr, (name, dtype) in column_specs
            )
        )

    dfs = [
        select_and_cast(table.read(spark), [f"'{name}'", *exprs_by_output[name]])
        for name, table in exports.written.items()
    ]
    return union_by_name(
        dfs or [select_and_cast(spark.range(0), ["NULL"] * len(columns))]
    )


def financial_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the seven financial reports and return each exported row's position, label and main amount."""
    staged_dir = inputs.stage_inputs(spark, raw_dir, REPORTED_SETTINGS, DRUG_EVENTS)
    exports = reports.run_financial_reports(
        spark, staged_dir, new_scratch_path(spark, "financial")
    )
    reports_df = _union_exports(
        spark,
        exports.raise_failures(),
        {"report": "STRING", "label": "STRING", "amount": MONEY_TOTAL},
        {
            "top_providers": ("provider_id", "total_payment_received"),
            "payment_by_claim_type": ("claim_type", "total_payment"),
            "high_complexity_claims": ("clm_id", "claim_payment_amount"),
            "top_dme_suppliers": ("supplier_id", "total_payment_received"),
            "drug_cost_overview": ("NULL", "total_drug_cost"),
            "cost_of_care": ("bene_id", "total_cost_of_care"),
            "yearly_spend": ("claim_type", "total_payment"),
        },
    )
    # Each report is a single small file read sequentially by one task, so the generated IDs follow file order.
    position = F.row_number().over(Window.partitionBy("report").orderBy("line"))
    indexed_df = reports_df.withColumn("line", F.monotonically_increasing_id())
    return indexed_df.select("report", position.alias("position"), "label", "amount")


def clinical_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the four clinical reports and return each exported row's subject, item, detail and amount."""
    staged_dir = inputs.stage_inputs(spark, raw_dir, [INPATIENT, SNF], SNAPSHOTS)
    exports = reports.run_clinical_reports(
        spark, staged_dir, new_scratch_path(spark, "clinical")
    )
    return _union_exports(
        spark,
        exports.raise_failures(),
        {
            "report": "STRING",
            "subject": "STRING",
            "item": "STRING",
            "detail": "STRING",
            "amount": MONEY_TOTAL,
        },
        {
            "patient_admissions": (
                "patient_id",
                "gender",
                "total_hospital_admissions",
                "total_cost_of_care",
            ),
            "care_transitions": ("patient_id", "inpatient_claim", "snf_claim", "NULL"),
            "provider_revenue_gap": (
                "prvdr_num",
                "claim_type",
                "claim_count",
                "revenue_gap",
            ),
            "denied_claim_details": (
                "bene_id",
                "clm_id",
                "denial_reason_code",
                "payment_amount",
            ),
        },
    )


def chart_data_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the chart tables for inpatient claims and return every data point."""
    claims_path = RawFolder(spark, raw_dir).locate(INPATIENT.name)
    return _union_exports(
        spark,
        charts.run_chart_data(
            spark, claims_path, INPATIENT.claim_type, new_scratch_path(spark, "charts")
        ),
        {"chart": "STRING", "label": "STRING", "value": "DOUBLE"},
        {
            "denials": ("denial_code", "claims"),
            "providers": ("provider_id", "total_paid"),
            "histogram": ("bin", "n"),
            "density": ("i", "scaled"),
            "months": ("month", "n"),
        },
    )


def executive_dashboard_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh the executive dashboard and return its summary row."""
    staged_dir = inputs.stage_inputs(spark, raw_dir, INSTITUTIONAL)
    out_dir = new_scratch_path(spark, "executive")
    exports = dashboards.run_executive_dashboard(
        spark, staged_dir, out_dir, inputs.scored_claims_path(spark, raw_dir)
    )
    return exports.written["summary"].read(spark)


def revenue_dashboard_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh the revenue-cycle dashboard and return all displayed measures in long format."""
    staged_dir = inputs.stage_inputs(spark, raw_dir, INSTITUTIONAL)
    exports = dashboards.run_revenue_dashboard(
        spark, staged_dir, new_scratch_path(spark, "revenue")
    )

    def unpivot_measures(visual: str, label_expr: str, *measures: str) -> DataFrame:
        measure_exprs = (f"double({measure}) AS {measure}" for measure in measures)
        visual_df = exports.written[visual].read(spark)
        labelled_df = visual_df.selectExpr(
            f"'{visual}' AS visual", f"string({label_expr}) AS label", *measure_exprs
        )
        return labelled_df.unpivot(
            ["visual", "label"], list(measures), "measure", "value"
        )

    return union_by_name(
        [
            unpivot_measures("cards", "NULL", *dashboards.KPI_CARD_MEASURES),
            unpivot_measures("denial_codes", "denial_code", "revenue_at_risk"),
            unpivot_measures("months", "month", "claim_count", "denial_rate_pct"),
            unpivot_measures("providers", "prvdr_num", "revenue_at_risk"),
        ]
    )


def end_to_end_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run every batch job and return one row of control totals. Having no claims to score is not a failure."""
    out_dir = new_scratch_path(spark, "run")
    progress = end_to_end.run_end_to_end(spark, raw_dir, out_dir)
    if not all(
        isinstance(error, NothingToScoreError) for error in progress.failed.values()
    ):
        progress.raise_failures()
    return end_to_end.summarize_run(spark, out_dir)
