"""Clean raw claim, drug event, beneficiary and scored claim files and write them to an output directory."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession

from claimforge import layout
from claimforge.functions.columns import alias_expressions, quoted
from claimforge.functions.measures import sum_amount
from claimforge.jobs.exports import Exports
from claimforge.operators import cleaning
from claimforge.session import run_all
from claimforge.sources import files
from claimforge.sources.delimited import WrittenTable, normalize_headers, write_table
from claimforge.sources.raw import RawFolder

log = logging.getLogger(__name__)

REPORT = "cleaning_report"
MALFORMED_LINES = "overlong_lines"
REPORT_SCHEMA = pa.schema(
    {
        "output_name": pa.string(),
        "rows_in": pa.int64(),
        "dropped_rows": pa.int64(),
        "clipped_amounts": pa.int64(),
        "duplicate_rows": pa.int64(),
        "rows_out": pa.int64(),
        "payment_sum": pa.decimal128(28, 2),
        "overlong_lines": pa.int64(),
    }
)

CLAIM_OUTPUTS = {f"clean_{setting.name}": setting for setting in layout.ALL_SETTINGS}


@dataclass(frozen=True)
class _InputSpec:
    read: Callable[[], DataFrame]
    rules: cleaning.CleaningRules
    file_names: Sequence[str]


def run_cleaning(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    file_format: str = "csv",
    scored_file: bool = True,
    compression: str = "none",
) -> Exports:
    """Overwrite one ``clean_*`` output per input in ``raw_dir``. Missing inputs are skipped and reported.

    ``cleaning_report`` reconciles input and output row counts and includes the sum of written payments as a
    control total. Malformed lines with more fields than their header are excluded from the row counts; they are
    counted separately and written to ``overlong_lines``. With ``compression="gzip"``, all CSV outputs except the
    report are written as ``.csv.gz`` part files.
    """

    def write_output(name: str, df: DataFrame) -> WrittenTable:
        return write_table(df, f"{out_dir}/{name}", file_format, True, compression)

    files.require(spark, raw_dir)
    exports = Exports()
    raw_folder = RawFolder(spark, raw_dir)
    inputs = _build_input_specs(raw_folder, scored_file)
    malformed_df = raw_folder.overlong_lines(
        name for spec in inputs.values() for name in spec.file_names
    )
    exports.written[MALFORMED_LINES] = write_output(MALFORMED_LINES, malformed_df)
    malformed_counts = dict(
        exports.written[MALFORMED_LINES]
        .read(spark)
        .groupBy("input_name")
        .count()
        .collect()
    )

    def clean_file(name: str, spec: _InputSpec) -> dict | None:
        try:
            raw_df = normalize_headers(spec.read())
        except FileNotFoundError as error:
            exports.skip(name, str(error))
            return None
        cleaned_df, observation = _clean_with_metrics(raw_df, spec.rules)
        exports.written[name] = write_output(name, cleaned_df)
        metrics = observation.get | {
            "overlong_lines": sum(
                malformed_counts.get(file, 0) for file in spec.file_names
            )
        }
        log.info(
            "Wrote %s: %s",
            name,
            ", ".join(f"{metric} {value}" for metric, value in metrics.items()),
        )
        return {"output_name": name, **metrics}

    output_metrics = run_all(
        spark, {name: partial(clean_file, name, spec) for name, spec in inputs.items()}
    )
    report = spark.createDataFrame(
        pa.Table.from_pylist(list(filter(None, output_metrics.values())), REPORT_SCHEMA)
    )
    exports.written[REPORT] = write_table(report.coalesce(1), f"{out_dir}/{REPORT}")
    return exports


def _build_input_specs(raw: RawFolder, scored_file: bool) -> dict[str, _InputSpec]:
    def build_spec(name: str, rules: cleaning.CleaningRules) -> _InputSpec:
        return _InputSpec(partial(raw.read, name), rules, [name])

    inputs = {
        name: build_spec(setting.name, cleaning.CLAIM_LINE_RULES)
        for name, setting in CLAIM_OUTPUTS.items()
    }
    inputs["clean_pde"] = build_spec(layout.DRUG_EVENTS, cleaning.DRUG_EVENT_RULES)
    inputs["clean_beneficiary_all_years"] = _InputSpec(
        lambda: cleaning.tag_ref_year(raw.beneficiaries()),
        cleaning.BENEFICIARY_RULES,
        layout.BENEFICIARY_INPUTS,
    )
    if scored_file:
        inputs["clean_flagged_claims"] = build_spec(
            layout.SCORED_CLAIMS, cleaning.SCORED_CLAIM_RULES
        )
    return inputs


def _clean_with_metrics(
    raw_df: DataFrame, rules: cleaning.CleaningRules
) -> tuple[DataFrame, Observation]:
    """Return the cleaned DataFrame and an observation that collects report metrics when it is written.

    The metrics are observed in the write stage, where Spark counts a retried task only once.
    """
    result = cleaning.clean_with_counts(raw_df, rules)
    metrics = alias_expressions(
        **result.counters,
        clipped_amounts=" + ".join(result.negatives.values()) or "0L",
        payment_sum=sum_amount(
            "clm_pmt_amt" if "CLM_PMT_AMT" in raw_df.columns else "0", where=result.KEPT
        ),
    )
    obs = Observation()
    return (
        result.rows.observe(obs, *metrics)
        .filter(result.KEPT)
        .select(*map(quoted, raw_df.columns)),
        obs,
    )
