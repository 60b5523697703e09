"""Command-line interface with one subcommand per job. Exits with status 1 on full or partial job failure."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimforge.anomaly.detection import CONTAMINATION
from claimforge.anomaly.features import CLAIM_FEATURES
from claimforge.anomaly.flags import DEFAULT_SEVERE_CLAIM_COUNT
from claimforge.anomaly.forest import ForestOptions
from claimforge.appeals import Drafter
from claimforge.appeals.drafting import get_configured_drafter
from claimforge.functions.frames import with_claim_type
from claimforge.jobs import (
    appeals,
    charts,
    cleaning,
    dashboards,
    deliveries,
    end_to_end,
    merging,
    refresh,
    reports,
    scoring,
    screening,
    selection,
    staging,
)
from claimforge.jobs.exports import JobError
from claimforge.layout import (
    DRUG_EVENTS,
    INPATIENT,
    INSTITUTIONAL,
    SETTINGS_BY_NAME,
    SNF,
)
from claimforge.plans import inputs
from claimforge.plans.catalog import available_queries
from claimforge.session import build_session
from claimforge.sources.delimited import COMPRESSIONS, FILE_FORMATS, write_table
from claimforge.sources.raw import RawFolder, read_raw
from claimforge.sources.staged import StagedTables
from claimforge.streaming.claims import start_claim_upsert, start_line_cleaning
from claimforge.streaming.drugs import start_drug_costs, start_drug_scoring
from claimforge.streaming.feeds import Feed
from claimforge.streaming.revenue import start_monthly_revenue
from claimforge.streaming.transitions import start_care_transitions

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50


def _import(spark: SparkSession, args: Namespace) -> None:
    """Import directories of delivered pipe-delimited files into raw tables."""
    _raise_on_invalid_files(
        deliveries.run_delivery_import(
            spark, args.deliveries_dir, args.raw_dir, args.again
        )
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge newly delivered files into the staged tables."""
    _raise_on_invalid_files(
        refresh.run_delivery_refresh(spark, args.deliveries_dir, args.staged_dir)
    )


def _raise_on_invalid_files(report_df: DataFrame) -> None:
    if invalid_count := report_df.filter("status = 'invalid'").count():
        raise JobError(
            f"{invalid_count} files lack a header with their id column and were not loaded; correct them."
        )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Write a cleaned file for each raw input."""
    cleaning.run_cleaning(
        spark, args.raw_dir, args.out_dir, args.format, compression=args.compression
    )


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Merge raw claim lines into the validated claim tables used by downstream jobs."""
    staging.run_staging(spark, args.raw_dir, args.staged_dir)


def _financial(spark: SparkSession, args: Namespace) -> None:
    """Export the seven financial reports."""
    reports.run_financial_reports(spark, args.staged_dir, args.out_dir).raise_failures()


def _clinical(spark: SparkSession, args: Namespace) -> None:
    """Export the four patient reports."""
    reports.run_clinical_reports(spark, args.staged_dir, args.out_dir).raise_failures()


def _score(spark: SparkSession, args: Namespace) -> None:
    """Flag anomalous hospital claims and export the scores."""
    options = ForestOptions(args.trees, args.tree_sample_size, args.seed)
    scoring.run_anomaly_detection(
        spark,
        args.staged_dir,
        args.out_dir,
        args.features,
        args.contamination,
        options,
        args.export_sample_size,
    )


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Screen hospital claims on or after a date using a model trained on earlier claims."""
    screening.run_claim_screening(
        spark,
        args.staged_dir,
        args.out_dir,
        args.first_new_date,
        args.contamination,
        args.seed,
        args.model_dir,
    )


def _charts(spark: SparkSession, args: Namespace) -> None:
    """Export the chart tables for one file of claim lines."""
    charts.run_chart_data(
        spark, args.claims_file, SETTINGS_BY_NAME[args.setting].claim_type, args.out_dir
    )


def _executive(spark: SparkSession, args: Namespace) -> None:
    """Refresh the executive dashboard's tables."""
    dashboards.run_executive_dashboard(
        spark, args.staged_dir, args.out_dir, args.scored_file
    )


def _revenue(spark: SparkSession, args: Namespace) -> None:
    """Refresh the revenue-cycle dashboard's tables."""
    dashboards.run_revenue_dashboard(spark, args.staged_dir, args.out_dir)


def _select(spark: SparkSession, args: Namespace) -> None:
    """Export dashboard visuals, claims and patients filtered by provider and denial code."""
    filters = selection.DashboardSelection(args.providers, args.denial_codes)
    selection.run_dashboard_selection(spark, args.staged_dir, args.out_dir, filters)


def _appeal_flagged(spark: SparkSession, args: Namespace) -> None:
    """Draft appeals for the most severe flagged claims in a scored file."""
    batch = appeals.run_appeal_batch(
        spark, args.scored_file, args.out_dir, args.limit, _build_drafter(spark, args)
    )
    if batch.failed_claims:
        raise JobError(
            f"{batch.failed_claims} claims have no appeal; see {batch.written[appeals.FAILURES].path}"
        )


def _appeal_denied(spark: SparkSession, args: Namespace) -> None:
    """Draft an appeal for every denied facility claim that does not already have one."""
    store = appeals.run_denied_claim_appeals(
        spark, args.raw_dir, args.store_dir, _build_drafter(spark, args)
    )
    if failed_count := store.failures().count():
        raise JobError(
            f"{failed_count} claims are stored with an error; run again to retry them."
        )


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Run every batch job in order; rerun the command to resume after an interruption."""
    drafter = _build_drafter(spark, args)
    end_to_end.run_end_to_end(
        spark, args.raw_dir, args.out_dir, drafter, args.compression
    ).raise_failures()


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a file of claim lines into the claim store; idempotent per delivery name and care setting."""
    setting = SETTINGS_BY_NAME[args.setting]
    lines_df = with_claim_type(
        read_raw(spark, args.claims_file, setting.columns), setting.claim_type
    )
    merging.ClaimStore(spark, args.store_dir).merge(
        lines_df, f"{args.delivery}.{setting.name}"
    )


def _patients(spark: SparkSession, args: Namespace) -> None:
    """Upsert yearly patient snapshots into the current patient table."""
    merging.PatientStore(spark, args.store_dir).upsert(
        inputs.snapshots(spark, args.raw_dir)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact accumulated merge commits into one snapshot; safe to run concurrently with merges."""
    stores = {
        "claims": merging.ClaimStore(spark, args.store_dir),
        "patients": merging.PatientStore(spark, args.store_dir),
        "staged": refresh.IncrementalRefresh(spark, args.store_dir).claims,
    }
    stores[args.kind].table.compact()


def _drug_model(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the model used by the drug-scores stream."""
    scoring.save_drug_model(spark, args.raw_dir, args.model_dir, args.contamination)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in the raw tables."""
    make_feed = partial(Feed.of, RawFolder(spark, args.raw_dir))
    setting = SETTINGS_BY_NAME[args.setting]
    output_args = (args.out_dir, args.interval)
    match args.table:
        case "lines":
            query = start_line_cleaning(
                spark, make_feed(setting.name), setting, *output_args
            )
        case "claims":
            query = start_claim_upsert(
                spark, make_feed(setting.name), setting, *output_args
            )
        case "revenue":
            query = start_monthly_revenue(
                spark, {s: make_feed(s.name) for s in INSTITUTIONAL}, *output_args
            )
        case "transitions":
            query = start_care_transitions(
                spark, make_feed(INPATIENT.name), make_feed(SNF.name), *output_args
            )
        case "drug-costs":
            query = start_drug_costs(spark, make_feed(DRUG_EVENTS), *output_args)
        case "drug-scores" if args.model_dir:
            query = start_drug_scoring(
                spark, make_feed(DRUG_EVENTS), args.model_dir, *output_args
            )
        case _:
            raise ValueError(f"The {args.table} stream needs --model-dir.")
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on raw inputs."""
    _write_or_show(available_queries()[args.name](spark, args.raw_dir), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement on views of the staged tables."""
    StagedTables(spark, args.staged_dir).register_views()
    _write_or_show(spark.sql(args.statement), args)


def _build_drafter(spark: SparkSession, args: Namespace) -> Drafter:
    return replace(
        get_configured_drafter(spark),
        temperature=args.temperature,
        calls_per_task=args.calls_per_task,
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        write_table(df, args.out, args.format, overwrite=False)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand that needs Spark sets ``run`` to its handler."""
    parser = ArgumentParser(
        prog="claimforge", description="Health-insurance claims analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *positionals: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for arg_name in positionals:
            subparser.add_argument(arg_name)
        return subparser

    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    import_parser = add_command("import", _import, "deliveries_dir", "raw_dir")
    import_parser.add_argument(
        "--again",
        action="store_true",
        help="also reload the files that have been corrected",
    )
    add_command("refresh", _refresh, "deliveries_dir", "staged_dir")
    clean_parser = add_command("clean", _clean, "raw_dir", "out_dir")
    add_command("stage", _stage, "raw_dir", "staged_dir")
    add_command("financial", _financial, "staged_dir", "out_dir")
    add_command("clinical", _clinical, "staged_dir", "out_dir")
    score_parser = add_command("score", _score, "staged_dir", "out_dir")
    _add_model_options(score_parser)
    screen_parser = add_command("screen", _screen, "staged_dir", "out_dir")
    screen_parser.add_argument("first_new_date", type=date.fromisoformat)
    screen_parser.add_argument(
        "--model-dir", help="the model that an earlier run saved; else one is fitted"
    )
    charts_parser = add_command("charts", _charts, "claims_file", "out_dir")
    executive_parser = add_command("executive", _executive, "staged_dir", "out_dir")
    executive_parser.add_argument(
        "--scored-file", help="flags to fall back on when no dollars are denied"
    )
    add_command("revenue", _revenue, "staged_dir", "out_dir")
    select_parser = add_command("select", _select, "staged_dir", "out_dir")
    select_parser.add_argument(
        "--providers", nargs="*", help="provider numbers; else all"
    )
    select_parser.add_argument(
        "--denial-codes", nargs="*", help="denial codes; else all claims, denied or not"
    )
    flagged_parser = add_command(
        "appeal-flagged", _appeal_flagged, "scored_file", "out_dir"
    )
    flagged_parser.add_argument(
        "--limit", type=int, default=appeals.BATCH_LIMIT, help="number of claims"
    )
    denied_parser = add_command("appeal-denied", _appeal_denied, "raw_dir", "store_dir")
    run_all_parser = add_command("run-all", _run_all, "raw_dir", "out_dir")
    merge_parser = add_command("merge", _merge, "claims_file", "delivery", "store_dir")
    add_command("patients", _patients, "raw_dir", "store_dir")
    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument(
        "kind",
        choices=("claims", "patients", "staged"),
        help="of merge, patients or refresh",
    )
    compact_parser.add_argument("store_dir")
    drug_model_parser = add_command("drug-model", _drug_model, "raw_dir", "model_dir")
    stream_parser = add_command("stream", _stream)
    _add_stream_options(stream_parser)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="name",
        help="see the list command",
    )
    query_parser.add_argument("raw_dir")
    sql_parser = add_command("sql", _sql, "staged_dir", "statement")

    for subparser in (charts_parser, merge_parser, stream_parser):
        subparser.add_argument(
            "--setting",
            choices=SETTINGS_BY_NAME,
            default=INPATIENT.name,
            help="of the lines",
        )
    for seeded_parser in (score_parser, screen_parser):
        seeded_parser.add_argument(
            "--seed", type=int, default=ForestOptions.seed, help="random seed"
        )
    for model_parser in (score_parser, screen_parser, drug_model_parser):
        model_parser.add_argument(
            "--contamination",
            type=float,
            default=CONTAMINATION,
            help="share of rows to flag",
        )
    for appeal_parser in (flagged_parser, denied_parser, run_all_parser):
        appeal_parser.add_argument(
            "--temperature",
            type=float,
            default=Drafter.temperature,
            help="for the model",
        )
        appeal_parser.add_argument(
            "--calls-per-task",
            type=int,
            default=1,
            help="concurrent calls to the model",
        )
    for result_parser in (query_parser, sql_parser):
        result_parser.add_argument(
            "--out",
            help=f"a new folder for the result; else {MAX_DISPLAY_ROWS} rows are shown",
        )
    for output_parser in (clean_parser, query_parser, sql_parser):
        output_parser.add_argument(
            "--format", choices=FILE_FORMATS, default="csv", help="of the output"
        )
    for compression_parser, default in (
        (clean_parser, "none"),
        (run_all_parser, "gzip"),
    ):
        compression_parser.add_argument(
            "--compression",
            choices=COMPRESSIONS,
            default=default,
            help="of the cleaned text files",
        )
    return parser


def _add_model_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--features", nargs="+", default=CLAIM_FEATURES, help="numeric claim columns"
    )
    parser.add_argument(
        "--trees", type=int, default=ForestOptions.trees, help="number of trees"
    )
    parser.add_argument(
        "--tree-sample-size",
        type=int,
        default=ForestOptions.sample_size,
        help="claims per tree",
    )
    parser.add_argument(
        "--export-sample-size",
        type=int,
        default=DEFAULT_SEVERE_CLAIM_COUNT,
        help="severe flags to export",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "table",
        choices=(
            "lines",
            "claims",
            "revenue",
            "transitions",
            "drug-costs",
            "drug-scores",
        ),
    )
    parser.add_argument("raw_dir")
    parser.add_argument("out_dir")
    parser.add_argument(
        "--interval",
        help="poll this often, e.g. '5 minutes'; else stop once all files are read",
    )
    parser.add_argument("--model-dir", help="the saved model, for drug-scores")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query in available_queries().items():
            print(f"{name:26}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimforge").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(conf_entry.split("=", 1) for conf_entry in args.conf)
    )
    try:
        args.run(spark, args)
    except (JobError, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
