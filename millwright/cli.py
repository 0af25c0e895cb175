"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from millwright.logs import FORMATS, log, log_to_stderr
from millwright.operators import dashboard, profiling, quality
from millwright.operators.cleaning import standardize_names, to_silver
from millwright.operators.csv_checks import number_lines
from millwright.operators.summaries import (
    EQUIPMENT_KEYS,
    FAILURE_KEYS,
    SILVER_VIEW,
    register_silver_view,
)
from millwright.plans.corrections import CorrectedReadings
from millwright.plans.daily_silver import DailyLoader
from millwright.plans.deliveries import DeliveryLoader
from millwright.plans.gold import IncrementalGold, WarehouseCopy
from millwright.plans.intake import land_csv_files
from millwright.plans.quarantine import load_with_quarantine
from millwright.plans.refresh import (
    OutputLayout,
    full_refresh,
    reconcile,
    refresh_dashboard,
)
from millwright.plans.releases import OUTPUTS, Releases
from millwright.plans.training import ModelRegistry, train
from millwright.queries.catalogue import discover_queries
from millwright.queries.common import split_at_cutoff
from millwright.session import create_session
from millwright.sources import landing
from millwright.sources.csv_files import read_sensor_csv, read_text_lines
from millwright.sources.workspace import checkpoint_rows
from millwright.streaming.aggregates import (
    EquipmentState,
    EquipmentSummary,
    HourlyFaults,
)
from millwright.streaming.alerts import FaultIncidents, TriggerFollowUp
from millwright.streaming.ingest import DistinctReadings, SilverIngest

# Exit codes. A scheduler may retry a failed job, but rejected data will be rejected again.
EXIT_FAILURE = 1
EXIT_DATA_REJECTED = 3

STREAM_JOBS = {
    "silver": SilverIngest,
    "distinct-readings": DistinctReadings,
    "equipment-summary": EquipmentSummary,
    "equipment-state": EquipmentState,
    "hourly-faults": HourlyFaults,
    "fault-incidents": FaultIncidents,
    "trigger-follow-up": TriggerFollowUp,
}


def _show(title: str, df: DataFrame, num_rows: int = 20) -> None:
    print(title)
    df.show(num_rows, truncate=60)


def _read_stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read Silver and Gold from the latest release under ``root``, falling back to the last refresh's output."""
    releases = Releases(spark, root)
    if releases.published():
        return releases.current()
    return {
        name: spark.read.parquet(getattr(OutputLayout(root), name)) for name in OUTPUTS
    }


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild Silver, both Gold tables and both BI exports from CSV files, and run the SQL analysis."""
    outputs = full_refresh(spark, args.input, args.output, **dict(args.csv_option))
    _show("Equipment summary", outputs["gold_equipment"].orderBy(*EQUIPMENT_KEYS), 50)
    _show("Failure summary", outputs["gold_failure"].orderBy(*FAILURE_KEYS))
    _show("Criticality analysis", outputs["criticality_analysis"])


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show dashboard metrics from the stored Gold tables, and optionally export all of them."""
    tables = _read_stored_tables(spark, args.input)
    equipment = tables["gold_equipment"]
    failures = tables["gold_failure"]
    if args.output:
        refresh_dashboard(equipment, failures, args.output)
    if args.criticality:
        equipment = dashboard.filter_by_criticality(equipment, args.criticality)
    _show(
        "Headlines",
        dashboard.rollup_kpis(equipment).orderBy(
            "is_total", "total_observations", ascending=False
        ),
    )
    _show(
        "Worst equipment",
        dashboard.worst_equipment(equipment).orderBy("total_faults", ascending=False),
        30,
    )
    faults = dashboard.compute_kpis(equipment, "total_faults", by=["equipment_id"])
    _show("Faults by equipment", faults.orderBy("total_faults", ascending=False), 50)
    _show(
        "Failure types",
        dashboard.failure_type_share(failures).orderBy("share_pct", ascending=False),
    )
    _show(
        "Maintenance by failure type",
        failures.orderBy("total_records", ascending=False),
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query against the stored Silver table."""
    register_silver_view(_read_stored_tables(spark, args.input)["silver"])
    _show(args.statement, spark.sql(args.statement), 100)


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile CSV files: first rows, nulls, duplicates, cardinality, numeric statistics and category counts."""
    records = standardize_names(
        read_sensor_csv(spark, args.input, **dict(args.csv_option))
    )
    _show("First rows", profiling.preview(records))
    _show(
        "Fields",
        profiling.profile_report(records).orderBy("field_name"),
        len(records.columns),
    )
    _show("Measures", profiling.numeric_summary(records))
    _show("Categories", profiling.categorical_distributions(records), 200)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish Silver and both Gold tables from CSV files as one release, or resume an interrupted release."""

    def check_quality(staged_df: DataFrame) -> None:
        limits = spark.read.parquet(args.limits) if args.limits else None
        report = quality.rule_report(
            staged_df.withColumnRenamed("timestamp", "reading_time"), limits
        )
        quality.enforce_quality(report, args.tolerance or 0)

    silver = to_silver(read_sensor_csv(spark, args.input, **dict(args.csv_option)))
    releases = Releases(spark, args.output)
    releases.publish(
        args.release,
        silver,
        check_quality if args.limits or args.tolerance is not None else None,
    )
    _show("Current release", reconcile(releases.current()))


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new and changed CSV files into a landing directory for reports and incremental loads."""
    if run_ids := land_csv_files(
        spark, args.input, args.output, **dict(args.csv_option)
    ):
        _show(
            "Files landed",
            landing.deliveries(spark, args.output).filter(
                f"{landing.RUN_COLUMN} >= {run_ids[0]}"
            ),
        )
    else:
        log.info("No new or changed files")


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run data quality checks on the landed readings, and fail if too many rows violate a rule."""
    readings = landing.readings(spark, args.data)
    limits = landing.measure_limits(spark, args.data)
    report = checkpoint_rows(quality.rule_report(readings, limits))
    _show("Quality rules", report.orderBy("rule_name", "field_name"), 100)
    quality.enforce_quality(report, args.tolerance)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite Silver with the valid lines from CSV files or the archive, and quarantine invalid lines."""
    lines = (
        number_lines(read_text_lines(spark, args.input))
        if args.input
        else landing.read_csv_lines(spark, args.data)
    )
    outputs = load_with_quarantine(lines, args.output)
    _show("Quarantined lines", profiling.frequencies(outputs["quarantine"], "reason"))


def _load_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new CSV deliveries into Silver. Redelivered files replace their previously loaded rows."""
    DeliveryLoader(spark, args.output).load(
        landing.deliveries(spark, args.data), landing.read_csv_lines(spark, args.data)
    )


def _load_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new readings into day-partitioned Silver, and update the daily totals and equipment summary."""
    new_readings = spark.read.parquet(args.input)
    loader = DailyLoader(spark, args.output)
    loader.load(args.load_id, new_readings)
    IncrementalGold(spark, f"{args.output}/equipment_summary").update(
        args.load_id, new_readings
    )
    _show(
        "Days changed",
        loader.restatements(args.load_id)
        .filter("rows_added > 0")
        .orderBy("reading_day"),
        100,
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the landed readings and corrections into the target readings table."""
    target = CorrectedReadings(spark, args.output)
    target.merge(
        landing.read_corrections(spark, args.data), landing.readings(spark, args.data)
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the equipment summary to its warehouse copy, changing only the rows that differ."""
    changes = WarehouseCopy(spark, args.output).sync(spark.read.parquet(args.input))
    _show("Rows changed", profiling.frequencies(changes, "action"))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on an input directory, resuming from its checkpoint."""
    job = STREAM_JOBS[args.job](spark, args.output)
    job.start(job.watch(args.input), args.every).awaitTermination()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the trigger and failure-type classifiers, evaluate them on later readings, and save a new version."""
    models = train(
        *split_at_cutoff(
            landing.readings(spark, args.data), "reading_time", args.cutoff
        )
    )
    print("Version:", ModelRegistry(spark, args.models).save(models))
    print("Trigger, area under the ROC curve:", models.trigger_area_under_roc)
    print("Failure type, mean recall:", models.failure_type_mean_recall)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score readings with saved models, and write them with their trigger probability and predicted failure type."""
    models = ModelRegistry(spark, args.models).load(args.version)
    models.score(spark.read.parquet(args.input)).write.parquet(args.output)
    _show(
        "Diagnoses",
        profiling.frequencies(spark.read.parquet(args.output), "predicted_type"),
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in report on a landing directory, show the result, and optionally save it."""
    query = discover_queries()[args.name]
    if args.cutoff and "cutoff" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} takes no cutoff")
    result = (
        query(spark, args.data, cutoff=args.cutoff)
        if args.cutoff
        else query(spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.parquet(args.output)
    _show(args.name, result, args.rows)


def _parse_option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _share(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError(f"expected a share from 0 to 1, got {text!r}")
    return float(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millwright", description="Equipment telemetry and maintenance analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--log-format",
            choices=FORMATS,
            default="text",
            help="of the job's log on stderr",
        )
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return subparser

    csv_help = "CSV file or folder"
    data_help = "landing folder"
    root_help = "root folder of the job's tables"
    tables_help = "output root of refresh or publish"
    models_help = "folder of the stored models"
    tolerance_help = "the share of rows that may break a rule"
    refresh_cmd = add_command("refresh", _refresh, input=csv_help, output=root_help)
    profile_cmd = add_command("profile", _profile, input=csv_help)
    publish_cmd = add_command("publish", _publish, input=csv_help, output=root_help)
    publish_cmd.add_argument(
        "--release",
        type=int,
        required=True,
        help="ascending number; repeat it to resume",
    )
    publish_cmd.add_argument(
        "--tolerance",
        type=_share,
        metavar="SHARE",
        help=f"check the quality rules; {tolerance_help}",
    )
    publish_cmd.add_argument(
        "--limits",
        metavar="PATH",
        help="check the quality rules, and this Parquet table's ranges",
    )
    land_cmd = add_command("land", _land, input=csv_help, output=data_help)
    for subparser in (refresh_cmd, profile_cmd, publish_cmd, land_cmd):
        subparser.add_argument(
            "--csv-option",
            type=_parse_option,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="for the CSV reader",
        )

    check_cmd = add_command("check", _check, data=data_help)
    check_cmd.add_argument(
        "--tolerance", type=_share, default=0, metavar="SHARE", help=tolerance_help
    )
    dashboard_cmd = add_command("dashboard", _dashboard, input=tables_help)
    dashboard_cmd.add_argument(
        "--criticality",
        action="append",
        help="limit the equipment figures to this; may be repeated",
    )
    dashboard_cmd.add_argument(
        "--output",
        metavar="PATH",
        help="Parquet folder to replace with every visual's figures",
    )
    add_command("sql", _sql, input=tables_help).add_argument(
        "statement", help=f"a query on the view {SILVER_VIEW}"
    )

    source_group = add_command(
        "quarantine", _quarantine, output=root_help
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", metavar="PATH", help=csv_help)
    source_group.add_argument("--data", metavar="PATH", help=data_help)
    add_command("load-deliveries", _load_deliveries, data=data_help, output=root_help)
    load_cmd = add_command(
        "load-readings",
        _load_readings,
        input="Parquet file or folder of new readings",
        output=root_help,
    )
    load_cmd.add_argument(
        "--load-id",
        type=int,
        required=True,
        help="ascending number; repeat it to resume",
    )
    add_command("merge", _merge, data=data_help, output=root_help)
    add_command(
        "sync",
        _sync,
        input="Parquet folder of the Gold equipment summary",
        output="folder of the copy",
    )

    stream_cmd = add_command(
        "stream",
        _stream,
        input="folder to watch: CSV for silver, else Parquet readings",
        output=root_help,
    )
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    stream_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; default: catch up and stop",
    )

    cutoff_kwargs = {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "the first day after the history, as YYYY-MM-DD",
    }
    add_command("train", _train, data=data_help, models=models_help).add_argument(
        "--cutoff", required=True, **cutoff_kwargs
    )
    score_cmd = add_command(
        "score",
        _score,
        input="Parquet readings or Silver",
        models=models_help,
        output="new Parquet folder",
    )
    score_cmd.add_argument(
        "--version", type=int, help="of the models; default: the latest"
    )

    report_cmd = add_command("report", _report, data=data_help)
    report_cmd.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see 'millwright list'"
    )
    report_cmd.add_argument(
        "--output", metavar="PATH", help="new Parquet folder for the whole result"
    )
    report_cmd.add_argument("--cutoff", **cutoff_kwargs)
    report_cmd.add_argument("--rows", type=int, default=20, help="rows to show")
    subparsers.add_parser("list", help="List the ready-made reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    log_to_stderr(args.log_format)
    try:
        args.run(create_session(f"millwright {args.command}"), args)
    except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
        log.error("%s failed: %s", args.command, error)
        return (
            EXIT_DATA_REJECTED
            if isinstance(error, quality.QualityError)
            else EXIT_FAILURE
        )
    return 0
