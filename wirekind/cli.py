"""Command line: ``python -m wirekind <command>``. Spark settings come from spark-submit or its defaults."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from wirekind.errors import InputError, ModelNotFoundError
from wirekind.jobs import (
    archive,
    classify,
    export,
    flow_labeling,
    ingest,
    inventory_updates,
    prepare,
    train,
    train_flows,
    train_from_csv,
)
from wirekind.jobs.selection import TrainingPlan
from wirekind.models.base import Trainer
from wirekind.models.forest import (
    FIXED_FOREST_TRAINER,
    QUICK_FOREST_TRAINER,
    ForestTrainer,
)
from wirekind.models.svm import QUICK_SVM_TRAINER, SvmTrainer
from wirekind.operators.flows import IDLE_TIMEOUT_SECONDS
from wirekind.operators.inventory import build_device_mapping
from wirekind.operators.labeling import FLOW_LABEL_COLUMN, IS_IPV4
from wirekind.operators.tcp_streams import summarize_streams
from wirekind.plans.catalog import discover_queries
from wirekind.sources.captures import find_captures, read_records
from wirekind.sources.csv import write_csv
from wirekind.sources.packet_csv import read_export_lines
from wirekind.sources.store import TableStore
from wirekind.sources.workbooks import read_inventory, read_workbooks
from wirekind.streaming import capture_scoring
from wirekind.tracking.registry import PRODUCTION, build_catalog
from wirekind.tracking.reports import training_summary, write_evaluation_report
from wirekind.tracking.run_log import get_run_states
from wirekind.tracking.workspace import Workspace

MAX_DISPLAY_ROWS = 50

_POSITIONAL_ARG_HELP = {
    "captures": "a .pcap or .pcapng file, or a folder tree of them",
    "exports": "a packet CSV file, or a folder tree of them",
    "packets": "a packet CSV file, a folder tree of them, or the output of prepare-table",
    "flows": "a flow CSV file, or a folder of them",
    "inventory": "the device sheet as an .xlsx or .csv file, or a Parquet table",
    "sheets": "an .xlsx file, or a folder tree of them",
    "output": "a new folder for the result",
    "store": "the folder of the stored tables, created on first use",
    "workspace": "the folder of the model registry, run log and scoring history, created on first use",
    "model": "the name of a registered model",
    "version": "a version number of the model",
    "tables": "the folder of the input tables",
}


def export_packets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export captures as a CSV table of packets."""
    export.export_packets_from_path(
        spark,
        args.captures,
        args.output,
        args.inventory,
        strict=args.strict,
        wanted=args.filter,
    )


def export_flows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export captures as a CSV table of two-way flows."""
    options = {
        "idle_seconds": args.idle_seconds,
        "full": args.full,
        "strict": args.strict,
    }
    export.export_flows_from_path(spark, args.captures, args.output, **options)


def follow_tcp(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the TCP streams of captures as a CSV table, with their repeated, late and missing data."""
    write_csv(
        summarize_streams(read_records(find_captures(spark, args.captures))),
        args.output,
    )


def load_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load plain and compressed packet exports into one Parquet table."""
    archive.load_packet_archive(spark, args.exports, args.output)


def load_captures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the captures that are new to a stored packet table."""
    ingest.load_new_captures(
        find_captures(spark, args.captures), TableStore(spark, args.store)
    )


def merge_sheets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge update sheets into a stored device mapping."""
    merged = inventory_updates.merge_sheets(
        read_workbooks(spark, args.sheets), TableStore(spark, args.store)
    )
    return merged.groupBy("action").count()


def label_flows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the device class to flow CSV files."""
    mapping = build_device_mapping(
        read_inventory(spark, args.inventory), blank_erases=True
    )
    label = (
        flow_labeling.label_flow_folder if args.tree else flow_labeling.label_flow_csv
    )
    label(spark, args.flows, mapping, args.output)


def prepare_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn packet exports into model input."""
    job = (
        prepare.prepare_training_table
        if args.training
        else prepare.prepare_scoring_table
    )
    job(read_export_lines(spark, args.exports), args.output)


def train_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, tune, test and register a classifier from captures."""
    options = {
        "plan": _build_training_plan(args),
        "gaps_as_in_scoring": args.gaps_as_in_scoring,
    }
    paths = (args.captures, args.inventory, args.workspace)
    return train.train_from_captures_at(
        spark, _build_trainer(args), *paths, **options
    ).summary(spark)


def train_from_packets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, tune, test and register a classifier from labelled packet exports."""
    options = {"plan": _build_training_plan(args), "label": args.label_column}
    result = train_from_csv.train_from_packets_at(
        spark, _build_trainer(args), args.packets, args.workspace, **options
    )
    return result.by_class(spark)


def train_from_flows(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Train, test and register a forest on labelled flow CSV files, and classify all their flows."""
    options = {
        "features": args.features,
        "trainer": ForestTrainer() if args.search else FIXED_FOREST_TRAINER,
    }
    result = train_flows.train_from_flow_files(
        spark, args.flows, args.workspace, args.label_column, **options
    )
    return result.training and result.training.summary(spark)


def resume_training(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Finish a training run that was stopped, without repeating its stored fits."""
    return train.resume_training(Workspace(spark, args.workspace), args.run_id).summary(
        spark
    )


def classify_captures(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify every packet of some captures."""
    return _get_counts(
        classify.classify_captures_at(
            spark,
            args.captures,
            args.model,
            args.workspace,
            _build_scoring_config(args),
        )
    )


def classify_packets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify every row of some packet exports."""
    return _get_counts(
        classify.classify_packets_at(
            spark, args.packets, args.model, args.workspace, _build_scoring_config(args)
        )
    )


def watch_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify captures as they arrive in a folder."""
    store = TableStore(spark, args.store)
    model = capture_scoring.get_pinned_model(
        Workspace(spark, args.workspace).registry, args.model, store
    )
    if args.interval:
        capture_scoring.watch_folder(
            args.captures, model, store, args.interval
        ).awaitTermination()
    else:
        capture_scoring.score_new_captures(args.captures, model, store)


def write_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the evaluation report of every training run."""
    workspace = Workspace(spark, args.workspace)
    write_evaluation_report(
        workspace.holdout(), workspace.run_log.events(), args.output
    )


def list_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the registered models."""
    return build_catalog(Workspace(spark, args.workspace).registry.entries()).orderBy(
        "model", "version"
    )


def set_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move a model version to a stage."""
    Workspace(spark, args.workspace).registry.set_stage(
        args.model, args.version, args.stage
    )


def list_trainings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the latest training runs."""
    workspace = Workspace(spark, args.workspace)
    return training_summary(workspace.holdout(), workspace.run_log.events()).orderBy(
        "run_id", ascending=False
    )


def list_unfinished(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the runs that are still going, were killed or have failed."""
    states = get_run_states(Workspace(spark, args.workspace).run_log.events()).fillna(
        "RUNNING", ["status"]
    )
    return (
        states.where("attempt = 0 AND status != 'FINISHED'")
        .drop("attempt")
        .orderBy("run_id", ascending=False)
    )


def list_scorings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the latest scoring runs."""
    return (
        Workspace(spark, args.workspace).history.rows().orderBy("ts", ascending=False)
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a named query on a folder of input tables."""
    result = discover_queries()[args.name](spark, args.tables)
    return result.write.parquet(args.output) if args.output else result


def _build_trainer(args: argparse.Namespace) -> Trainer:
    full, quick = {
        "forest": (ForestTrainer(), QUICK_FOREST_TRAINER),
        "svm": (SvmTrainer(), QUICK_SVM_TRAINER),
    }[args.kind]
    return quick if args.quick else full


def _build_training_plan(args: argparse.Namespace) -> TrainingPlan:
    return TrainingPlan(
        attempts=args.attempts, base_seed=args.seed, experiment=args.experiment
    )


def _build_scoring_config(args: argparse.Namespace) -> classify.Scoring:
    return classify.Scoring(
        **{field.name: getattr(args, field.name) for field in fields(classify.Scoring)}
    )


def _get_counts(result: classify.Classification) -> DataFrame:
    print(f"The results are in {result.folder}")
    return result.counts


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wirekind",
        description="Classify smart devices from their network traffic.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        for name in positionals:
            added.add_argument(name, help=_POSITIONAL_ARG_HELP[name])
        added.set_defaults(action=action)
        return added

    packets = command(export_packets, "captures", "output")
    flows = command(export_flows, "captures", "output")
    packets.add_argument(
        "--inventory", help="export only listed senders, labelled and without addresses"
    )
    packets.add_argument(
        "--filter",
        default=IS_IPV4,
        help="SQL condition on the packet fields (default: %(default)s)",
    )
    flows.add_argument(
        "--idle-seconds",
        type=int,
        default=IDLE_TIMEOUT_SECONDS,
        help="the pause that ends a flow",
    )
    flows.add_argument(
        "--full", action="store_true", help="add all flow meter features"
    )
    for exporter in (packets, flows):
        exporter.add_argument(
            "--strict", action="store_true", help="fail on a damaged capture"
        )
    command(follow_tcp, "captures", "output")
    command(load_exports, "exports", "output")
    command(load_captures, "captures", "store")
    command(merge_sheets, "sheets", "store")

    labelling = command(label_flows, "flows", "inventory", "output")
    labelling.add_argument(
        "--tree",
        action="store_true",
        help="keep the folder layout, and flows without a class",
    )
    preparing = command(prepare_table, "exports", "output")
    preparing.add_argument(
        "--training",
        action="store_true",
        help="take the labelled exports and balance them",
    )

    from_captures = command(train_model, "captures", "inventory", "workspace")
    from_captures.add_argument(
        "--gaps-as-in-scoring",
        action="store_true",
        help="let gaps count unlisted senders too",
    )
    from_packets = command(train_from_packets, "packets", "workspace")
    from_packets.add_argument("--label-column", default="label")
    for training in (from_captures, from_packets):
        training.add_argument("--kind", choices=("forest", "svm"), default="forest")
        training.add_argument(
            "--attempts",
            type=int,
            default=train.SINGLE_ATTEMPT.attempts,
            help="searches to run",
        )
        training.add_argument(
            "--seed", type=int, default=train.SINGLE_ATTEMPT.base_seed
        )
        training.add_argument(
            "--quick",
            action="store_true",
            help="try a few small settings, not the full search",
        )
        training.add_argument(
            "--experiment",
            help="where the run is logged; by default the type of the model",
        )
    from_flows = command(train_from_flows, "flows", "workspace")
    from_flows.add_argument("--label-column", default=FLOW_LABEL_COLUMN)
    from_flows.add_argument(
        "--features",
        nargs="+",
        default=train_flows.FLOW_FEATURES,
        help="the model's columns",
    )
    from_flows.add_argument(
        "--search", action="store_true", help="search for the forest's setting"
    )
    command(resume_training, "workspace").add_argument(
        "run_id", type=int, help="as list-unfinished shows it"
    )

    for action, source in (
        (classify_captures, "captures"),
        (classify_packets, "packets"),
    ):
        scoring = command(action, source, "model", "workspace")
        scoring.add_argument("--stage", help="use the highest version in this stage")
        scoring.add_argument("--version", help="use this version")
        scoring.add_argument(
            "--threshold", type=float, help="below this confidence the class is unknown"
        )
        scoring.add_argument(
            "--top-k", type=int, default=1, help="also list this many likeliest classes"
        )
        scoring.add_argument(
            "--unknown",
            default=classify.Scoring.unknown,
            help="the class of unsure packets",
        )
        scoring.add_argument(
            "--experiment",
            default=classify.Scoring.experiment,
            help="where the run is logged",
        )
    watching = command(watch_folder, "captures", "model", "workspace", "store")
    watching.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop once the backlog is done",
    )

    command(set_stage, "workspace", "model", "version").add_argument(
        "--stage", default=PRODUCTION
    )
    for listing in (list_models, list_trainings, list_unfinished, list_scorings):
        command(listing, "workspace")
    command(write_reports, "workspace", "output")

    querying = command(query, "tables")
    querying.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    querying.add_argument(
        "--output", help="write the result as Parquet instead of showing its first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wirekind").setLevel(logging.INFO)
    try:
        result = args.action(
            SparkSession.builder.appName("wirekind").getOrCreate(), args
        )
    except (InputError, ModelNotFoundError) as error:
        parser.exit(2, f"wirekind: {error}\n")
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
