"""Run the coverage jobs from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cellreach import config
from cellreach.jobs import (
    assembly,
    cycles,
    downloads,
    gap_tracking,
    ingest,
    population,
    refresh,
    snapshots,
    survey,
    validation,
    views,
)
from cellreach.operators import worklist
from cellreach.plans.catalogue import all_queries
from cellreach.plans.inputs import Workspace
from cellreach.session import build_session
from cellreach.sources import feature_files
from cellreach.sources.layers import feature_range
from cellreach.sources.logs import EXPLORER, MAPPERS, Log
from cellreach.sources.warehouse import Warehouse
from cellreach.streaming.probe_log import append_to_log
from cellreach.streaming.responses import start_mappers_log_stream

_MAX_DISPLAY_ROWS = 100


def _show(frame: DataFrame) -> None:
    frame.show(_MAX_DISPLAY_ROWS, truncate=60)


def _load_probe_status(work: Workspace, regions: Sequence[str]) -> DataFrame:
    cells = survey.select_regions(work.warehouse.read(population.GEOPOP), regions)
    return worklist.probe_status(cells, Log(work.warehouse, MAPPERS).read())


def _setup(work: Workspace, args: argparse.Namespace) -> None:
    """Load the public sources into their tables."""
    _show(ingest.load_public_sources(work.warehouse, work.delivered(), args.sources))


def _load(work: Workspace, args: argparse.Namespace) -> None:
    """Load one source, or a trial range of its features."""
    source = config.SOURCES[args.source]
    wanted = feature_range(args.start, args.rows)
    target = work.warehouse.for_trials() if args.test else work.warehouse
    if args.large_geopackage:
        features = feature_files.scan_large_geopackage(
            work.spark, args.large_geopackage, source.name, wanted
        )
        load = ingest.load_features(target, features, [source])
    else:
        landed = args.files and feature_files.read_landed_files(
            work.spark, args.files, source.name
        )
        load = ingest.load_sources(
            target, landed or work.read("source_files"), [source], wanted
        )
    _show(load.tally)


def _assemble(work: Workspace, args: argparse.Namespace) -> None:
    """Make the loaded sources the grid and the boundaries that later commands use."""
    if any(map(work.warehouse.exists, assembly.POPULATION_TABLES)):
        assembly.assemble_grid(work.warehouse)
    if work.warehouse.exists("world"):
        assembly.assemble_world_areas(work.warehouse)
    assembly.assemble_admin_areas(work.warehouse, work.delivered().read("admin_areas"))


def _build(work: Workspace, args: argparse.Namespace) -> None:
    """Go from the downloaded files and population releases to the published views."""
    print(*downloads.build_all(work.warehouse, work.delivered()), sep="\n")


def _deliver(work: Workspace, args: argparse.Namespace) -> None:
    """Merge the staged population deliveries into the stored grid."""
    if not work.warehouse.exists(population.GRID):
        population.store_grid(work.warehouse, work.read(population.GRID))
    _show(
        population.merge_delivery(work.warehouse, work.read("population_features"))
        .groupBy("outcome")
        .count()
    )


def _geopop(work: Workspace, args: argparse.Namespace) -> None:
    """Assign the populated cells to administrative areas."""
    if args.world:
        population.build_world_geopop(
            work.warehouse, work.read(population.GRID), work.read("world_areas")
        )
    else:
        population.build_geopop(
            work.warehouse,
            work.read(population.GRID),
            work.read("admin_areas"),
            args.regions,
        )


def _snapshots(work: Workspace, args: argparse.Namespace) -> None:
    """Append the complete crawls of the hotspot list to the explorer log."""
    snapshots.load_snapshots(work.warehouse, work.read("hotspot_pages"))


def _worklist(work: Workspace, args: argparse.Namespace) -> None:
    """Store the due cells in batches, and their children, for the fetcher."""
    due = worklist.due_cells(
        _load_probe_status(work, args.regions), args.now, args.expire
    )
    survey.write_probe_targets(
        work.warehouse, survey.write_worklist(work.warehouse, due, args.batch_size)
    )


def _survey(work: Workspace, args: argparse.Namespace) -> None:
    """Append the verdicts that the landed responses give on due cells."""
    if args.dry_run:
        _show(
            worklist.dry_run(
                _load_probe_status(work, args.regions), args.now, [args.expire]
            )
        )
        return
    cells = work.warehouse.read(population.GEOPOP)
    responses = work.read("probe_responses")
    survey.run_survey(
        work.warehouse,
        cells,
        responses,
        args.now,
        args.regions,
        args.expire,
        args.batch_size,
    )


def _serve(work: Workspace, args: argparse.Namespace) -> None:
    """Settle due cells as their responses land."""
    due = worklist.due_cells(
        _load_probe_status(work, args.regions), args.now, args.expire
    )
    start_mappers_log_stream(
        work.stream("probe_responses"), work.warehouse, due, args.every, args.name
    ).awaitTermination()


def _cycles(work: Workspace, args: argparse.Namespace) -> None:
    """Survey anew for each day of responses that has ended and has had no cycle yet."""
    cells = work.warehouse.read(population.GEOPOP)
    responses = work.read("probe_responses")
    today = args.now.astimezone(UTC).date()
    verdicts = cycles.run_cycles(
        work.warehouse, cells, responses, args.regions, args.expire, before=today
    )
    _show(
        verdicts.groupBy("cycle_start", "reason", "mappers_coverage")
        .count()
        .orderBy(desc("cycle_start"))
    )


def _stream(work: Workspace, args: argparse.Namespace) -> None:
    """Append the probe results that land in a folder to the mappers log."""
    results = work.spark.readStream.schema(MAPPERS.schema).parquet(args.folder)
    append_to_log(results, work.warehouse, args.every).awaitTermination()


def _gaps(work: Workspace, args: argparse.Namespace) -> None:
    """Show how the gaps in coverage have changed since the baseline, or record a new baseline."""
    if args.baseline:
        gap_tracking.record_baseline(work.warehouse)
    else:
        _show(
            gap_tracking.changes_since_baseline(work.warehouse).orderBy(desc("cells"))
        )


def _validate(work: Workspace, args: argparse.Namespace) -> None:
    """Quarantine the faulty entries of the stored logs."""
    logs = (Log(work.warehouse, layout).read() for layout in (EXPLORER, MAPPERS))
    validation.quarantine_log_faults(work.warehouse, *logs, work.read(population.GRID))


def _views(work: Workspace, args: argparse.Namespace) -> None:
    """Publish all coverage views, and show those that are named."""
    published = views.publish_views(
        work.warehouse, work.read("admin_areas"), work.read("countries")
    )
    print(*published, sep="\n")
    for name in config.resolve_names("view", args.show, published) if args.show else ():
        _show(work.spark.table(work.warehouse.qualified(name)))


def _regions(work: Workspace, args: argparse.Namespace) -> None:
    """Show the coverage of each region."""
    views.publish_state_views(work.warehouse)
    _show(work.spark.table(work.warehouse.qualified("region_stats")))


def _refresh(work: Workspace, args: argparse.Namespace) -> None:
    """Run the whole update, or the named stages of it."""
    refresh.refresh(
        work.warehouse,
        work,
        args.now,
        args.stages,
        args.expire,
        logs_from=work.delivered(),
    )


def _query(work: Workspace, args: argparse.Namespace) -> None:
    """Run a ready-made query on the stored tables, and on the inputs where nothing is stored."""
    queries = all_queries()
    (name,) = config.resolve_names("query", [args.name], queries)
    result = queries[name](work.spark, work)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cellreach", description=__doc__)
    parser.add_argument("--inputs", required=True, help="folder of the input tables")
    parser.add_argument(
        "--warehouse", help="folder for stored tables; a scratch folder if not given"
    )
    parser.add_argument(
        "--database",
        default="coverage",
        help="name of the warehouse's folder and catalog database",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Workspace, argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    def timed(
        added: argparse.ArgumentParser, expiry_days: int = config.EXPIRY_DAYS
    ) -> argparse.ArgumentParser:
        added.add_argument(
            "--now",
            type=_instant,
            default=datetime.now(UTC),
            help="ISO 8601, UTC unless stated",
        )
        added.add_argument(
            "--expire",
            type=int,
            default=expiry_days,
            help="days until a probe expires; 0: at once",
        )
        return added

    command(_setup).add_argument("sources", nargs="*", help="all by default")
    load = command(_load)
    load.add_argument("source", choices=config.SOURCES)
    origin = load.add_mutually_exclusive_group()
    origin.add_argument(
        "--files", help="read these files instead of the table source_files"
    )
    origin.add_argument(
        "--large-geopackage", help="read this one file in ranges, from a shared mount"
    )
    load.add_argument("--start", type=int, default=0, help="first feature of each file")
    load.add_argument("--rows", type=int, default=0, help="features per file; 0: all")
    load.add_argument(
        "--test",
        action="store_true",
        help="write to the namespace with the suffix _test",
    )
    command(_assemble)
    command(_build)
    command(_deliver)
    assign = command(_geopop)
    assign.add_argument(
        "--world", action="store_true", help="use the worldwide boundaries instead"
    )
    command(_snapshots)
    queue = timed(command(_worklist))
    settle = timed(command(_survey))
    settle.add_argument(
        "--dry-run",
        action="store_true",
        help="only count the cells to keep, add and refresh",
    )
    serve = timed(command(_serve), config.SERVICE_EXPIRY_DAYS)
    serve.add_argument(
        "--name",
        default="survey",
        help="the survey to resume; a new name starts a new one",
    )
    repeat = timed(command(_cycles), config.SERVICE_EXPIRY_DAYS)
    stream = command(_stream)
    stream.add_argument("folder", help="where Parquet files of probe results land")
    for added in (serve, stream):
        added.add_argument(
            "--every",
            type=int,
            default=config.SERVICE_PAUSE_SECONDS,
            help="seconds; 0: catch up once",
        )
    for added in (queue, settle):
        added.add_argument(
            "--batch-size",
            type=int,
            default=config.BATCH_SIZE,
            help="cells per batch at most",
        )
    for added in (assign, queue, settle, serve, repeat):
        added.add_argument("regions", nargs="*", help="all by default")
    command(_gaps).add_argument(
        "--baseline", action="store_true", help="record the present gaps instead"
    )
    command(_validate)
    command(_views).add_argument("show", nargs="*", help="views to print")
    command(_regions)
    timed(command(_refresh)).add_argument(
        "stages", nargs="*", help=f"of {', '.join(refresh.STAGES)}; all by default"
    )
    query = command(_query)
    query.add_argument("name")
    query.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cellreach").setLevel(logging.INFO)
    spark = build_session()
    warehouse = (
        Warehouse(spark, args.warehouse, args.database)
        if args.warehouse
        else Warehouse.fresh(spark)
    )
    args.run(Workspace(spark, args.inputs, warehouse), args)
