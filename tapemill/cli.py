"""Order-flow jobs for exchange trade tapes. Paths may be on any file system that Spark can reach."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from tapemill.catalog import all_queries
from tapemill.functions.sides import SideRule
from tapemill.functions.tiers import SIZE_TIERS, Tiers
from tapemill.plans import (
    backfill,
    daily_series,
    ingest,
    late_bars,
    publishing,
    tier_cvd,
)
from tapemill.session import build_session
from tapemill.sources.releases import get_current_release
from tapemill.sources.store import TableStore
from tapemill.sources.tables import write_table
from tapemill.streaming.jobs import LIVE_JOBS

# How the main job reads its source: recorded trades, the older layout, or what another command wrote.
_READERS = {
    "trades": lambda spark, source: spark.read.parquet(source),
    "history": ingest.read_history,
    "archive": ingest.read_archive,
    "loaded": ingest.read_loaded_trades,
    "stored-tape": backfill.read_tape,
}


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _cvd_settings(options: Namespace) -> tier_cvd.CvdSettings:
    tiers = Tiers(tuple(options.bounds)) if options.bounds else SIZE_TIERS
    return tier_cvd.CvdSettings(
        tuple(options.keys), options.side_rule, tiers, ordered=options.ordered
    )


def analyse_table(options: Namespace) -> None:
    """Write the tier series of a table of trades."""
    trades = _READERS[options.kind](build_session(), options.source)
    tier_cvd.write_series(trades, options.output, _cvd_settings(options))


def analyse_staged(options: Namespace) -> None:
    """Write the tier series of a staged CSV tape, as vol_tier_1 to vol_tier_4."""
    settings = _cvd_settings(options)
    tier_cvd.run_on_staged_csv(
        build_session(), options.source, options.output, settings, options.multiline
    )


def analyse_files(options: Namespace) -> None:
    """Stage daily gzip files and write the tier series of each."""
    tier_cvd.run_per_file(
        build_session(), options.files, options.output, _cvd_settings(options)
    )


def publish(options: Namespace) -> None:
    """Write the tier files of Parquet trades as a release that readers see all at once."""
    print(
        publishing.publish_release(
            build_session(), options.source, options.output, _cvd_settings(options)
        )
    )


def show_release(options: Namespace) -> None:
    """Show the folder of the latest published release."""
    print(get_current_release(build_session(), options.output))


def stage(options: Namespace) -> None:
    """Write the daily gzip files of a folder as one staged CSV tape."""
    ingest.stage_tape_folder(build_session(), options.folder, options.output)


def check(options: Namespace) -> None:
    """Sort the lines of the daily files of a folder into typed trades and a quarantine."""
    checked = ingest.validate_lines(
        ingest.read_numbered_lines(build_session(), options.folder), options.output
    )
    print(
        f"{checked.accepted.count()} lines accepted, {checked.quarantined.count()} quarantined"
    )


def load(options: Namespace) -> None:
    """Add the daily gzip files not yet loaded to a trade table; safe to restart."""
    print(
        f"{ingest.load_tape_folder(build_session(), options.folder, options.location)} files loaded"
    )


def archive(options: Namespace) -> None:
    """Write Parquet trades to the typed archive, or replace some of its days."""
    ingest.archive_trades(
        build_session().read.parquet(options.source), options.output, options.days
    )


def append_days(options: Namespace) -> None:
    """Extend the stored tier series by the whole days in a Parquet table of trades."""
    trades = build_session().read.parquet(options.source)
    print(
        f"{daily_series.append_days(trades, options.location, options.through)} days added"
    )


def store_tape(options: Namespace) -> None:
    """Store Parquet trades as a tape that backfills can be merged into."""
    backfill.store_tape(build_session().read.parquet(options.source), options.location)


def merge_backfill(options: Namespace) -> None:
    """Merge a Parquet table of trades downloaded again into the stored tape."""
    backfill.upsert_deliveries(
        build_session().read.parquet(options.source), options.location
    )


def store_bars(options: Namespace) -> None:
    """Store the millisecond bars of Parquet trades as a table that late trades can be merged into."""
    late_bars.store_bars(build_session().read.parquet(options.source), options.location)


def merge_late(options: Namespace) -> None:
    """Merge a named delivery of late Parquet trades into the stored bars, unless it is already in."""
    trades = build_session().read.parquet(options.source)
    print(
        "merged"
        if late_bars.merge_late_trades(trades, options.location, options.delivery)
        else "already in"
    )


def watch(options: Namespace) -> None:
    """Run a live job on the files that arrive in an inbox, resuming where it stopped."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    LIVE_JOBS[options.job].start(
        build_session(), options.inbox, options.location, **trigger
    ).awaitTermination()


def export(options: Namespace) -> None:
    """Write the current result of a live job as <output>/<job>.parquet."""
    write_table(
        LIVE_JOBS[options.job].result(build_session(), options.location),
        options.output,
        options.job,
    )


def list_unused(options: Namespace) -> None:
    """Show the folders of a job's tables that are no longer in use, for the storage's clean-up."""
    for folder in TableStore(build_session(), options.location).unused_folders():
        print(folder)


def query(options: Namespace) -> None:
    """Run a query over a data folder and write its result as <output>/<name>.parquet."""
    write_table(
        all_queries()[options.name](build_session(), options.data_dir),
        options.output,
        options.name,
    )


def list_queries(_: Namespace) -> None:
    """Show the queries and what each returns."""
    for name, function in all_queries().items():
        print(f"{name:29} {_summary(function)}")


def build_parser() -> ArgumentParser:
    """One subcommand per function above, under its name."""
    parser = ArgumentParser(prog="tapemill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], *paths: str, **choice: Sequence[str]
    ) -> ArgumentParser:
        own = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=_summary(run),
            description=_summary(run),
        )
        own.set_defaults(run=run)
        for name, choices in choice.items():
            own.add_argument(
                name, choices=choices, metavar=name, help=", ".join(choices)
            )
        for path in paths:
            own.add_argument(path, nargs="+" if path == "files" else None)
        return own

    def analysis(run: Callable[[Namespace], None], source: str) -> ArgumentParser:
        own = command(run, source, "output")
        own.add_argument(
            "--keys", nargs="+", default=(), help="columns that get separate series"
        )
        own.add_argument(
            "--side-rule",
            type=SideRule,
            choices=list(SideRule),
            default=SideRule.BUY_COUNT,
        )
        own.add_argument(
            "--bounds",
            nargs="+",
            type=float,
            help="own tier bounds, which leave no gap",
        )
        own.add_argument(
            "--ordered",
            action="store_true",
            help="let each folder's files follow each other in time",
        )
        return own

    on_table = analysis(analyse_table, "source")
    on_table.add_argument(
        "--kind", choices=list(_READERS), default="trades", help="what the source holds"
    )
    staged = analysis(analyse_staged, "source")
    staged.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    analysis(analyse_files, "files")
    analysis(publish, "source")
    command(show_release, "output")
    command(stage, "folder", "output")
    command(check, "folder", "output")
    command(load, "folder", "location")
    archiving = command(archive, "source", "output")
    archiving.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="the UTC days to replace in an archive",
    )
    appending = command(append_days, "source", "location")
    appending.add_argument(
        "--through",
        type=date.fromisoformat,
        required=True,
        help="the last finished UTC day",
    )
    command(store_tape, "source", "location")
    command(merge_backfill, "source", "location")
    command(store_bars, "source", "location")
    command(merge_late, "source", "location", "delivery")
    watching = command(watch, "inbox", "location", job=list(LIVE_JOBS))
    watching.add_argument(
        "--every",
        help="keep running, with a batch every so often, such as '30 seconds'",
    )
    command(export, "location", "output", job=list(LIVE_JOBS))
    command(list_unused, "location")
    command(query, "data_dir", "output", name=list(all_queries()))
    command(list_queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failed job ends with its error and a non-zero exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = build_parser().parse_args(arguments)
    options.run(options)
