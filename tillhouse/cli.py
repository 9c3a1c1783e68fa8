"""Run the jobs of a retail lakehouse, and query its tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.jobs.backfill import backfill
from tillhouse.jobs.bronze import import_history
from tillhouse.jobs.exports import export_sales_detail
from tillhouse.jobs.priming import prime
from tillhouse.jobs.recovery import recover_lines
from tillhouse.jobs.rollback import roll_back
from tillhouse.jobs.silver import compact_latest
from tillhouse.jobs.summaries import control_totals, rebuild_summaries
from tillhouse.lakehouse import Lakehouse
from tillhouse.plans.facts import FACTS
from tillhouse.plans.recovery import build_recovery_report
from tillhouse.quality.landing import audit_files
from tillhouse.queries import learning, quality, reports
from tillhouse.session import build_session, run_concurrently
from tillhouse.settings import Settings
from tillhouse.sources.history import History
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming import layers
from tillhouse.streaming.feeds import EVERY_MINUTE, await_all
from tillhouse.streaming.results import LIVE_RESULTS
from tillhouse.streaming.service import Service

MAX_PRINTED_ROWS = 50

REPORTS = {
    name: query
    for module in (reports, quality, learning)
    for name, query in vars(module).items()
    if inspect.getmodule(query) is module and not name.startswith("_")
}


@dataclass(frozen=True)
class Commands:
    """One method per command. Its docstring is the command's help, and its result is shown."""

    lake: Lakehouse
    zone: LandingZone

    def run(self) -> DataFrame:
        """Take all new files through bronze, silver and gold to the summaries."""
        layers.refresh_all_layers(self.lake, self.zone)
        return control_totals(self.lake)

    def serve(self, every: str) -> None:
        """Keep the loaders, the cleaning jobs and the merges running side by side."""
        with Service(self.lake, self.zone, every) as service:
            service.run_until_stopped()

    def load(self, every: str | None) -> None:
        """Load newly landed files into bronze."""
        layers.refresh_bronze(self.lake, self.zone, every=every)

    def clean(self, every: str | None) -> None:
        """Clean new bronze rows into silver."""
        layers.refresh_silver(self.lake, every=every)

    def merge(self, every: str | None) -> None:
        """Merge new silver rows into the dimensions, and then into the facts."""
        layers.refresh_gold(self.lake, every=every)

    def summarize(self, latest_only: bool) -> None:
        """Rebuild the six summary tables from silver."""
        rebuild_summaries(self.lake, latest_only=latest_only)

    def dedupe(self) -> None:
        """Rebuild the tables that hold only the last delivery of each header and line."""
        run_concurrently(
            self.lake.spark, lambda fact: compact_latest(self.lake, fact.entity), FACTS
        )

    def follow(self, name: str, every: str | None) -> DataFrame:
        """Bring a live result up to date from the new rows alone."""
        result = LIVE_RESULTS[name](self.lake)
        await_all([result.start(every)])
        return result.read()

    def adopt(self, history: str) -> None:
        """Start bronze from the tables that another system has exported."""
        import_history(self.lake, History(self.lake.spark, history))

    def prime(self) -> None:
        """Take all bronze promotions and loyalty rules, unfiltered, to silver and gold, once."""
        prime(self.lake)

    def recover(self) -> DataFrame:
        """Load the refused lines whose only faults are day-first dates or currency signs."""
        recover_lines(self.lake, self.zone)
        recovered = self.lake.recovered_lines()
        refused = self.lake.rejected_lines()
        return build_recovery_report(recovered.read(), refused.read(), self.zone.csv)

    def export(self) -> DataFrame:
        """Replace the flat table of sales lines, which is stored by month for reporting tools."""
        return export_sales_detail(self.lake)

    def backfill(self) -> DataFrame:
        """Replace silver, gold and the summaries from all of bronze, as one batch."""
        backfill(self.lake)
        return control_totals(self.lake)

    def rollback(self, files: Sequence[str], restate: bool) -> DataFrame:
        """Take the rows of faulty files out of bronze, silver and the facts."""
        requests = self.lake.spark.createDataFrame(
            list(zip(files)), "source_file string"
        )
        if restate:
            layers.refresh_silver(self.lake)
            layers.refresh_gold(self.lake)
        return roll_back(self.lake, requests, restating=restate)

    def audit(self) -> DataFrame:
        """Check the landed files for wrong folders, endings, headers and widths."""
        return audit_files(self.zone.read(self.lake.spark), self.zone.csv)

    def compact(self) -> None:
        """Fold small files, and list the folders that no table consists of any more."""
        self.lake.compact()
        for folder in self.lake.obsolete_folders():
            print(folder)

    def report(self, name: str) -> DataFrame:
        """Compute a report, a quality check or a model from the stored tables."""
        if not self.lake.exists():
            raise SystemExit(f"There is no lakehouse in {self.lake.root} yet.")
        return REPORTS[name](self.lake.spark, self.lake.root)

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL over the tables, which are named like silver_customers."""
        self.lake.register_views()
        return self.lake.spark.sql(statement)


def build_parser() -> argparse.ArgumentParser:
    """The arguments of all commands, named as the parameters of their methods."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--settings", default="tillhouse.toml", help="default: %(default)s"
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the load date of new rows; default: today, UTC",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(method: Callable[..., DataFrame | None]) -> argparse.ArgumentParser:
        text = method.__doc__
        command = commands.add_parser(method.__name__, help=text, description=text)
        command.set_defaults(method=method)
        return command

    interval = "keep running at an interval such as '1 minute'"
    add(Commands.run)
    add(Commands.serve).add_argument(
        "--every", default=EVERY_MINUTE, help="default: %(default)s"
    )
    for layer in (Commands.load, Commands.clean, Commands.merge):
        add(layer).add_argument("--every", help=interval)
    summarize = add(Commands.summarize)
    summarize.add_argument(
        "--latest-only", action="store_true", help="count re-sent records once"
    )
    add(Commands.dedupe)
    follow = add(Commands.follow)
    follow.add_argument("name", choices=LIVE_RESULTS)
    follow.add_argument("--every", help=interval)
    add(Commands.adopt).add_argument(
        "history", help="a folder of bronze_<entity>.parquet tables"
    )
    add(Commands.prime)
    add(Commands.recover)
    add(Commands.export)
    add(Commands.backfill)
    rollback = add(Commands.rollback)
    rollback.add_argument("files", nargs="+", help="paths below the landing folder")
    rollback.add_argument(
        "--restate", action="store_true", help="also undo what they overwrote"
    )
    add(Commands.audit)
    add(Commands.compact)
    add(Commands.report).add_argument(
        "name", choices=REPORTS, metavar="name", help="%(choices)s"
    )
    add(Commands.sql).add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, or on the command line."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    method = arguments.pop("method")
    output = arguments.pop("output")
    try:
        settings = Settings.read(arguments.pop("settings"))
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    zone = replace(settings.zone(), run_date=arguments.pop("run_date"))
    result = method(Commands(settings.lakehouse(build_session()), zone), **arguments)
    if result is None:
        return
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_PRINTED_ROWS, truncate=False)
