"""Run the jobs, feeds and named queries from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from brokerpulse.catalog import named_queries
from brokerpulse.jobs.alerts import AlertPublisher
from brokerpulse.jobs.attainment import backfill_attainment, load_attainment
from brokerpulse.jobs.attainment_feed import update_attainment
from brokerpulse.jobs.attainment_release import release_attainment
from brokerpulse.jobs.nightly import ATTAINMENT_LOADERS, JOB_NAMES, run_nightly_jobs
from brokerpulse.jobs.portfolio import load_scorecard
from brokerpulse.jobs.proposals import load_status, upsert_snapshots
from brokerpulse.jobs.quote_files import load_quote_files
from brokerpulse.jobs.restatements import restate_quote_totals
from brokerpulse.jobs.send_queue import queue_messages
from brokerpulse.plans.alerts.messages import INACTIVITY_ALERT
from brokerpulse.session import build_session
from brokerpulse.sources.delimited import write_delimited
from brokerpulse.sources.inputs import DATABASE_PREFIX, InputFolder, Tables, open_inputs
from brokerpulse.sources.tables import StoredTable
from brokerpulse.sources.views import DATABASE_SETTING
from brokerpulse.streaming import premium, proposals, quotes

FEEDS = {
    feed.__name__: feed
    for feed in (
        quotes.monthly_totals,
        quotes.watch_list,
        quotes.distinct_quotes,
        quotes.weekly_totals,
        quotes.quoting_spells,
        premium.budget_attainment,
        proposals.live_status,
        proposals.quote_conversions,
    )
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("brokerpulse").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name:33}{query.__doc__.splitlines()[0]}")
    else:
        view_config = {DATABASE_SETTING: args.views_in} if args.views_in else {}
        args.run(build_session(view_config), args)


def _nightly(spark: SparkSession, args: Arguments) -> None:
    """run the night's jobs that have not finished yet"""
    locations = (args.input, args.output)
    run_nightly_jobs(spark, *locations, args.run_time, args.jobs, args.attainment)


def _attainment(spark: SparkSession, args: Arguments) -> None:
    """replace one month of the attainment mart"""
    load_attainment(
        spark,
        *_resolve_source_and_output(spark, args),
        args.as_of,
        args.aligned_january,
    )


def _update_attainment(spark: SparkSession, args: Arguments) -> None:
    """replace one month of the mart from stored monthly sums, and publish what has changed"""
    update_attainment(
        spark,
        *_resolve_source_and_output(spark, args),
        args.as_of,
        args.loaded_before,
        args.restated,
        args.aligned_january,
        args.compare_contents,
    )


def _release_attainment(spark: SparkSession, args: Arguments) -> None:
    """replace one month of the mart, but only if it reconciles with its sources"""
    release_attainment(
        spark,
        *_resolve_source_and_output(spark, args),
        args.as_of,
        args.aligned_january,
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """rebuild a range of months of the attainment mart, resuming a stopped run"""
    backfill_attainment(
        spark,
        *_resolve_source_and_output(spark, args),
        args.first,
        args.last,
        args.months_per_pass,
        args.aligned_january,
    )


def _portfolio(spark: SparkSession, args: Arguments) -> None:
    """replace one month of the portfolio scorecard"""
    load_scorecard(spark, *_resolve_source_and_output(spark, args), args.as_of)


def _proposal_status(spark: SparkSession, args: Arguments) -> None:
    """replace the proposal statuses of one month-end snapshot"""
    load_status(spark, *_resolve_source_and_output(spark, args), args.as_of)


def _proposal_state(spark: SparkSession, args: Arguments) -> None:
    """upsert new snapshots into the proposals' current state"""
    upsert_snapshots(spark, *_resolve_source_and_output(spark, args))


def _alerts(spark: SparkSession, args: Arguments) -> None:
    """publish the alerts that are due"""
    publisher = AlertPublisher(
        spark, *_resolve_source_and_output(spark, args), args.alert_ids
    )
    publisher.publish(args.run_time, args.include_absent)


def _queue_messages(spark: SparkSession, args: Arguments) -> None:
    """publish all alerts that are due, fill in their messages and queue them for the sender"""
    messages = queue_messages(
        spark, *_resolve_source_and_output(spark, args), args.run_time
    )
    messages.groupBy("outcome").count().show()


def _load_quotes(spark: SparkSession, args: Arguments) -> None:
    """load the new delimited quote extracts in the input folder"""
    line_separator = "\r\n" if args.crlf else "\n"
    summary = load_quote_files(spark, args.input, args.output, line_separator)
    summary.groupBy("outcome").sum("row_count").show()


def _restate_quotes(spark: SparkSession, args: Arguments) -> None:
    """recompute the monthly quote totals that late rows touch"""
    restate_quote_totals(
        spark, *_resolve_source_and_output(spark, args), args.loaded_since
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """keep a table current from the files that arrive in an input table"""
    feed = FEEDS[args.feed](InputFolder(spark, args.input, args.files_per_batch))
    feed.start(args.output, args.interval).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """write a named query's result as Parquet to a new output folder"""
    named_queries()[args.name](spark, args.input).write.parquet(args.output)


def _export(spark: SparkSession, args: Arguments) -> None:
    """write the current rows of a stored table as plain Parquet or CSV to a new folder"""
    df = StoredTable.existing(spark, args.output, args.table).read()
    if args.csv:
        write_delimited(df, args.to)
    else:
        df.write.parquet(args.to)


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """list the data folders that a stored table no longer uses"""
    table = StoredTable.existing(spark, args.output, args.table)
    for folder in table.superseded_folders():
        print(folder)


def _resolve_source_and_output(
    spark: SparkSession, args: Arguments
) -> tuple[Tables, str]:
    """Return a job's input tables and output path."""
    return open_inputs(spark, args.input), args.output


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brokerpulse", description=__doc__)
    parser.add_argument(
        "--views-in",
        metavar="DATABASE",
        help="after each load, point a view in this catalog database at the table's current rows",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="list the named queries")

    def add_command(
        name: str, handler: Callable, input_help: str | None, /, **options: dict
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if input_help:
            subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument("--output", required=True, help="the output folder")
        for option, definition in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **definition)
        subparser.set_defaults(run=handler)

    folder_help = "the input folder"
    tables_help = (
        f"the input folder, or {DATABASE_PREFIX}NAME for a database in a Spark catalog"
    )
    date_option = {"type": date.fromisoformat}
    as_of = {**date_option, "help": "YYYY-MM-DD; by default yesterday"}
    run_time = {
        "type": datetime.fromisoformat,
        "help": "YYYY-MM-DDTHH:MM; by default now",
    }
    aligned = {
        "action": "store_true",
        "help": "compare January with exactly a year before",
    }

    add_command(
        "nightly",
        _nightly,
        tables_help,
        run_time=run_time,
        jobs={"nargs": "+", "choices": JOB_NAMES, "default": JOB_NAMES},
        attainment={
            "choices": ATTAINMENT_LOADERS,
            "default": "full",
            "help": "how to load the mart",
        },
    )
    add_command(
        "attainment", _attainment, tables_help, as_of=as_of, aligned_january=aligned
    )
    add_command(
        "update-attainment",
        _update_attainment,
        tables_help,
        as_of=as_of,
        loaded_before={
            "type": datetime.fromisoformat,
            "help": "leave out quotes that came later",
        },
        restated={
            **date_option,
            "nargs": "+",
            "default": [],
            "help": "a day in each corrected month",
        },
        compare_contents={
            "action": "store_true",
            "help": "find corrected months by checksums",
        },
        aligned_january=aligned,
    )
    add_command(
        "release-attainment",
        _release_attainment,
        tables_help,
        as_of=as_of,
        aligned_january=aligned,
    )
    add_command(
        "backfill",
        _backfill,
        tables_help,
        first={**date_option, "required": True, "help": "a day in the first month"},
        last={
            **date_option,
            "required": True,
            "help": "the as-of date of the last month",
        },
        months_per_pass={"type": int, "default": 6},
        aligned_january=aligned,
    )
    add_command("portfolio", _portfolio, tables_help, as_of=as_of)
    add_command("proposal-status", _proposal_status, tables_help, as_of=as_of)
    add_command("proposal-state", _proposal_state, tables_help)
    add_command(
        "alerts",
        _alerts,
        tables_help,
        run_time=run_time,
        alert_ids={"nargs": "+", "type": int, "default": [INACTIVITY_ALERT]},
        include_absent={
            "action": "store_true",
            "help": "also name groups without any counts",
        },
    )
    add_command("queue-messages", _queue_messages, tables_help, run_time=run_time)
    add_command(
        "restate-quotes",
        _restate_quotes,
        tables_help,
        loaded_since={
            "type": datetime.fromisoformat,
            "help": "by default, restate all months",
        },
    )
    add_command(
        "load-quotes",
        _load_quotes,
        "the folder of extract files",
        crlf={"action": "store_true", "help": "lines end in CRLF"},
    )
    add_command(
        "stream",
        _stream,
        folder_help,
        feed={"required": True, "choices": FEEDS},
        interval={
            "help": "such as '5 minutes'; by default, stop when the files are used up"
        },
        files_per_batch={"type": int},
    )
    add_command(
        "query",
        _query,
        folder_help,
        name={"required": True, "choices": named_queries(), "metavar": "NAME"},
    )
    add_command(
        "export",
        _export,
        None,
        table={"required": True},
        to={"required": True, "help": "a folder that does not exist yet"},
        csv={"action": "store_true"},
    )
    add_command("superseded", _superseded, None, table={"required": True})
    return parser
