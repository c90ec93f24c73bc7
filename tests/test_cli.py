import pytest

from brokerpulse.catalog import named_queries
from brokerpulse.cli import main
from brokerpulse.jobs.alerts import PUBLICATION_VARIABLE
from brokerpulse.jobs.attainment import ATTAINMENT
from brokerpulse.jobs.attainment_release import RECONCILIATION
from brokerpulse.jobs.portfolio import PORTFOLIO_ROOT
from brokerpulse.jobs.proposals import PROPOSAL_STATUS
from brokerpulse.jobs.restatements import QUOTE_MONTH_TOTALS
from brokerpulse.jobs.send_queue import QUEUED_MESSAGE
from brokerpulse.sources.tables import StoredTable
from brokerpulse.streaming.quotes import QUOTE_TOTALS
from tests.support import collect_sorted


@pytest.mark.parametrize(
    ("command", "spec"),
    [
        ("nightly --run-time 2025-06-18T08:00 --jobs portfolio", PORTFOLIO_ROOT),
        ("attainment --as-of 2025-01-20 --aligned-january", ATTAINMENT),
        (
            "update-attainment --as-of 2025-06-01 --loaded-before 2025-06-02T08:00",
            ATTAINMENT,
        ),
        (
            "nightly --run-time 2025-06-18 --jobs attainment --attainment reconciled",
            RECONCILIATION,
        ),
        ("portfolio --as-of 2025-05-31", PORTFOLIO_ROOT),
        ("proposal-status --as-of 2025-04-02", PROPOSAL_STATUS),
        ("alerts --run-time 2025-06-25T08:00 --alert-ids 7 19", PUBLICATION_VARIABLE),
        ("queue-messages --run-time 2025-06-25T08:00", QUEUED_MESSAGE),
        ("restate-quotes --loaded-since 2025-06-01", QUOTE_MONTH_TOTALS),
        ("stream --feed monthly_totals", QUOTE_TOTALS),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_command_populates_output_table(spark, tiny, output, command, spec):
    main([*command.split(), "--input", tiny, "--output", output])
    assert not StoredTable(spark, output, spec).read().isEmpty()


def test_reloaded_table_exports_only_current_rows(
    spark, tiny, output, tmp_path, capsys
):
    for _ in range(2):
        main(
            ["portfolio", "--as-of", "2025-05-31", "--input", tiny, "--output", output]
        )
    table_args = ["--output", output, "--table", PORTFOLIO_ROOT.name]
    main(["export", *table_args, "--to", str(tmp_path / "export")])
    exported_df = spark.read.parquet(str(tmp_path / "export"))
    assert collect_sorted(exported_df) == collect_sorted(
        StoredTable(spark, output, PORTFOLIO_ROOT).read()
    )
    main(["superseded", *table_args])
    (superseded_folder,) = capsys.readouterr().out.splitlines()
    assert "load=v1-" in superseded_folder


def test_named_query_is_written_as_parquet(spark, tiny, output):
    main(["query", "--name", "growth_bridge", "--input", tiny, "--output", output])
    assert "shrinking" in spark.read.parquet(output).columns


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == named_queries().keys()
