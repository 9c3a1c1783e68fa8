from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import FEB, JAN, row_multiset, write_landing_file
from tillhouse.entities import SALES_HEADER
from tillhouse.jobs.recovery import recover_lines
from tillhouse.plans.recovery import build_recovery_report
from tillhouse.streaming.layers import refresh_bronze, refresh_silver

# Synthetic sales records, intentionally malformed.
RECOVERABLE_LINE = "T1,C1,S1, 31-01-2025 ,\t$10.505"
UNRECOVERABLE_LINES = {
    "T2,C1,S1,30-02-2025,$1": "transaction_timestamp",
    "T3,C1,S1,01-02-2025,$$1": "total_amount",
    "T4,C1,S1,01-02-2025 10:00:00,1": "transaction_timestamp",
    "T5,C1,S1,,$": "total_amount",
    "T6,C1,S1,,-$1": "total_amount",
}


def load(lake, zone, name, *lines):
    path = f"{SALES_HEADER.folder}/{name}.csv"
    write_landing_file(zone.root, path, "\n".join(["header", *lines]))
    refresh_bronze(lake, replace(zone, run_date=JAN), [SALES_HEADER])
    return path


def test_recovered_lines_reach_silver_and_unrecoverable_lines_stay_rejected(lake, zone):
    path = load(
        lake, zone, "a", RECOVERABLE_LINE, RECOVERABLE_LINE, *UNRECOVERABLE_LINES
    )
    refresh_silver(lake, [SALES_HEADER])
    recover_lines(lake, replace(zone, run_date=FEB))
    refresh_silver(lake, [SALES_HEADER])

    columns = [
        "transaction_timestamp",
        "total_amount",
        "source_file",
        "load_date",
        "bronze_rows",
    ]
    expected = (datetime(2025, 1, 31), Decimal("10.51"), path, FEB, 2)
    assert row_multiset(lake.silver(SALES_HEADER).read(), *columns) == row_multiset(
        [expected]
    )
    report_df = build_recovery_report(
        lake.recovered_lines().read(), lake.rejected_lines().read(), zone.csv
    )
    expected_report = [
        (text, False, column, None) for text, column in UNRECOVERABLE_LINES.items()
    ]
    expected_report += [(RECOVERABLE_LINE, True, None, "T1")] * 2
    assert row_multiset(
        report_df, "line_text", "recovered", "column_name", "record_id"
    ) == row_multiset(expected_report)


@pytest.mark.parametrize(
    "table", ["recovered_lines", "bronze/sales_header", "landing_lines"]
)
def test_recovery_processes_lines_exactly_once_after_crash(
    lake, zone, crash_after, table
):
    first_path = load(lake, zone, "a", RECOVERABLE_LINE, *UNRECOVERABLE_LINES)
    crash_after(table)
    with pytest.raises((RuntimeError, StreamingQueryException), match="staged crash"):
        recover_lines(lake, zone)
    second_path = load(lake, zone, "b", RECOVERABLE_LINE)
    for _ in range(2):
        recover_lines(lake, zone)
        assert row_multiset(
            lake.bronze(SALES_HEADER).read(), "source_file"
        ) == row_multiset(zip([first_path, second_path]))
        assert row_multiset(lake.rejected_lines().read(), "line_text") == row_multiset(
            zip(UNRECOVERABLE_LINES)
        )
