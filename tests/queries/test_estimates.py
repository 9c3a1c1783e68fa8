"""Compare sketch-based estimates with exact results from DuckDB."""

import pytest

from tests.queries.messy_history import MessyHistory
from tests.queries.runs import connect
from tests.support import sample_history
from tillhouse.queries import reports
from tillhouse.queries.statements import build_statement


@pytest.fixture(params=["messy", "sf0.1"])
def history(request, tmp_path):
    if request.param == "messy":
        return MessyHistory(seed=2).write(tmp_path)
    return sample_history(request.param)


@pytest.fixture
def exactly(history):
    conn = connect(history)
    return lambda name: conn.sql(build_statement(name)).fetchall()


def test_distinct_counts_are_within_five_percent(spark, history, exactly):
    exact_counts = exactly("exact_distinct_sales")
    rows = reports.approx_distinct_sales(spark, str(history)).collect()
    estimates = {row[:3]: row[3:] for row in rows}
    assert len(rows) == len(exact_counts)
    for row in exact_counts:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_best_sellers_include_all_frequent_and_no_rare_products(
    spark, history, exactly
):
    exact_counts = dict(exactly("lines_per_product"))
    total = sum(exact_counts.values())
    rows = reports.approx_best_sellers(spark, str(history)).collect()
    assert {p for p, count in exact_counts.items() if count >= total * 0.005} <= {
        row[0] for row in rows
    }
    for product, estimate, total_lines in rows:
        assert total_lines == total and exact_counts[product] >= total * 0.004
        assert abs(estimate - exact_counts[product]) <= total * 0.001
