import json
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import FEB, JAN, MAR, row_multiset, bronze
from tillhouse.entities import PROMOTIONS
from tillhouse.jobs.priming import prime
from tillhouse.plans.dimensions import PROMOTION
from tillhouse.streaming.layers import refresh_gold, refresh_silver


def promotion(load_date, **fields):
    return {"raw": json.dumps(fields), "load_date": load_date}


@pytest.mark.parametrize("table", ["silver/promotions", PROMOTION.name])
def test_initial_load_is_idempotent_and_supports_incremental_refresh(
    lake, crash_after, table
):
    def read_gold_rows(*columns):
        return row_multiset(lake.gold(PROMOTION).read(), *columns)

    missing_id = promotion(JAN, promo_name="no id")
    later_start = promotion(
        JAN, promotion_id="A", start_date="2025-06-01", discount_percent=1.255
    )
    later_load = promotion(
        FEB, promotion_id="A", start_date="2025-05-01", discount_percent=9
    )
    history_df = bronze(PROMOTIONS, missing_id, missing_id, later_start, later_load)
    lake.bronze(PROMOTIONS).append(history_df, "history")
    crash_after(table)
    with pytest.raises((RuntimeError, StreamingQueryException), match="staged crash"):
        prime(lake)
    prime(lake)
    assert read_gold_rows("discount_percent") == row_multiset(
        zip([None, None, Decimal("1.26")])
    )
    initial_keys = read_gold_rows("promotion_sk", "promotion_id")

    updated = promotion(MAR, promotion_id="A", discount_percent=2.5)
    placeholder = promotion(MAR, promotion_id="UNKNOWN_0", promo_name="own placeholder")
    lake.bronze(PROMOTIONS).append(bronze(PROMOTIONS, updated, placeholder), "new")
    prime(lake)
    refresh_silver(lake, [PROMOTIONS])
    refresh_gold(lake, [PROMOTION])

    assert lake.silver(PROMOTIONS).read().count() == 6
    assert initial_keys < read_gold_rows("promotion_sk", "promotion_id")
    expected = [("no id", None), ("no id", None), (None, 3), ("own placeholder", None)]
    assert read_gold_rows("promo_name", "discount_percent") == row_multiset(expected)
