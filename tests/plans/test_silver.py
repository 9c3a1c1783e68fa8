from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    FEB,
    JAN,
    row_multiset,
    bronze,
    customer,
    line_item,
    physical_plan,
    product,
    sale,
)
from tillhouse import CleaningOptions
from tillhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    LINE_ITEMS,
    LOYALTY_RULES,
    PRODUCTS,
    PROMOTIONS,
    SALES_HEADER,
)
from tillhouse.plans.silver import (
    clean,
    clean_latest,
    first_build,
    latest,
    get_latest_from_bronze,
    get_rejected_rows,
)

NOON = datetime(2025, 1, 1, 12)


def documents(entity, *raw_docs):
    return bronze(entity, *({"raw": doc} for doc in raw_docs))


def test_clean_normalizes_customer_strings():
    raw_values = {
        "first_name": " aNNa-lena ",
        "email": " A@Shop.Example ",
        "phone": " 555\t",
        "city": None,
        "loyalty_tier": "gold ",
    }
    cleaned_df = clean(CUSTOMERS, bronze(CUSTOMERS, customer(" c-42", **raw_values)))
    assert row_multiset(
        cleaned_df, "customer_id", "clean_customer_id", *raw_values
    ) == row_multiset(
        [(" c-42", "000042", "Anna-Lena", "a@shop.example", "555\t", None, "GOLD")]
    )


def test_invalid_rows_are_dropped_before_deduplication():
    bronze_df = bronze(
        CUSTOMERS,
        *[customer("C1", created_at=NOON, city="kept")] * 2,
        customer("C1", created_at=NOON.replace(hour=9), source_file="z"),
        customer("C1", created_at=NOON.replace(hour=15), email=None),
        customer(None, email=None),
        customer("C1", FEB, email="", city="next batch"),
    )
    cleaned_df = clean(CUSTOMERS, bronze_df)
    assert row_multiset(cleaned_df, "city") == row_multiset(
        [("Kept",), ("Next Batch",)]
    )
    assert row_multiset(
        get_rejected_rows(CUSTOMERS, bronze_df, cleaned_df),
        "record_id",
        "source_file",
        "reason",
    ) == row_multiset(
        [
            ("C1", "a", "superseded"),
            ("C1", "z", "superseded"),
            ("C1", "a", "missing_email"),
            (None, "a", "missing_id"),
        ]
    )


@pytest.mark.parametrize(("undated_wins", "amount"), [(True, 1), (False, 2)])
def test_undated_wins_option_controls_null_timestamp_ordering(undated_wins, amount):
    versions = sale("T", total_amount=1), sale(
        "T", total_amount=2, transaction_timestamp=NOON
    )
    options = CleaningOptions(undated_wins=undated_wins)
    cleaned_df = clean(SALES_HEADER, bronze(SALES_HEADER, *versions), options)
    assert row_multiset(cleaned_df, "total_amount") == row_multiset([(amount,)])


def test_deduplication_breaks_ties_by_source_file_then_values_descending():
    versions = [line_item(1, source_file="b", quantity=q) for q in (2, 3, None)] + [
        line_item(1, quantity=9)
    ]
    assert row_multiset(
        clean(LINE_ITEMS, bronze(LINE_ITEMS, *versions)), "quantity"
    ) == row_multiset([(3,)])


def test_list_prices_are_rounded_to_configured_scale():
    prices = [Decimal("19.99"), Decimal("-2.50"), Decimal("99999999.50")]
    bronze_df = bronze(
        PRODUCTS, *(product(str(price), price=price) for price in [*prices, None])
    )
    assert row_multiset(clean(PRODUCTS, bronze_df), "price") == row_multiset(
        zip([20, -3, None])
    )
    assert row_multiset(
        clean(PRODUCTS, bronze_df, CleaningOptions(number_scale=2)), "price"
    ) == row_multiset(zip(prices))


def test_promotion_deduplication_orders_by_raw_start_date_string():
    bronze_df = documents(
        PROMOTIONS,
        '{"promotion_id": 7, "start_date": "2025-09-09"}',
        '{"promotion_id": "7", "start_date": "soon", "discount_percent": "12.5"}',
        '{"promotion_id": "8", "end_date": "2025-03-04", "discount_percent": "ten"}',
    )
    assert row_multiset(
        clean(PROMOTIONS, bronze_df), *PROMOTIONS.cleaned.names
    ) == row_multiset(
        [("7", None, 13, None, None), ("8", None, None, None, date(2025, 3, 4))]
    )


def test_json_null_id_is_allowed_by_default_and_missing_id_is_always_rejected():
    raw_docs = (
        '{"rule_id": null, "tier": "a"}',
        '{"rule_id": null, "tier": "b"}',
        '{"tier": "c"}',
    )
    bronze_df = documents(LOYALTY_RULES, *raw_docs, None)
    assert row_multiset(
        clean(LOYALTY_RULES, bronze_df), "rule_id", "tier"
    ) == row_multiset([(None, "b")])
    assert clean(
        LOYALTY_RULES, bronze_df, CleaningOptions(null_id_passes=False)
    ).isEmpty()


def test_first_build_keeps_all_rows_and_generates_missing_ids():
    raw_docs = ['{"rule_id": "R", "points_per_100": 4.5}', "{}", "no json"] * 2
    rows = first_build(LOYALTY_RULES, documents(LOYALTY_RULES, *raw_docs)).collect()
    id_suffixes = {
        row.rule_id.removeprefix("UNKNOWN_") for row in rows if row.given_id is None
    }
    assert len(id_suffixes) == 4 and all(map(str.isdigit, id_suffixes))
    assert [row.points_per_100 for row in rows if row.rule_id == "R"] == [4.5, 4.5]


def test_latest_record_is_selected_by_load_date_not_event_time():
    older_ts = NOON.replace(year=2024)
    versions = sale("T", transaction_timestamp=NOON), sale(
        "T", FEB, transaction_timestamp=older_ts
    )
    bronze_df = bronze(SALES_HEADER, *versions, sale("U"))
    latest_df = latest(SALES_HEADER, clean(SALES_HEADER, bronze_df))
    actual = row_multiset(latest_df, "transaction_id", "load_date", "deliveries")
    assert actual == row_multiset([("T", FEB, 2), ("U", JAN, 1)])
    assert row_multiset(clean_latest(SALES_HEADER, bronze_df)) == row_multiset(
        latest_df.drop("deliveries")
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=repr)
def test_clean_uses_one_shuffle_and_no_python_udfs(lake, entity):
    stored_df = lake.bronze(entity).append(bronze(entity, {}), "rows")
    plan = physical_plan(clean(entity, stored_df))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_latest_from_bronze_deduplicates_and_counts_deliveries_in_one_shuffle(lake):
    bronze_df = bronze(
        LINE_ITEMS,
        line_item(1),
        line_item(1, quantity=2),
        line_item(1, FEB),
        line_item(2),
        line_item(None),
    )
    stored_df = lake.bronze(LINE_ITEMS).append(bronze_df, "rows")
    actual_df = get_latest_from_bronze(LINE_ITEMS, stored_df)
    expected_df = latest(LINE_ITEMS, clean(LINE_ITEMS, stored_df))
    assert physical_plan(actual_df).count("Exchange") == 1
    assert "collect_set" not in physical_plan(clean_latest(LINE_ITEMS, stored_df))
    assert row_multiset(actual_df, "line_item_id", "deliveries") == row_multiset(
        [(1, 2), (2, 1)]
    )
    assert (
        row_multiset(actual_df) == row_multiset(expected_df)
        and actual_df.dtypes == expected_df.dtypes
    )


def test_get_rejected_rows_avoids_sort_merge_join_above_broadcast_threshold(
    monkeypatch,
):
    monkeypatch.setattr("tillhouse.operators.lookup.BROADCAST_BYTES", 0)
    bronze_df = bronze(
        LINE_ITEMS,
        line_item(1),
        line_item(1, quantity=2),
        line_item(2),
        line_item(1, FEB),
        line_item(None),
    )
    rejected_df = get_rejected_rows(LINE_ITEMS, bronze_df, clean(LINE_ITEMS, bronze_df))
    assert "SortMergeJoin" not in physical_plan(rejected_df)
    assert row_multiset(rejected_df, "record_id", "reason") == row_multiset(
        [("1", "superseded"), (None, "missing_id")]
    )
