import pytest

from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    row_multiset,
    customer,
    product,
    sale,
    silver,
    store,
)
from tillhouse import MergeOptions
from tillhouse.entities import CUSTOMERS, PRODUCTS, PROMOTIONS, SALES_HEADER, STORES
from tillhouse.operators.merge import AmbiguousMergeError
from tillhouse.plans import facts
from tillhouse.plans.dimensions import (
    CUSTOMER,
    PRODUCT,
    PROMOTION,
    STORE,
    build_dimension,
)
from tillhouse.plans.facts import HEADER_FACT

VALIDITY_COLUMNS = ("start_date", "end_date", "is_current")
CUSTOMER_CHANGES = (
    customer("C1", JAN, city=None, phone="1"),
    customer("C1", FEB, city=" ", phone="2"),
    customer("C1", MAR, city="Oslo", phone="2"),
    customer("C1", APR, city="Oslo", phone="2"),
)


def build_customer_versions(**options):
    return build_dimension(
        CUSTOMER, silver(CUSTOMERS, *CUSTOMER_CHANGES), MergeOptions(**options)
    )


def test_scd2_creates_version_only_when_tracked_column_changes():
    assert row_multiset(
        build_customer_versions(), "phone", *VALIDITY_COLUMNS
    ) == row_multiset([("1", JAN, MAR, "N"), ("2", MAR, None, "Y")])
    phone_versions_df = build_customer_versions(tracked_columns=("phone",))
    assert row_multiset(phone_versions_df, *VALIDITY_COLUMNS) == row_multiset(
        [(JAN, FEB, "N"), (FEB, None, "Y")]
    )


def test_close_only_merge_defers_new_version_until_next_delivery():
    assert row_multiset(
        build_customer_versions(reopen_changed=False), *VALIDITY_COLUMNS
    ) == row_multiset([(JAN, MAR, "N"), (APR, None, "Y")])


def test_scd1_keeps_first_raw_id_and_overwrites_with_nulls():
    products_df = silver(
        PRODUCTS,
        product("P-1", brand="loses"),
        product("P1", brand="first"),
        product("p01", FEB, brand=None, price=5),
    )
    dim_df = build_dimension(PRODUCT, products_df)
    assert row_multiset(dim_df, "product_id", "brand", "price") == row_multiset(
        [("P1", None, 5)]
    )
    with pytest.raises(AmbiguousMergeError, match="000001"):
        build_dimension(PRODUCT, products_df, MergeOptions(refuse_ambiguous=True))


def test_null_id_is_always_inserted_and_overflowing_discount_becomes_null():
    raw = '{"promotion_id": null, "discount_percent": 999.5}'
    promotions_df = silver(PROMOTIONS, {"raw": raw}, {"raw": raw, "load_date": FEB})
    dim_df = build_dimension(PROMOTION, promotions_df)
    assert row_multiset(dim_df, "promotion_id", "discount_percent") == row_multiset(
        [(None, None)] * 2
    )
    assert len(row_multiset(dim_df, "promotion_sk")) == 2


def test_fact_uses_latest_delivery_with_resolved_keys_and_first_source_file():
    store_dim_df = build_dimension(STORE, silver(STORES, store("S1"), store("S2", APR)))
    dimensions = {CUSTOMER: build_customer_versions(), STORE: store_dim_df}
    sales_df = silver(
        SALES_HEADER,
        sale("resent", JAN, source_file="first"),
        sale("resent", MAR, total_amount=None),
        sale("resent", APR, customer_id=None),
        sale("early", FEB, store_id="S2"),
        sale("plain", FEB),
    )
    keyed_df = facts.with_keys(HEADER_FACT, sales_df, dimensions)
    fact_df = facts.with_business_keys(
        HEADER_FACT, facts.build_fact(HEADER_FACT, keyed_df), dimensions
    )
    actual = row_multiset(
        fact_df, "transaction_id", "customer_start_date", "total_amount", "source_file"
    )
    assert actual == row_multiset(
        [("resent", MAR, None, "first"), ("plain", JAN, 10, "a")]
    )
    orphans_df = facts.get_orphan_rows(HEADER_FACT, keyed_df)
    assert row_multiset(
        orphans_df, "transaction_id", "missing_customer", "missing_store"
    ) == row_multiset([("resent", True, False), ("early", False, True)])
