from tests.support import FEB, row_multiset, bronze, line_item, physical_plan
from tillhouse.entities import LINE_ITEMS
from tillhouse.streaming.feeds import bronze_feed


def test_feed_supports_column_pruning_and_predicate_pushdown(lake):
    def process_batch(batch_df, batch_id):
        filtered_df = batch_df.filter("line_item_id > 1").select("line_item_id")
        batches.append((row_multiset(filtered_df), physical_plan(filtered_df)))

    batches = []
    lake.bronze(LINE_ITEMS).append(
        bronze(LINE_ITEMS, line_item(1), line_item(2), line_item(3, FEB)), "first load"
    )
    bronze_feed(lake, LINE_ITEMS).start(process_batch).awaitTermination()
    ((actual, plan),) = batches
    assert actual == row_multiset([(2,), (3,)])
    assert (
        "struct<line_item_id:bigint>" in plan and "GreaterThan(line_item_id,1)" in plan
    )
