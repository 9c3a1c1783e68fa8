"""Test that streams process each row exactly once, relying only on checkpointed offsets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import row_multiset, bronze, create_df, store
from tillhouse.entities import STORES
from tillhouse.schemas import INTEGER, columns
from tillhouse.sources.files import Folder
from tillhouse.streaming import service as service_module
from tillhouse.streaming.feeds import Feed, bronze_feed
from tillhouse.streaming.service import Service

NUMBER_SCHEMA = columns(number=INTEGER)


@pytest.fixture
def table(lake):
    return lake.table("numbers", NUMBER_SCHEMA)


def append(table, *numbers):
    for number in numbers:
        table.append(create_df(NUMBER_SCHEMA, (number,)), f"run-{number}")


def taken(feed):
    consumed = []
    feed.start(
        lambda batch_df, run_no: consumed.extend(n for (n,) in batch_df.collect())
    ).awaitTermination()
    return sorted(consumed)


def test_retry_does_not_skip_or_duplicate_commits(lake, table):
    def create_feed(reader="job"):
        return Feed(lake, reader, table.stream(reader))

    def fail_batch(batch_df, run_no):
        raise RuntimeError("staged crash")

    append(table, *range(9))
    table.compact(min_parts=2)
    assert taken(create_feed()) == list(range(9))
    append(table, 9)
    with pytest.raises(StreamingQueryException, match="staged crash"):
        create_feed().start(fail_batch).awaitTermination()
    append(table, 10)
    assert taken(create_feed()) == [9, 10]
    append(table, 11)
    assert taken(create_feed()) == [11]

    # With a separate checkpoint, the job's stream is read from the beginning.
    assert taken(Feed(lake, "onlooker", table.stream("job"))) == list(range(12))
    assert taken(create_feed("newcomer")) == list(range(12))


def test_delayed_commit_is_consumed_after_many_later_commits(lake, monkeypatch):
    stores_table = lake.bronze(STORES)
    original_publish = Folder.publish
    consumed = []

    def append_store(number):
        stores_table.append(bronze(STORES, store(f"S{number}")), f"load-{number}")

    def consume_feed():
        feed = bronze_feed(lake, STORES)
        feed.start(
            lambda batch_df, run_no: consumed.extend(batch_df.collect())
        ).awaitTermination()

    def delay_first_publish(folder, staging_path, name):
        if name.endswith(".load-0"):
            for numbers in (range(1, 13), range(13, 19), range(19, 25)):
                for number in numbers:
                    append_store(number)
                consume_feed()
        original_publish(folder, staging_path, name)

    monkeypatch.setattr(Folder, "publish", delay_first_publish)
    append_store(0)
    consume_feed()
    assert sorted(row.store_id for row in consumed) == sorted(
        f"S{n}" for n in range(25)
    )


def test_restarted_service_resumes_from_checkpoint_and_stops_cleanly(
    lake, zone, monkeypatch
):
    monkeypatch.setattr(service_module, "ENTITIES", [STORES])
    monkeypatch.setattr(
        "tillhouse.streaming.layers._run_gold_graph", lambda lake, tables: None
    )
    for i in range(2):
        with ThreadPoolExecutor(1) as pool, Service(
            lake, zone, every="1 second"
        ) as service:
            lake.bronze(STORES).append(bronze(STORES, store(f"S{i}")), f"load-{i}")
            service.settle()
            future = pool.submit(service.run_until_stopped)
        future.result()
    assert row_multiset(lake.silver(STORES).read(), "store_id") == row_multiset(
        zip(["S0", "S1"])
    )
