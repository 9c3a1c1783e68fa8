import pyarrow as pa
import pytest
from pyspark.sql.functions import col, repeat

from tillhouse.llm.rows import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    limit_arrow_batch_size,
)


@pytest.fixture(autouse=True)
def unset_batch_size(spark):
    spark.conf.unset(ARROW_BATCH_SETTING)
    yield
    spark.conf.unset(ARROW_BATCH_SETTING)


def test_oversized_texts_are_passed_intact_in_single_row_batches(spark):
    def compute_text_lengths(batches):
        for batch in batches:
            lengths = [len(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"lengths": [lengths]})

    limit_arrow_batch_size(spark)
    length = 2 * ARROW_BATCH_BYTES
    texts_df = spark.range(3, numPartitions=1).select(
        repeat(col("id").cast("string"), length).alias("text")
    )
    batches = texts_df.mapInArrow(compute_text_lengths, "lengths array<long>").collect()
    assert [batch.lengths for batch in batches] == [[length]] * 3


def test_explicit_session_batch_size_is_not_overridden(spark):
    spark.conf.set(ARROW_BATCH_SETTING, "16m")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(ARROW_BATCH_SETTING) == "16m"
