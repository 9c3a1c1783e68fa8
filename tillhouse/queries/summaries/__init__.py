"""Summary table queries. Without deduplication, a re-sent record is counted once per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillhouse.plans import summaries
from tillhouse.queries.replay import Replay
