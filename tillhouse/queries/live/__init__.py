"""Streaming queries updated as sales arrive. Each run stops midway and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.replay import Replay
