"""Initial load of promotions and loyalty rules from existing bronze documents."""

from __future__ import annotations

from tillhouse.entities import Entity
from tillhouse.jobs.silver import build_initial_silver
from tillhouse.lakehouse import Lakehouse
from tillhouse.plans.dimensions import DOCUMENT_DIMENSIONS
from tillhouse.session import run_concurrently
from tillhouse.streaming.feeds import bronze_feed
from tillhouse.streaming.layers import refresh_gold

_INITIAL_LOAD_LABEL = "first-build"


def prime(lake: Lakehouse) -> None:
    """Run the initial load of both silver tables and merge them into their dimensions.

    Later incremental cleaning processes only rows the initial load did not cover. Each table is
    loaded once, so a rerun only completes the work left by a failure. The layer jobs must not
    run until this finishes.
    """

    def run_initial_load(entity: Entity) -> None:
        if all(
            commit.label != _INITIAL_LOAD_LABEL
            for commit in lake.silver(entity).history()
        ):
            bronze_feed(lake, entity).skip().awaitTermination()
            build_initial_silver(lake, entity, label=_INITIAL_LOAD_LABEL)

    run_concurrently(
        lake.spark,
        run_initial_load,
        (dimension.entity for dimension in DOCUMENT_DIMENSIONS),
    )
    refresh_gold(lake, DOCUMENT_DIMENSIONS)
