"""Move repairable lines from the rejected layer into bronze.

Recovery updates several tables, so the lines are first written atomically to the recovered lines
journal. A stream over that journal then applies each entry exactly once.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.entities import Entity
from tillhouse.lakehouse import Lakehouse
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.recovery import REPAIRABLE_ENTITIES, get_repaired_rows
from tillhouse.session import run_concurrently
from tillhouse.sources.formats import CsvFormat
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming.feeds import Feed

_CONSUMER = "bronze/recovered_lines"


def recover_lines(lake: Lakehouse, zone: LandingZone) -> None:
    """Load stored rejected lines that the zone's CSV format accepts with lenient parsing.

    Source files are not reread. Recovered rows keep their ``source_file``, use the run date as
    their load date, and are cleaned as new rows. Lines from rolled-back files are skipped. Rerun
    after a failure. Loaders may run concurrently, but compaction and rollback must not.
    """
    journal = lake.recovered_lines()
    if journal.version():
        _recover_journalled_lines(lake, zone.csv)
    rejected = Lookup(lake.withdrawn_files().read()).not_matching(
        lake.rejected_lines().read()
    )
    candidates = rejected.withColumn(
        "load_date", lit(zone.run_date or datetime.now(UTC).date())
    )
    lines = union_by_name(
        get_repaired_rows(e, candidates, zone.csv).select(*journal.schema.names)
        for e in REPAIRABLE_ENTITIES
    )
    journal.append(lines, f"recovery-{journal.version()}")
    _recover_journalled_lines(lake, zone.csv)


def _recover_journalled_lines(lake: Lakehouse, csv: CsvFormat) -> None:
    journal = lake.recovered_lines()
    feed = Feed(lake, _CONSUMER, journal.changes())
    feed.start(partial(_recover_batch, lake, csv)).awaitTermination()


def _recover_batch(
    lake: Lakehouse, csv: CsvFormat, lines: DataFrame, run_no: int
) -> None:
    """Append lines to bronze before deleting the rejected copies, so a failure loses no data."""

    def append_to_bronze(entity: Entity) -> None:
        repaired = get_repaired_rows(entity, lines, csv).select(
            *entity.bronze_schema.names
        )
        lake.bronze(entity).append(repaired, f"recovery-{run_no}")

    run_concurrently(lake.spark, append_to_bronze, REPAIRABLE_ENTITIES)
    recovered_keys = lines.select("source_file", "line_text").distinct()
    lake.rejected_lines().delete_matching(Lookup(recovered_keys))
