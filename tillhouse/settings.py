"""Settings for the lakehouse and landing zone: their paths and processing options.

The settings file is TOML, with one section per options class. Only ``root`` and ``landing`` are
required::

    root = "hdfs:///retail/lakehouse"
    landing = "hdfs:///retail/landing"

    [merging]
    replay_orphans = true
"""

from __future__ import annotations

import tomllib
from collections.abc import Iterable
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.entities import ENTITIES
from tillhouse.lakehouse import Lakehouse
from tillhouse.plans.dimensions import MergeOptions
from tillhouse.plans.silver import CleaningOptions
from tillhouse.sources.formats import CsvFormat, JsonFormat
from tillhouse.sources.landing import LandingZone

_SECTIONS = {
    "cleaning": CleaningOptions,
    "merging": MergeOptions,
    "csv": CsvFormat,
    "json": JsonFormat,
}


@dataclass(frozen=True)
class Settings:
    """Configuration that all jobs on the same lakehouse must share."""

    root: str
    landing: str
    keep_rejected: bool = True
    cleaning: CleaningOptions = CleaningOptions()
    merging: MergeOptions = MergeOptions()
    csv: CsvFormat = CsvFormat()
    json: JsonFormat = JsonFormat()
    patterns: dict[str, str] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str | Path) -> Settings:
        """Read a settings file. Raises ``ValueError`` for unknown or missing required keys."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if missing := {"root", "landing"} - config.keys():
            raise ValueError(f"Missing setting: {', '.join(sorted(missing))}")
        _validate_setting_names(
            config.get("patterns", {}), (entity.name for entity in ENTITIES)
        )
        sections = {
            key: _build_options(type_, config.get(key, {}))
            for key, type_ in _SECTIONS.items()
        }
        return _build_options(cls, config | sections)

    def lakehouse(self, spark: SparkSession) -> Lakehouse:
        return Lakehouse(
            spark, self.root, self.cleaning, self.merging, self.keep_rejected
        )

    def zone(self) -> LandingZone:
        return LandingZone(self.landing, self.csv, self.json, self.patterns)


def _build_options(options_cls: type, config: dict[str, Any]) -> Any:
    _validate_setting_names(config, (option.name for option in fields(options_cls)))
    return options_cls(
        **{k: tuple(v) if isinstance(v, list) else v for k, v in config.items()}
    )


def _validate_setting_names(names: Iterable[str], allowed_names: Iterable[str]) -> None:
    if unknown := set(names) - set(allowed_names):
        raise ValueError(f"Unknown setting: {', '.join(sorted(unknown))}")
