"""An incremental bronze, silver and gold lakehouse for retail data, built on PySpark."""

from tillhouse.lakehouse import Lakehouse
from tillhouse.plans.dimensions import MergeOptions
from tillhouse.plans.silver import CleaningOptions
from tillhouse.sources.formats import CsvFormat, JsonFormat
from tillhouse.sources.landing import LandingZone

__all__ = [
    "CleaningOptions",
    "CsvFormat",
    "JsonFormat",
    "Lakehouse",
    "LandingZone",
    "MergeOptions",
]
