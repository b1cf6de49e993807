"""Extract, sync and analyse the peer-review comments of university courses with Spark."""

from peerlake.operators.extract import TableExtractor
from peerlake.operators.window import CourseWindow
from peerlake.plans.targets import Targets
from peerlake.session import build_session
from peerlake.sources.bucket import Bucket
from peerlake.sources.review_data import Sources, parquet_sources
from peerlake.workspace import clean_up

__version__ = "0.1.0"

__all__ = [
    "Bucket",
    "CourseWindow",
    "Sources",
    "TableExtractor",
    "Targets",
    "build_session",
    "clean_up",
    "parquet_sources",
]
