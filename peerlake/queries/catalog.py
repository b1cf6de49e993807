"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from peerlake.queries import (
    audit,
    bucket,
    drills,
    extract,
    maintenance,
    models,
    research,
    streams,
    sync,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        extract,
        sync,
        drills,
        maintenance,
        bucket,
        audit,
        research,
        streams,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
