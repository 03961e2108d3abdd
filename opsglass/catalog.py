"""Registry of named queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from opsglass.plans.banking import queries as banking
from opsglass.plans.compliance import queries as compliance
from opsglass.plans.health import queries as health
from opsglass.plans.incidents import queries as incidents
from opsglass.plans.logs import queries as logs
from opsglass.plans.metrics import queries as metrics
from opsglass.plans.traffic import queries as traffic
from opsglass.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        logs,
        traffic,
        incidents,
        banking,
        health,
        compliance,
        metrics,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
