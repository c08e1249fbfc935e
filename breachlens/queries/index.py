"""Registry of all query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from breachlens.queries import (
    breaches,
    dashboards,
    enrichment,
    ingestion,
    marts,
    model,
    portal,
    streams,
    vulnerabilities,
)

_MODULES = (
    portal,
    ingestion,
    enrichment,
    marts,
    dashboards,
    breaches,
    vulnerabilities,
    model,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
