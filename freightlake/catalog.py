"""Registry of the built-in queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from freightlake.analytics import queries as analytics
from freightlake.models import queries as models
from freightlake.plans import queries as plans
from freightlake.quality import queries as quality
from freightlake.streaming import queries as streaming


def _discover_queries(*modules) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Reports are read-only, so they accept lakehouse tables as well as a data folder.
REPORTS = _discover_queries(quality, analytics, models)
QUERIES = {**_discover_queries(plans, streaming), **REPORTS}
