"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.queries import (
    analytics,
    dashboard,
    dimensions,
    fact,
    gold,
    landing,
    learning,
    quality,
    questions,
    streams,
)

# Listed in pipeline order.
QUERY_MODULES = (
    landing,
    dimensions,
    fact,
    quality,
    gold,
    dashboard,
    questions,
    analytics,
    learning,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
