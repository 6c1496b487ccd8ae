"""Registry of the named queries available from the command line."""

from __future__ import annotations

import inspect

from reeltide.plans.exploration import queries as exploration
from reeltide.plans.ingest import queries as ingest
from reeltide.plans.modelling import queries as modelling
from reeltide.plans.serving import queries as serving
from reeltide.plans.statements import Query
from reeltide.plans.streams import queries as streams
from reeltide.plans.trending import queries as trending

QUERIES: dict[str, Query] = {
    name: function
    for module in (ingest, trending, streams, exploration, serving, modelling)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
