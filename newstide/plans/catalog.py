"""Registry of all predefined queries."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from newstide.plans import (
    estimates,
    features,
    files,
    maintenance,
    models,
    pairs,
    popularity,
    quality,
    sentiment,
    series,
    steps,
    streams,
    volume,
    words,
)

_QUERY_MODULES = (
    *(files, words, pairs, features, sentiment, volume, popularity, series),
    *(quality, maintenance, streams, estimates, models, steps),
)


@dataclass(frozen=True)
class Query:
    name: str
    area: str
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def writes_files(self) -> bool:
        return "output" in inspect.signature(self.run).parameters


def catalog() -> dict[str, Query]:
    """Return a ``Query`` for each public function in the query modules, keyed by name."""
    return {
        name: Query(
            name,
            module.__name__.split(".")[-1],
            member,
            vars(module).get(f"{name.upper()}_SQL"),
        )
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
