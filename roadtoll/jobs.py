"""Registry of jobs by name. A job is a public function that takes ``spark`` and ``source``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadtoll.plans import (
    audits,
    circumstances,
    details,
    equipment,
    estimates,
    factors,
    features,
    forests,
    frequencies,
    incremental,
    ingest,
    reconcile,
    report,
    risk,
    study,
)
from roadtoll.streaming import landing, matching, totals

_MODULES = (
    study,
    report,
    ingest,
    details,
    frequencies,
    equipment,
    reconcile,
    audits,
    circumstances,
    estimates,
    features,
    forests,
    factors,
    risk,
    incremental,
    landing,
    totals,
    matching,
)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "source"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(member) and member.__module__ == module.__name__
}
