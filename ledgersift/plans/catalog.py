"""Job discovery by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgersift.plans import (
    audits,
    detection,
    estimates,
    guards,
    incremental,
    lookups,
    medallion,
    models,
    monitoring,
    networks,
    oversight,
    quality,
    recovery,
    reporting,
    stages,
    streams,
)

_LEDGER_MODULES = (
    medallion,
    stages,
    quality,
    incremental,
    recovery,
    monitoring,
    streams,
)
_ANALYSIS_MODULES = (reporting, detection, networks, estimates, models)
_ASSISTANT_MODULES = (lookups, audits, guards, oversight)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in (*_LEDGER_MODULES, *_ANALYSIS_MODULES, *_ASSISTANT_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
