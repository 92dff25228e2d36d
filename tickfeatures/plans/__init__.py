"""End-to-end jobs over a folder of tables.

Every public function takes ``(spark, base_dir)`` - the folder holding one
``<table>.parquet`` per table - and returns a DataFrame.  Jobs that write
tables do so under the session's checkpoint folder (see
:mod:`tickfeatures.session`).
"""

import functools
import inspect
from collections.abc import Callable

from tickfeatures.session import use_utc


def job(fn: Callable) -> Callable:
    """Mark a ``(spark, base_dir, ...)`` job; it runs with the session pinned to UTC."""

    @functools.wraps(fn)
    def run(spark, base_dir, *args, **kwargs):
        use_utc(spark)
        return fn(spark, base_dir, *args, **kwargs)

    run.is_job = True
    return run


def _runs_on_tables_alone(fn: Callable) -> bool:
    """True when ``fn`` needs nothing beyond ``(spark, base_dir)``."""
    params = list(inspect.signature(fn).parameters.values())[2:]
    return all(p.default is not p.empty or p.kind in (p.VAR_POSITIONAL, p.VAR_KEYWORD) for p in params)


def all_jobs() -> dict[str, Callable]:
    """Every public job of the plan modules, by name."""
    import importlib

    found = {}
    for mod in ("feed", "horizons", "events", "lag", "products", "store", "backfill", "jobs", "streams", "serving", "analysis"):
        m = importlib.import_module(f"tickfeatures.plans.{mod}")
        for name, fn in vars(m).items():
            if getattr(fn, "is_job", False) and not name.startswith("_") and fn.__module__ == m.__name__:
                if _runs_on_tables_alone(fn):
                    found[name] = fn
    return dict(sorted(found.items()))
