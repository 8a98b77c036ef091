"""Jobs for an insurance data platform, with one subpackage per domain.

Every job takes a Spark session and ``tables``, the folder containing the input tables, and returns a DataFrame.
Jobs that write files also take an ``output`` folder, where they overwrite the output of earlier runs. It defaults
to a new folder under ``spark.checkpoint.dir``. Rules, templates and thresholds are keyword arguments that default
to the platform's settings.

Most jobs have a sibling ``.sql`` file of the same name with an independent DuckDB reference implementation.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# Default reference time for jobs. A scheduler passes its logical time as ``as_of`` and the CLI passes the current
# time. Jobs never read the system clock to compute a result, so every run is reproducible.
AS_OF = datetime(2024, 7, 1)


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    packages = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def get_all_jobs(job: Job) -> str | None:
    """Return a job's DuckDB reference query with ``-- include NAME`` directives expanded, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    lines = path.read_text(encoding="utf-8").splitlines(keepends=True)
    return "".join(
        (
            path.with_name(line.split()[-1]).read_text(encoding="utf-8")
            if line.startswith("-- include ")
            else line
        )
        for line in lines
    )
