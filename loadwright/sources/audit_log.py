"""Job audit logging: one small JSON file per event, in the format read by ``operators.audit``."""

import time
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadwright.errors import describe_error
from loadwright.functions.times import utc_now
from loadwright.sources import filesystem

EVENT_SCHEMA = (
    "event_type string, event_ts timestamp_ntz, dag_id string, run_id string, task_id string, task_group_id string,"
    " log_level string, message string, details string, duration_seconds double, error_message string"
)


class AuditLog:
    """Audit logger for one workflow run. Events are written synchronously so none are lost in a crash."""

    def __init__(self, spark: SparkSession, folder: str, workflow: str, run_id: str):
        self.spark = spark
        self.folder = folder
        self.run = {"dag_id": workflow, "run_id": run_id}

    def job(self) -> AbstractContextManager[None]:
        """Return a context manager that logs the job's start, outcome and end."""
        return self._recorded("JOB", None)

    def task(self, name: str) -> AbstractContextManager[None]:
        """Return a context manager that logs a task's start, outcome and end."""
        return self._recorded("TASK", name)

    def record(
        self,
        event_type: str,
        task: str | None = None,
        level: str = "INFO",
        **fields: object,
    ) -> None:
        """Write one event. ``fields`` sets additional ``EVENT_SCHEMA`` columns."""
        now = utc_now()
        event = {
            "event_type": event_type,
            "event_ts": now,
            **self.run,
            "task_id": task,
            "log_level": level,
            **fields,
        }
        filesystem.write_json(
            self.spark,
            f"{self.folder}/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json",
            event,
        )

    @contextmanager
    def _recorded(self, scope: str, task: str | None) -> Iterator[None]:
        self.record(f"{scope}_START", task)
        start_time = time.monotonic()
        try:
            yield
        except Exception as error:
            self.record(
                f"{scope}_FAILURE", task, "ERROR", error_message=describe_error(error)
            )
            raise
        else:
            self.record(f"{scope}_SUCCESS", task)
        finally:
            self.record(
                f"{scope}_END", task, duration_seconds=time.monotonic() - start_time
            )


def read_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events that ``AuditLog`` wrote to ``folder``."""
    return spark.read.schema(EVENT_SCHEMA).json(folder)
