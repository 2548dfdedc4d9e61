"""Append-only run log that records each logging call as an immutable event.

An *entry* is a single parameter, metric, tag, start or end of a parent run (attempt 0) or one of its child runs.
"""

import itertools
import secrets
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from wirekind.functions.sql import exprs
from wirekind.operators.joins import join_lookup, filter_by_keys
from wirekind.sources.store import Table, TableStore, retry_on_conflict
from wirekind.sources.tables import SCHEMAS, create_small_df

RUN_KEY = ["run_id", "attempt"]
IS_START = "kind = 'start' AND entry_name = 'experiment'"
IS_END = "kind = 'end' AND entry_name = 'status'"

# Experiment names are free text, so names that are unsafe as partition directories are replaced with their hash.
EXPERIMENT_FOLDER = r"""
    CASE WHEN experiment IS NULL THEN 'unassigned'
         WHEN experiment RLIKE r'\A[A-Za-z][\w.-]{0,99}\z' THEN experiment
         ELSE concat('md5_', md5(experiment)) END AS experiment_folder"""

_EVENTS = Table(
    "events",
    partition_by=("experiment_folder",),
    schema=f"{SCHEMAS['run_events']}, experiment_folder string",
)


def get_latest_entries(events_df: DataFrame) -> DataFrame:
    """Return the latest event for each entry, by step, then timestamp, then event ID (arrival order)."""
    sort_key = "struct(coalesce(metric_step, 0), logged_at, event_id)"
    return (
        events_df.groupBy(*RUN_KEY, "kind", "entry_name")
        .agg(
            *exprs(
                f"max_by(struct(text_value, metric_value, logged_at), {sort_key}) AS event",
                "count(*) AS times_logged",
            )
        )
        .selectExpr(*RUN_KEY, "kind", "entry_name", "event.*", "times_logged")
    )


def get_run_states(events_df: DataFrame) -> DataFrame:
    """Return the ``experiment`` and final ``status`` of each parent or child run that has logged either."""
    return (
        get_latest_entries(events_df.where(f"{IS_START} OR {IS_END}"))
        .groupBy(*RUN_KEY)
        .agg(
            *exprs(
                "max(if(kind = 'start', text_value, NULL)) AS experiment",
                "max(if(kind = 'end', text_value, NULL)) AS status",
            )
        )
    )


def get_latest_values(events_df: DataFrame) -> DataFrame:
    """Return the latest value of each parameter, metric and tag, joined with its run's experiment and status."""
    values_df = get_latest_entries(
        events_df.where("kind IN ('param', 'metric', 'tag')")
    )
    return join_lookup(
        values_df, get_run_states(events_df), RUN_KEY, "left"
    ).selectExpr(
        *RUN_KEY,
        "kind",
        "entry_name",
        "experiment",
        "coalesce(status, 'RUNNING') AS status",
        "text_value",
        "metric_value",
        "logged_at",
        "times_logged",
    )


class RunLog:
    """Persistent log of run events, partitioned by experiment."""

    def __init__(self, store: TableStore):
        self.store = store

    def events(self) -> DataFrame:
        return self.store.read(_EVENTS).drop("experiment_folder")

    @retry_on_conflict
    def append(self, events_df: DataFrame) -> None:
        """Append events, skipping those whose IDs are already stored."""
        with self.store.commit() as commit:
            combined_df = events_df
            if self.store.has(_EVENTS):
                existing_df = filter_by_keys(
                    self.events(), events_df.select("run_id").distinct()
                )
                events_df, combined_df = events_df.join(
                    existing_df, "event_id", "left_anti"
                ), events_df.unionByName(existing_df)
            commit.append(
                _EVENTS,
                _with_experiment_folder(
                    join_lookup(
                        events_df,
                        get_run_states(combined_df).drop("status"),
                        RUN_KEY,
                        "left",
                    )
                ),
            )

    def statuses(self, run_id: int) -> dict[int, str]:
        """Return the stored status of the parent run (attempt 0) and each started child run, keyed by attempt."""
        states = get_run_states(self.events().where(f"run_id = {run_id:d}")).collect()
        return {state.attempt: state.status or "RUNNING" for state in states}

    def start_run(self, experiment: str) -> AbstractContextManager["Run"]:
        """Return a context manager that starts a new run and ends it on exit."""
        return Run(self, _generate_id(), experiment).child(0)

    def resume_run(self, run_id: int, experiment: str) -> AbstractContextManager["Run"]:
        """Resume a stored run. New events are discarded for any parent or child run that has already finished."""
        finished_attempts = frozenset(
            attempt
            for attempt, status in self.statuses(run_id).items()
            if status == "FINISHED"
        )
        return Run(self, run_id, experiment, finished=finished_attempts).child(0)

    def write(self, events: Sequence[tuple], experiment: str) -> None:
        """Append a small batch of newly created events, which need no duplicate check."""
        rows = [(*event, experiment) for event in events]
        events_df = create_small_df(
            self.store.spark, rows, f"{SCHEMAS['run_events']}, experiment string"
        )
        with self.store.commit(blind=True) as commit:
            commit.append(_EVENTS, _with_experiment_folder(events_df.coalesce(1)))


def _with_experiment_folder(events_df: DataFrame) -> DataFrame:
    return events_df.selectExpr("*", EXPERIMENT_FOLDER).drop("experiment")


def _generate_id() -> int:
    """Generate a time-ordered ID without coordination: a millisecond timestamp followed by 21 random bits."""
    return time.time_ns() // 10**6 << 21 | secrets.randbits(21)


@dataclass(frozen=True)
class Run:
    """Logger for a parent or child run. Buffers events until ``flush`` is called or the run ends."""

    log: RunLog
    run_id: int
    experiment: str
    attempt: int = 0
    finished: frozenset[int] = frozenset()
    events: list[tuple] = field(default_factory=list)
    event_ids: Iterator[int] = field(
        default_factory=lambda: itertools.count(_generate_id())
    )
    started: float = field(default_factory=time.monotonic)

    @contextmanager
    def child(self, attempt: int) -> Iterator["Run"]:
        """Start a child run and flush its start event immediately.

        The run is marked FINISHED or FAILED on exit. An interrupted run remains RUNNING.
        """
        run = replace(self, attempt=attempt, events=[])
        run._log("start", "experiment", self.experiment)
        run.flush()
        try:
            yield run
        except Exception:
            run._end("FAILED")
            raise
        run._end("FINISHED")

    def flush(self) -> None:
        if self.events and self.attempt not in self.finished:
            self.log.write(self.events, self.experiment)
        self.events.clear()

    def log_params(self, params: Mapping[str, Any]) -> None:
        for name, value in params.items():
            self._log("param", name, str(value))

    def set_tags(self, tags: Mapping[str, Any]) -> None:
        for name, value in tags.items():
            self._log("tag", name, str(value))

    def log_metrics(
        self, metrics: Mapping[str, float | None], step: int | None = None
    ) -> None:
        for name, value in metrics.items():
            self._log("metric", name, value=value, step=step)

    def log_elapsed(self, milestone: str) -> None:
        """Log the seconds elapsed since the parent run started as the metric ``time_<milestone>``."""
        self._log("metric", f"time_{milestone}", value=time.monotonic() - self.started)

    def _end(self, status: str) -> None:
        self._log("end", "status", status)
        self.flush()

    def _log(
        self,
        kind: str,
        name: str,
        text: str | None = None,
        value: float | None = None,
        step: int | None = None,
    ):
        event = (
            next(self.event_ids),
            self.run_id,
            self.attempt,
            kind,
            name,
            text,
            value,
            step,
            datetime.now(UTC),
        )
        self.events.append(event)
