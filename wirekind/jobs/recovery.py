"""Simulate crashing and resuming a training run to measure how much work is lost on a given file system."""

import threading
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame

from wirekind.jobs.selection import TrainingPlan, begin_selection, select_model
from wirekind.models.base import Trainer
from wirekind.models.search import FoldScore
from wirekind.sources.tables import create_small_df
from wirekind.tracking.journal import RunJournal
from wirekind.tracking.workspace import Workspace


class SimulatedCrash(BaseException):
    """Simulates a killed process. It bypasses ``except Exception`` handlers, so no further state is persisted."""


class CrashingJournal(RunJournal):
    """A journal that accepts up to ``scores`` fold scores and raises ``SimulatedCrash`` on the next one."""

    def __init__(self, journal: RunJournal, scores: int):
        super().__init__(journal.store)
        self._room = threading.Semaphore(scores)

    def add_scores(self, attempt: int, scores: Sequence[FoldScore]) -> None:
        if accepted := [
            score for score in scores if self._room.acquire(blocking=False)
        ]:
            super().add_scores(attempt, accepted)
        if len(accepted) < len(scores):
            raise SimulatedCrash


def simulate_crash_recovery(
    trainer: Trainer,
    rows: DataFrame,
    workspace: Workspace,
    plan: TrainingPlan = TrainingPlan(),
) -> DataFrame:
    """Run the attempts sequentially, crash the run after half of its fits, and resume it.

    Returns one row per attempt, including its logged status at the time of the crash (``status_at_kill``) and the
    number of fold scores persisted before the crash (``scores_kept``) and after it (``scores_added``).
    """

    def count_scores_by_attempt() -> dict[int, int]:
        return dict(
            workspace.journal(run.run_id)
            .fold_scores()
            .groupBy("attempt")
            .count()
            .collect()
        )

    experiment = plan.experiment or trainer.model_type
    total_fits = plan.attempts * len(trainer.settings(plan.base_seed)) * trainer.folds
    with suppress(SimulatedCrash), workspace.run_log.start_run(experiment) as run:
        begin_selection(trainer, rows, workspace.journal(run.run_id), plan)
        select_model(
            CrashingJournal(workspace.journal(run.run_id), total_fits // 2),
            run,
            one_by_one=True,
        )
    statuses = workspace.run_log.statuses(run.run_id)
    counts_at_crash = count_scores_by_attempt()

    with workspace.run_log.resume_run(run.run_id, experiment) as resumed_run:
        selection = select_model(workspace.journal(run.run_id), resumed_run)
    progress = [
        (
            n,
            statuses.get(n),
            counts_at_crash.get(n, 0),
            total - counts_at_crash.get(n, 0),
        )
        for n, total in count_scores_by_attempt().items()
    ]
    schema = "attempt int, status_at_kill string, scores_kept int, scores_added int"
    return selection.table(workspace.spark).join(
        create_small_df(workspace.spark, progress, schema), "attempt"
    )
