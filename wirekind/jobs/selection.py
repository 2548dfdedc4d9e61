"""Model selection: run a hyperparameter search with several seeds on one split, then test the best validated model.

Each completed step is checkpointed in the run's journal. Rerunning with the same journal skips completed steps.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from wirekind.models.base import Classifier, Trainer, run_concurrently
from wirekind.models.forest import ForestTrainer
from wirekind.models.search import SearchResult, search
from wirekind.models.storage import Signature
from wirekind.models.svm import SvmTrainer
from wirekind.operators import metrics
from wirekind.operators.sampling import SplitFractions, stratified_split
from wirekind.schema import FRAME_KEY
from wirekind.sources.tables import create_small_df
from wirekind.tracking.journal import RunJournal
from wirekind.tracking.run_log import Run

_TRAINERS = {trainer.model_type: trainer for trainer in (ForestTrainer, SvmTrainer)}


@dataclass(frozen=True)
class TrainingPlan:
    """Configuration for a training run.

    The data is split once using ``split_seed``, which defaults to ``base_seed``. Attempt n (1-based) uses the seed
    ``base_seed + n``. The search ranks hyperparameters by F1 with the given ``average``; attempt ranking and the
    ``f1_threshold`` check always use macro F1. For the report, the best hyperparameters are cross-validated on
    ``report_folds`` unshuffled folds of the training set (0 disables this). ``key`` names a file column and a row
    number column. The run is logged under ``experiment``, which defaults to the model type.
    """

    attempts: int = 5
    base_seed: int = 42
    f1_threshold: float = metrics.F1_THRESHOLD
    average: str = "macro"
    shares: SplitFractions = SplitFractions()
    key: Sequence[str] = FRAME_KEY
    report_folds: int = 5
    experiment: str | None = None
    split_seed: int | None = None
    concurrent_attempts: int = 3

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("Training needs at least one attempt.")
        if self.average not in metrics.F1_AVERAGES:
            raise ValueError(f"The average must be one of {list(metrics.F1_AVERAGES)}.")


@dataclass(frozen=True)
class Evaluation:
    """A model's confusion matrix on a dataset, and the ``summary_metrics`` derived from it."""

    confusion: DataFrame
    scores: Row

    @classmethod
    def of(
        cls, spark: SparkSession, confusion_counts: Sequence[Sequence]
    ) -> "Evaluation":
        confusion = create_small_df(
            spark, confusion_counts, "label string, predicted string, pairs bigint"
        ).coalesce(1)
        return cls(confusion, metrics.summary_metrics(confusion).first())


@dataclass(frozen=True)
class AttemptResult:
    """The result of one attempt. ``model_folder`` is the journal's path to the model refitted with the best parameters."""

    number: int
    seed: int
    search: SearchResult
    validation: Evaluation
    model_folder: str
    converged: bool


@dataclass(frozen=True)
class SelectionResult:
    """All attempts, the best one by validation macro F1, and its evaluation on the test set."""

    attempts: list[AttemptResult]
    best: AttemptResult
    test: Evaluation
    passed: bool

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per attempt. Test results are populated only for the best attempt."""
        rows = [
            (
                attempt.number,
                attempt.seed,
                len(attempt.search.trials),
                attempt.validation.scores.macro_f1,
                attempt.validation.scores.macro_recall,
                *(
                    (True, self.test.scores.macro_f1, self.passed)
                    if attempt is self.best
                    else (False, None, None)
                ),
            )
            for attempt in self.attempts
        ]
        schema = """
            attempt int, random_state int, settings_tried int, val_f1_macro double, val_recall_macro double,
            is_best boolean, test_f1_macro double, passed_threshold boolean"""
        return create_small_df(spark, rows, schema)


def split_rows(rows: DataFrame, plan: TrainingPlan = TrainingPlan()) -> DataFrame:
    """Add a stratified ``split`` column to stored or staged rows.

    The split costs only one hash per row, so the result is not materialized.
    """
    seed = plan.base_seed if plan.split_seed is None else plan.split_seed
    return stratified_split(rows, plan.shares, seed, plan.key).drop(
        "class_train", "class_val", "class_test"
    )


def collect_confusion_counts(model: Classifier, rows: DataFrame) -> list[Row]:
    """Return the row count for each observed pair of true and predicted class."""
    return sorted(model.score(rows).groupBy("label", "predicted").count().collect())


def evaluate(model: Classifier, rows: DataFrame) -> Evaluation:
    return Evaluation.of(rows.sparkSession, collect_confusion_counts(model, rows))


def begin_selection(
    trainer: Trainer, rows: DataFrame, journal: RunJournal, plan: TrainingPlan
) -> None:
    """Persist the settings and the split dataset so that the run can start or resume from the journal alone."""
    trainer_config = asdict(trainer) | {
        name: value
        for name, value in trainer.describe().items()
        if hasattr(trainer, name)
    }
    journal.begin(
        {
            "model_type": trainer.model_type,
            "trainer": trainer_config,
            "plan": asdict(plan),
        },
        split_rows(rows, plan),
    )


def load_settings(journal: RunJournal) -> tuple[Trainer, TrainingPlan]:
    settings = journal.settings()
    plan = TrainingPlan(
        **settings["plan"] | {"shares": SplitFractions(**settings["plan"]["shares"])}
    )
    return _TRAINERS[settings["model_type"]](**settings["trainer"]), plan


def log_search_results(
    run: Run, search_result: SearchResult, average: str = "macro"
) -> None:
    run.set_tags({"search": json.dumps(search_result.trainer.describe())})
    run.log_params(search_result.best.setting.params())
    unconverged = [
        trial.setting.params() for trial in search_result.trials if not trial.converged
    ]
    run.set_tags({"unconverged_settings": json.dumps(unconverged)})
    run.log_metrics({f"cv_f1_{average}": search_result.best.score})


def select_model(
    journal: RunJournal, run: Run, one_by_one: bool = False
) -> SelectionResult:
    """Run each attempt as a child run, select the best on the validation set, and test it without refitting."""
    (trainer, plan), dataset, model_cache = load_settings(journal), journal.rows(), {}
    train_rows, val_rows, test_rows = (
        dataset.where(f"split = '{name}'") for name in ("train", "val", "test")
    )

    def refit(search_result: SearchResult, seed: int) -> tuple[str, bool, list[Row]]:
        model = trainer.fit(train_rows, search_result.best.setting, seed)
        model_folder = journal.save_model(
            model, Signature.of(train_rows, model.classes, model.features, plan.key)
        )
        model_cache[model_folder] = model
        return (
            model_folder,
            bool(model.converged),
            collect_confusion_counts(model, val_rows),
        )

    def run_attempt(number: int) -> AttemptResult:
        seed = plan.base_seed + number
        with run.child(number) as child_run:
            child_run.log_params({"random_state": seed})
            search_result = search(
                trainer,
                train_rows,
                seed,
                plan.key,
                plan.average,
                journal.score_book(number),
            )
            log_search_results(child_run, search_result, plan.average)
            model_folder, converged, confusion_counts = journal.once(
                f"attempt_{number}", lambda: refit(search_result, seed)
            )
            child_run.log_elapsed(f"attempt_{number}_training_finished")
            validation = Evaluation.of(dataset.sparkSession, confusion_counts)
            scores = validation.scores
            child_run.log_metrics(
                {
                    "val_f1_macro": scores.macro_f1,
                    "val_recall_macro": scores.macro_recall,
                },
                step=number,
            )
        return AttemptResult(
            number, seed, search_result, validation, model_folder, converged
        )

    def collect_test_counts() -> list[Row]:
        return collect_confusion_counts(
            model_cache.get(best.model_folder) or journal.load_model(best.model_folder),
            test_rows,
        )

    run.log_params(
        {"f1_threshold_val": plan.f1_threshold, "max_attempts": plan.attempts}
    )
    run.flush()
    parallelism = 1 if one_by_one else plan.concurrent_attempts
    attempts = run_concurrently(
        dataset.sparkSession, run_attempt, range(1, plan.attempts + 1), parallelism
    )
    best = max(attempts, key=lambda attempt: attempt.validation.scores.macro_f1)
    run.set_tags({"best_attempt": best.number})
    run.log_elapsed("all_attempts_completed")

    test = Evaluation.of(
        dataset.sparkSession, journal.once("test", collect_test_counts)
    )
    run.log_metrics(
        {
            f"test_{name}_macro": test.scores[f"macro_{name}"]
            for name in ("f1", "precision", "recall")
        }
    )
    run.log_metrics({"test_accuracy": test.scores.accuracy})
    run.log_elapsed("final_test_evaluation_done")
    return SelectionResult(
        attempts, best, test, test.scores.macro_f1 >= plan.f1_threshold
    )
