"""Queries that fit and tune models, always on the full training set.

Hyperparameter searches cover the full search space: 40 forest configurations, or 169 pairs of C and gamma.
For a quick run, pass ``QUICK_FOREST_TRAINER`` or ``QUICK_SVM_TRAINER`` as the trainer.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirekind.functions.sql import literal
from wirekind.jobs import recovery, selection, train
from wirekind.jobs.train_flows import train_and_classify
from wirekind.jobs.train_from_csv import train_from_exports
from wirekind.models.base import Classifier, Hyperparameters, Trainer
from wirekind.models.forest import ForestHyperparameters, ForestTrainer
from wirekind.models.pipelines import forest_validator
from wirekind.models.search import cross_validate, tune
from wirekind.models.storage import Signature
from wirekind.models.svm import SvmHyperparameters, SvmTrainer
from wirekind.operators.classes import class_sizes
from wirekind.operators.labeling import with_flow_label
from wirekind.operators.metrics import fold_summary
from wirekind.operators.predictions import postprocess_predictions
from wirekind.operators.sampling import assign_stratified_folds
from wirekind.plans import inputs
from wirekind.plans.features import scoring_features, training_features
from wirekind.schema import FEATURE_COLUMNS, FRAME_KEY
from wirekind.scratch import stage
from wirekind.sources.tables import read_table, create_small_df

_IS_TRAIN = "split = 'train'"
_SCORED_COLUMNS = (*FRAME_KEY, "label", "split")


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a class-weighted random forest on the training split and score every labelled packet."""
    split_df, model = _fit(spark, folder, ForestTrainer(), ForestHyperparameters())
    return postprocess_predictions(model.score(split_df)).selectExpr(
        *_SCORED_COLUMNS, "prediction", "confidence"
    )


def deep_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the forest with no depth limit and score every labelled packet."""
    split_df, model = _fit(
        spark, folder, ForestTrainer(), ForestHyperparameters(max_depth=None)
    )
    return postprocess_predictions(model.score(split_df)).selectExpr(
        *_SCORED_COLUMNS, "prediction", "confidence"
    )


def forest_depth_curve(
    spark: SparkSession, folder: str, depths: Sequence[int] = (3, 6, 12)
) -> DataFrame:
    """Compute the forest's three-fold macro F1 for each maximum depth, using Spark's ``CrossValidator``."""
    trainer = ForestTrainer(folds=3)
    param_grid = [ForestHyperparameters(max_depth=depth) for depth in depths]
    train_df = stage(
        assign_stratified_folds(_split(spark, folder).where(_IS_TRAIN), trainer.folds)
    )
    cv_model = forest_validator(list(class_sizes(train_df)), param_grid, trainer).fit(
        train_df
    )
    scores = zip(depths, cv_model.avgMetrics, cv_model.stdMetrics, strict=True)
    return create_small_df(
        spark, scores, "max_depth int, mean_f1_macro double, std_f1_macro double"
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the 28 features by their importance in the fitted forest."""
    _, model = _fit(spark, folder, ForestTrainer(), ForestHyperparameters())
    return model.feature_importance(spark)


def svm_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a class-weighted SVM with an RBF kernel and score every labelled packet."""
    split_df, model = _fit(
        spark,
        folder,
        SvmTrainer(probabilities=False),
        SvmHyperparameters(c=100.0, gamma=0.01),
    )
    return model.score(split_df).selectExpr(*_SCORED_COLUMNS, "predicted AS prediction")


def linear_svm_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the SVM with the cheaper linear kernel and score every labelled packet."""
    split_df, model = _fit(
        spark,
        folder,
        SvmTrainer(probabilities=False),
        SvmHyperparameters(c=1.0, gamma=None),
    )
    return model.score(split_df).selectExpr(*_SCORED_COLUMNS, "predicted AS prediction")


def svm_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the RBF-kernel SVM and convert its margins to calibrated class probabilities."""
    split_df, model = _fit(
        spark, folder, SvmTrainer(), SvmHyperparameters(c=100.0, gamma=0.01)
    )
    return postprocess_predictions(model.score(split_df)).selectExpr(
        *_SCORED_COLUMNS, "classes", "probabilities", "prediction", "confidence"
    )


def forest_random_search(
    spark: SparkSession, folder: str, trainer: ForestTrainer = ForestTrainer()
) -> DataFrame:
    """Tune the forest with a cross-validated random search, scored on macro F1."""
    return _build_leaderboard(spark, folder, trainer).drop("criterion")


def svm_grid_search(
    spark: SparkSession, folder: str, trainer: SvmTrainer = SvmTrainer()
) -> DataFrame:
    """Tune the SVM with a cross-validated grid search over C and gamma, scored on macro F1."""
    return _build_leaderboard(spark, folder, replace(trainer, probabilities=False))


def forest_attempts(
    spark: SparkSession, folder: str, trainer: ForestTrainer = ForestTrainer()
) -> DataFrame:
    """Run the forest search with five seeds, select the best model by validation score and evaluate it on the test split."""
    workspace = inputs.create_workspace(spark)
    features_df = stage(training_features(spark, folder))
    with workspace.run_log.start_run(trainer.model_type) as run:
        selection.begin_selection(
            trainer,
            features_df,
            workspace.journal(run.run_id),
            selection.TrainingPlan(),
        )
        return selection.select_model(workspace.journal(run.run_id), run).table(spark)


def resume_training_run(
    spark: SparkSession, folder: str, trainer: Trainer = ForestTrainer()
) -> DataFrame:
    """Simulate a crash during the third of five attempts, resume from storage, and report what each execution did."""
    return recovery.simulate_crash_recovery(
        trainer, stage(training_features(spark, folder)), inputs.create_workspace(spark)
    )


def cross_validate_model(
    spark: SparkSession,
    folder: str,
    trainer: Trainer = ForestTrainer(),
    setting: Hyperparameters = ForestHyperparameters(),
) -> DataFrame:
    """Estimate a classifier's performance and its variability with five-fold cross-validation in capture order."""
    return fold_summary(
        cross_validate(trainer, setting, stage(training_features(spark, folder)))
    )


def model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Register a fitted forest, reload it by name, and check that every packet's prediction and confidence match."""
    split_df, model = _fit(spark, folder, ForestTrainer(), ForestHyperparameters())
    holdout_dfs = (
        split_df.where(f"split = '{split_name}'") for split_name in ("val", "test")
    )
    tags = train.quality_tags(*(selection.evaluate(model, df) for df in holdout_dfs))
    model_name = train.timestamped_name(ForestTrainer.model_type)
    registry = inputs.create_workspace(spark).registry
    registry.import_tables(read_table(spark, folder, "model_registry"))
    registry.register(
        model_name, model, Signature.of(split_df.where(_IS_TRAIN), model.classes), tags
    )

    baseline_df = postprocess_predictions(
        model.score(scoring_features(spark, folder))
    ).selectExpr(
        *FRAME_KEY,
        *FEATURE_COLUMNS,
        "prediction AS fitted_prediction",
        "confidence AS fitted_confidence",
    )
    return postprocess_predictions(
        registry.load(model_name).classifier.score(baseline_df)
    ).selectExpr(
        *FRAME_KEY,
        f"{literal(model_name)} AS model_name",
        "prediction",
        "confidence",
        "prediction = fitted_prediction AND abs(confidence - fitted_confidence) <= 1e-9 AS same_as_fitted",
    )


def train_forest_from_captures(
    spark: SparkSession, folder: str, trainer: Trainer = ForestTrainer()
) -> DataFrame:
    """Train, tune, test and register a random forest, starting from raw captures and the inventory."""
    return _train_from_captures(spark, folder, trainer)


def train_svm_from_captures(
    spark: SparkSession, folder: str, trainer: Trainer = SvmTrainer()
) -> DataFrame:
    """Train, tune, test and register an SVM, starting from raw captures and the inventory."""
    return _train_from_captures(spark, folder, trainer)


def train_from_packet_csv(
    spark: SparkSession, folder: str, trainer: Trainer = ForestTrainer()
) -> DataFrame:
    """Train, tune, cross-validate, test and register a classifier from labelled exports, and return per-class metrics."""
    lines = read_table(spark, folder, "export_lines")
    return train_from_exports(trainer, lines, inputs.create_workspace(spark)).by_class(
        spark
    )


def train_flow_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train, test and register a forest on the labelled flow records, and classify every flow."""
    flows = with_flow_label(
        read_table(spark, folder, "flow_records"),
        inputs.read_flow_mapping(spark, folder),
    )
    result = train_and_classify(flows, inputs.create_workspace(spark))
    selection_result = result.training and result.training.selection
    test_f1 = F.lit(selection_result and selection_result.test.scores.macro_f1)
    passed = F.lit(selection_result and selection_result.passed)
    return result.rows.withColumns(
        {
            "test_f1_macro": test_f1.cast("double"),
            "passed_threshold": passed.cast("boolean"),
        }
    )


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return selection.split_rows(stage(training_features(spark, folder)))


def _fit(
    spark: SparkSession, folder: str, trainer: Trainer, setting: Hyperparameters
) -> tuple[DataFrame, Classifier]:
    split_df = _split(spark, folder)
    return split_df, trainer.fit(split_df.where(_IS_TRAIN), setting, seed=42)


def _build_leaderboard(spark: SparkSession, folder: str, trainer: Trainer) -> DataFrame:
    with inputs.create_workspace(spark).run_log.start_run(trainer.model_type) as run:
        search_result = tune(trainer, _split(spark, folder).where(_IS_TRAIN))
        selection.log_search_results(run, search_result)
    return search_result.leaderboard(spark)


def _train_from_captures(
    spark: SparkSession, folder: str, trainer: Trainer
) -> DataFrame:
    captures = inputs.captures(spark, folder)
    inventory = read_table(spark, folder, "device_inventory")
    return train.train_from_captures(
        trainer, captures, inventory, inputs.create_workspace(spark)
    ).summary(spark)
