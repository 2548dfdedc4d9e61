"""Queries that weight, balance and split the labelled packets."""

from pyspark.sql import DataFrame, SparkSession

from wirekind.operators import classes, sampling
from wirekind.operators.labeling import label_packets
from wirekind.plans import inputs
from wirekind.schema import FRAME_KEY
from wirekind.scratch import stage

_KEY_AND_LABEL = (*FRAME_KEY, "label")


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the labelled packets per class, smallest class first."""
    return classes.class_distribution(_labels(spark, folder))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each labelled packet so that every class contributes equally to training."""
    return classes.with_class_weights(stage(_labels(spark, folder))).selectExpr(
        *_KEY_AND_LABEL, "weight"
    )


def balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically undersample large classes to exactly twice the size of the smallest class."""
    result = sampling.balance_classes(stage(_labels(spark, folder)))
    return result.rows.selectExpr(*_KEY_AND_LABEL, "class_size", "class_cap", "kept")


def balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many rows each balancing method drops, per class and in total."""
    return classes.balance_report(_labels(spark, folder))


def seeded_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled packet a position in a reproducible random order."""
    return sampling.with_shuffle_position(_labels(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split the labelled packets 70/15/15, stratified with exact counts per class."""
    split_df = sampling.stratified_split(stage(_labels(spark, folder)))
    return split_df.selectExpr(
        *_KEY_AND_LABEL, "split", "class_train", "class_val", "class_test"
    )


def shuffled_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split the labelled packets 70/15/15 without stratification."""
    return sampling.shuffled_split(stage(_labels(spark, folder)))


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled packets 70/15/15 in capture order."""
    return sampling.ordered_split(stage(_labels(spark, folder)))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the labelled packets to five folds, stratified by class."""
    return sampling.assign_stratified_folds(stage(_labels(spark, folder)))


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    labelled_df = label_packets(
        inputs.read_raw_frames(spark, folder), inputs.read_packet_mapping(spark, folder)
    )
    return labelled_df.selectExpr(*_KEY_AND_LABEL).distinct()
