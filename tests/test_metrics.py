import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import table
from wirekind.operators import metrics
from wirekind.operators.predictions import postprocess_predictions
from wirekind.sources.tables import create_small_df


def holdout(spark, *rounds: tuple[str, str]):
    """Build validation confusion counts from one (true, predicted) string pair per round, one character per sample."""
    rows = [
        (1, "val", round_no, *pair, 1)
        for round_no, labels in enumerate(rounds, 1)
        for pair in zip(*labels, strict=True)
    ]
    schema = "run_id bigint, phase string, round_no int, label string, predicted string, pairs bigint"
    return create_small_df(spark, rows, schema)


def test_averages_include_classes_missing_from_labels_or_predictions(spark):
    confusion_df = holdout(spark, ("aaaabbbccc", "aaabbbaddd"))
    f1_by_class = dict(
        collect_sorted_rows(
            metrics.class_scores(confusion_df), "class_name", "f1_score"
        )
    )
    assert f1_by_class == pytest.approx({"a": 0.75, "b": 2 / 3, "c": 0, "d": 0})
    summary = metrics.summary_metrics(confusion_df).first()
    actual = (
        summary.macro_f1,
        summary.weighted_f1,
        summary.accuracy,
        summary.min_recall,
    )
    assert actual == pytest.approx((17 / 48, 0.5, 0.5, 0))


def test_quality_gate_passes_score_equal_to_threshold(spark):
    gate_df = metrics.quality_gate(
        holdout(spark, ("aaaaabbbbb", "aaaabbbbba"), ("aaaab", "aaaaa")), ["round_no"]
    )
    expected = [(1, "macro"), (1, "micro"), (1, "weighted"), (2, "micro")]
    assert (
        collect_sorted_rows(gate_df.where("passed"), "round_no", "average") == expected
    )


def test_low_confidence_prediction_becomes_unknown_but_keeps_confidence_and_top_k(
    spark,
):
    rows = [
        ("a", ["a", "b", "c"], probabilities)
        for probabilities in ([0.5, 0.25, 0.25], [0.49, 0.02, 0.49], None)
    ]
    outputs_df = create_small_df(
        spark,
        rows,
        "predicted string, classes array<string>, probabilities array<double>",
    )
    actual = (
        postprocess_predictions(outputs_df, threshold=0.5, top_k=5)
        .select("prediction", "confidence", "topk.label")
        .collect()
    )
    assert actual == [
        ("a", 0.5, ["a", "c", "b"]),
        ("unknown", 0.49, ["c", "a", "b"]),
        ("a", None, None),
    ]
    assert "topk" not in postprocess_predictions(outputs_df).columns
