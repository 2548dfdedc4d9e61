import pandas as pd
import pytest

from tests.support.compare import macro_f1, collect_sorted_rows, run_sql
from wirekind.errors import InputError
from wirekind.jobs.train_flows import FLOW_FEATURES, train_from_flow_files
from wirekind.operators.sampling import SplitFractions


@pytest.mark.query("train_flow_classifier", "sf0.1")
def test_trains_on_balanced_sample_and_scores_all_flows(result, data_root):
    join_keys = ["flow_file", "line_no"]
    data_dir = data_root / "sf0.1"
    flows = pd.read_parquet(data_dir / "flow_records.parquet").merge(
        result.to_pandas(), "outer", join_keys, validate="1:1"
    )
    expected_labels = (
        run_sql("label_flows", data_dir).to_pandas().set_index(join_keys).klasa_urzadzen
    )
    assert (
        flows.dropna(subset="label").set_index(join_keys).label.to_dict()
        == expected_labels.to_dict()
    )

    class_counts = expected_labels.value_counts()
    balanced_flows = flows[flows.kept]
    test_flows = flows[flows.split == "test"]
    assert (
        balanced_flows.label.value_counts().to_dict()
        == class_counts.clip(upper=2 * class_counts.min()).to_dict()
    )
    assert tuple(
        balanced_flows.split.value_counts()[["train", "test", "val"]]
    ) == SplitFractions().sizes(len(balanced_flows))
    assert flows.split.count() == len(balanced_flows) and set(flows.prediction) <= set(
        balanced_flows.label
    )
    assert (
        flows.groupby(list(FLOW_FEATURES), dropna=False).confidence.nunique().max() == 1
    )
    assert (
        flows.test_f1_macro.unique() == pytest.approx([macro_f1(test_flows)])
        and macro_f1(test_flows) >= 0.6
    )
    assert set(flows.passed_threshold) == {macro_f1(test_flows) >= 0.8}


def test_skips_training_with_too_few_flows_and_rejects_missing_label_column(
    spark, tmp_path, caplog
):
    (tmp_path / "flows.csv").write_text("rate,kind\n1,plug\n2,\n")
    paths = str(tmp_path / "flows.csv"), str(tmp_path / "w")
    result = train_from_flow_files(spark, *paths, "kind", features=["rate"])
    assert collect_sorted_rows(result.rows.drop("flow_file")) == [
        (2, "plug", True, *[None] * 3),
        (3, None, False, *[None] * 3),
    ]
    assert (
        result.training is None
        and "Nothing was trained" in caplog.text
        and not (tmp_path / "w").exists()
    )
    with pytest.raises(InputError, match="klasa_urzadzen"):
        train_from_flow_files(spark, *paths, features=["rate"])
