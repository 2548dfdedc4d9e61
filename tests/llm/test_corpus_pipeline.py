"""Corpus pipeline tests. The injected documents, including their insults and addresses, are synthetic."""

import corpus_pipeline
from tests.llm.corpus import edge_case_rows, random_text, with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from wirekind.llm import queries
from wirekind.scratch import stage
from wirekind.sources.tables import create_small_df

FOOTER = "Sent from my very own telephone"


def run_stages(spark, rows, sf_dir) -> dict:
    docs = create_small_df(spark, rows, "doc_id bigint, text string").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs = with_conflicting_columns(docs).selectExpr(
        "*", "1 AS rejected", "2 AS dropped_lines", "3 AS probabilities"
    )
    results = {"input": docs}
    for name, stage_fn in corpus_pipeline.STAGES:
        docs = results[name] = stage(stage_fn(spark, docs, sf_dir))
    return results


def test_each_stage_transforms_previous_stage_output(spark, tables):
    clean_rows = [
        (doc_id, f"{random_text(100 + doc_id)}\n{FOOTER}") for doc_id in range(8)
    ]
    toxic_rows = [(10, f"{random_text(10)} idiot moron scum loser")]
    duplicate_rows = [
        (20, random_text(20, 900)),
        (21, random_text(20, 900)),
        (22, random_text(20, 901)),
    ]
    pii_rows = [(30, f"{random_text(30)} ann@example.com")]
    results = run_stages(
        spark,
        edge_case_rows() + clean_rows + toxic_rows + duplicate_rows + pii_rows,
        tables,
    )

    def collect_texts(stage_name: str) -> dict:
        return dict(
            collect_sorted_rows(
                results[stage_name].where("doc_id BETWEEN 0 AND 99"), "doc_id", "text"
            )
        )

    assert collect_texts("toxicity") == dict(clean_rows + duplicate_rows + pii_rows)
    assert sum(FOOTER in text for text in collect_texts("line_dedup").values()) == 1
    assert set(collect_texts("line_dedup")) - set(
        collect_texts("simhash_near_dedup")
    ) == {21, 22}
    assert collect_texts("pii") == collect_texts("simhash_near_dedup") | {
        30: f"{random_text(30)} <EMAIL>"
    }
    assert collect_sorted_rows(
        results["packing"].where("start = 0"), "doc_id"
    ) == collect_sorted_rows(results["pii"], "doc_id")
    edge_case_ids = {
        name: collect_sorted_rows(df.where("doc_id < 0 OR doc_id IS NULL"), "doc_id")
        for name, df in results.items()
    }
    assert (
        edge_case_ids["input"]
        == edge_case_ids["toxicity"]
        == edge_case_ids["line_dedup"]
    )
    assert (
        edge_case_ids["simhash_near_dedup"]
        == edge_case_ids["pii"]
        == [(None,), (-8,), (-8,), (-5,), (-4,), (-3,)]
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].dtypes == results["input"].dtypes
        assert (
            results[name]
            .where(
                "NOT n_chars <=> length(text) OR rejected != 1 OR dropped_lines != 2"
            )
            .isEmpty()
        )


def test_multiline_near_duplicates_reduce_to_one_intact_document(spark, tiny_tables):
    body = "\n".join(random_text(seed, 60) for seed in range(40))
    results = run_stages(
        spark,
        [(doc_id, f"{body}\n{random_text(100 + doc_id, 5)}") for doc_id in range(12)],
        tiny_tables,
    )
    assert collect_sorted_rows(results["pii"], "doc_id", "text") == [
        (0, f"{body}\n{random_text(100, 5)}")
    ]
    assert set(collect_sorted_rows(results["packing"], "doc_id")) == {(0,)}


def test_all_stages_handle_empty_input(spark, tiny_tables):
    assert all(df.isEmpty() for df in run_stages(spark, [], tiny_tables).values())


def test_pipeline_excludes_toxic_documents_and_packs_most_others(spark, tables):
    packed_df = (
        corpus_pipeline.run(spark, tables)
        .where("start = 0")
        .selectExpr("doc_id", "1 AS packed")
    )
    classified_df = (
        queries.toxicity_scores(spark, tables)
        .join(packed_df, "doc_id", "left")
        .fillna(0)
    )
    (_, non_toxic_retention), (_, toxic_retention) = collect_sorted_rows(
        classified_df.groupBy("rejected").avg("packed")
    )
    assert non_toxic_retention > 0.8 and toxic_retention == 0
