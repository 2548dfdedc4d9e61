"""Preprocess raw documents into packed training sequences.

    python corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing ``documents.parquet`` and ``labels.parquet``. Each stage takes the Spark
session, the previous stage's output and that directory. All stages but the last preserve the input columns,
regardless of their names. No stage truncates long texts, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirekind.llm import queries
from wirekind.llm.documents import stash_columns, restore_columns
from wirekind.llm.line_templates import drop_recurring_lines
from wirekind.llm.pii import redact_pii
from wirekind.llm.simhash import drop_near_duplicates
from wirekind.scratch import stage_result

# A text is a near-duplicate if recurring lines make up more than this fraction of it.
NEAR_DUPLICATE_THRESHOLD = 0.8


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents.

    Rows are classified independently, so duplicate rows get the same result. Null text is treated as empty.
    """
    classified_df = queries.classify_toxicity(spark, stash_columns(docs), sf_dir)
    return restore_columns(classified_df.where("NOT rejected"))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines matching recurring templates, and documents left blank as a result.

    A text that would lose nearly all its lines is left intact for near-duplicate removal in the next stage, which
    could not match the leftover fragments. Each template is retained in one text; otherwise a heavily duplicated
    text would be removed entirely. Duplicate rows count once and get the same result. Null and blank texts pass
    through unchanged.
    """
    cleaned_df = drop_recurring_lines(
        stash_columns(docs), keep_one=True, max_loss=NEAR_DUPLICATE_THRESHOLD
    )
    return restore_columns(
        cleaned_df.where((F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each group of exact and near-duplicates.

    Identical rows count as duplicates. All null, empty and blank texts form one group.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace email and network addresses and phone, card and account numbers with PII type placeholders.

    No rows are dropped, and null text stays null.
    """
    return restore_columns(redact_pii(stash_columns(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, placing similar documents next to each other.

    Every row is packed. Null or empty text yields only the end-of-text token, and long texts span multiple sequences.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the checkpoint directory and read back by the next stage, so losing
    an executor costs at most one stage's work. Each intermediate table is deleted once the next one is complete.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return queries.read_corpus_table(spark, sf_dir, "documents")
        _, stage_fn = STAGES[num_stages - 1]
        return stage_result(lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
