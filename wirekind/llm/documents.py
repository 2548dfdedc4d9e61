"""Shared helpers for the document operators."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def id_and_text_columns() -> list[Column]:
    return [F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stash_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and save the input row in an ``original`` struct with its text hashed."""
    return docs.select(
        "doc_id",
        "text",
        F.struct("*").withField("text", F.xxhash64("text")).alias("original"),
    )


def restore_columns(df: DataFrame) -> DataFrame:
    """Restore the columns saved by ``stash_columns``, keeping the current text. Update ``n_chars`` if it changed."""
    original = F.col("original")
    columns = []
    for field in df.schema["original"].dataType:
        value = F.col("text") if field.name.lower() == "text" else original[field.name]
        if field.name.lower() == "n_chars":
            is_unchanged = original["text"] == F.xxhash64("text")
            value = F.when(is_unchanged, value).otherwise(
                F.length("text").cast(field.dataType)
            )
        columns.append(value.alias(field.name))
    return df.select(*columns)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
