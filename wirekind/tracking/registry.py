"""Model registry with one row per model (with a null version) and one row per model version."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row

from wirekind.errors import ModelNotFoundError
from wirekind.functions.sql import exprs, literal, named_exprs
from wirekind.functions.text import tags_as_json
from wirekind.models.base import Classifier
from wirekind.models.stored_forest import load_forest
from wirekind.operators.joins import join_lookup
from wirekind.sources.store import Table, TableStore, retry_on_conflict
from wirekind.sources.tables import SCHEMAS, create_small_df

PRODUCTION = "Production"

_IS_NUMERIC_VERSION = r"model_version RLIKE r'\A[0-9]{1,18}\z'"

# The version with the highest sort key is loaded.
_VERSION_SORT_KEY = f"struct(stage <=> '{PRODUCTION}' AS in_production, try_cast(model_version AS bigint), model_version)"

# ``artifact`` is the directory of a model trained by this project. Imported versions have no artifact, but may have
# rows in the trees table.
_ENTRIES = Table(
    "entries",
    ("model_name", "model_version"),
    schema=f"{SCHEMAS['model_registry']}, artifact string",
)
_TREES = Table("trees", schema=SCHEMAS["forest_trees"])


@dataclass(frozen=True)
class RegisteredModel:
    name: str
    version: str
    stage: str
    classifier: Classifier


def list_model_names(entries_df: DataFrame) -> DataFrame:
    return entries_df.select("model_name").distinct().orderBy("model_name")


def build_catalog(entries_df: DataFrame) -> DataFrame:
    """Return one row per model version and one per model without versions, with tags serialized as JSON."""
    tagged_df = entries_df.withColumn("tags", tags_as_json("tags"))
    models_df = tagged_df.groupBy("model_name").agg(
        *exprs(
            "max(if(model_version IS NULL, tags, NULL)) AS model_tags",
            "count(model_version) AS versions",
        )
    )
    return (
        join_lookup(tagged_df, models_df, ["model_name"])
        .where("model_version IS NOT NULL OR versions = 0")
        .selectExpr(
            "model_name AS model",
            "coalesce(model_version, '') AS version",
            "if(versions = 0, '', coalesce(nullif(stage, ''), 'None')) AS stage",
            "coalesce(model_tags, '{}') AS model_tags",
            "if(versions = 0, '{}', tags) AS version_tags",
        )
    )


def resolve_versions(entries_df: DataFrame) -> DataFrame:
    """Select the version to load for each model: the highest in Production, falling back to the highest overall."""
    return (
        entries_df.groupBy("model_name")
        .agg(
            *exprs(
                f"max(if({_IS_NUMERIC_VERSION}, {_VERSION_SORT_KEY}, NULL)) AS winner"
            )
        )
        .selectExpr(
            "model_name",
            "winner.model_version",
            "CASE WHEN winner IS NULL THEN 'none' WHEN winner.in_production THEN 'production' ELSE 'highest' END"
            " AS chosen_by",
            f"concat('models:/', model_name, '/', if(winner.in_production, '{PRODUCTION}', winner.model_version))"
            " AS model_uri",
        )
    )


def find_version(
    entries_df: DataFrame,
    name: str,
    stage: str | None = None,
    version: str | None = None,
) -> Row:
    """Return the entry ``resolve_versions`` would select for a model, optionally filtering by stage or version."""
    filters = {"model_name": name, "stage": stage, "model_version": version}
    predicate = " AND ".join(
        f"{column} = {literal(value)}"
        for column, value in filters.items()
        if value is not None
    )
    entry = (
        entries_df.where(f"{predicate} AND {_IS_NUMERIC_VERSION}")
        .orderBy(*exprs(_VERSION_SORT_KEY), ascending=False)
        .first()
    )
    if entry is None:
        raise ModelNotFoundError(f"The registry has no version where {predicate}.")
    return entry
