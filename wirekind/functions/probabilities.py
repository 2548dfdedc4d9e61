"""Expressions over parallel arrays of class names and probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirekind.functions.sql import quoted


def confidence(
    classes: str = "classes", probabilities: str = "probabilities"
) -> Column:
    """Return the highest probability, or null if the array lengths differ or any probability is null or NaN."""
    return F.expr(
        f"CASE WHEN {_valid_probabilities_sql(classes, probabilities)} THEN array_max({quoted(probabilities)}) END"
    )


def argmax_class(classes: str = "classes", scores: str = "probabilities") -> Column:
    """Return the class with the highest score, choosing the first on ties."""
    position = f"array_position({quoted(scores)}, array_max({quoted(scores)}))"
    return F.expr(f"element_at({quoted(classes)}, CAST({position} AS int))")


def top_classes(
    k: int, classes: str = "classes", probabilities: str = "probabilities"
) -> Column:
    """Return the top ``k`` ``(label, prob)`` pairs, higher class index first on ties, or null if ``confidence`` is null."""
    entries = f"transform({quoted(probabilities)}, (p, i) -> named_struct('prob', p, 'index', i))"
    return F.expr(f"""
        CASE WHEN {_valid_probabilities_sql(classes, probabilities)} THEN transform(
            slice(sort_array({entries}, false), 1, {k:d}),
            entry -> named_struct('label', {quoted(classes)}[entry.index], 'prob', entry.prob)
        ) END""")


def _valid_probabilities_sql(classes: str, probabilities: str) -> str:
    classes_sql = quoted(classes)
    probs_sql = quoted(probabilities)
    # array_contains returns null, not false, for an array that contains a null but no NaN.
    return f"array_size({probs_sql}) = array_size({classes_sql}) AND NOT array_contains({probs_sql}, double('NaN'))"
