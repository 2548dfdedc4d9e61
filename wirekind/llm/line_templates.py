"""Drop lines whose template recurs across documents, using a fixed-depth parse tree as in log template mining.

    token count -> first token -> second token -> templates

Tokens that look like values (numbers, addresses, links) are masked first. Each line is then assigned to a leaf by
its token count and leading tokens, and its remaining tokens are split into up to six fields. Lines in a leaf share a
template if the number of differing fields is within a length-based limit: zero for up to three tokens, one for up to
seven, and so on, capped at ``max_variables``. The differing fields are the template's variables.

A sequential log parser would compare each line with the templates seen so far in its leaf. Here each line emits
all of its candidate templates (at most twenty) and Spark counts them. The result is independent of line order,
and even very large leaves are distributed across the cluster.

A line's exact text is its most specific template. Exact matches rarely occur by chance, so they can use a lower threshold.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirekind.llm import arrays
from wirekind.llm.documents import unique_column_name, sanitize_text
from wirekind.llm.staging import stage_bulk
from wirekind.operators.execution import repartition_if_small
from wirekind.operators.joins import salted_join
from wirekind.scratch import stage_result

# A template is recurring if it appears in at least this many distinct texts.
DEFAULT_MIN_DOCUMENTS = 5

# Shorter lines, such as headings and greetings, are exempt from verbatim deduplication.
MIN_VERBATIM_TOKENS = 4

LEADING_TOKENS = 2
NUM_FIELDS = 6
TOKENS_PER_VARIABLE = 4

# Default cap on variable fields per template, regardless of line length.
MAX_VARIABLES = 2

WILDCARD = "<*>"

# Tokens treated as values regardless of corpus frequency: anything with a digit, email addresses, handles and URLs.
VALUE_PATTERN = r"[0-9@]|://|^www\."

_LINE_KEY = ["id_hash", "text_hash", "line_no"]
_PARSED_LINES_SCHEMA = "id_hash long, text_hash long, line_no int, leaf long, fields array<long>, variables int, wording long"


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = DEFAULT_MIN_DOCUMENTS,
    keep_one: bool = False,
    max_variables: int | None = MAX_VARIABLES,
    max_loss: float | None = None,
    min_verbatim: int | None = None,
) -> DataFrame:
    """Return all rows of ``docs``, with lines matching a recurring template moved from ``text`` to ``dropped_lines``.

    Lines are split on line feeds. Blank lines are always kept, a null text stays null, and a text that loses every
    line becomes empty. Identical texts count as one document and get the same result regardless of id, so neither
    duplicate documents nor repeats within a document make a line recurring. With ``keep_one``, each template is kept
    in the text with the lowest hash, so a text with many near-duplicates is not removed from the corpus entirely.

    A line with at least four tokens, including a word, is also dropped if it appears verbatim in ``min_verbatim``
    texts. Such lines are quotations rather than boilerplate, so they are always kept in the text with the lowest hash.

    If ``max_variables`` is None, only line length limits the number of variable fields. A text is left unchanged if it
    would lose multiple lines totaling more than the fraction ``max_loss`` of its bytes, but not all of its content,
    since that indicates a near-duplicate rather than boilerplate. An existing ``dropped_lines`` column is overwritten
    and all other columns are preserved. Empty input yields empty output.
    """
    _validate_thresholds(min_documents, min_verbatim)

    def find_lines_to_drop() -> DataFrame:
        lines = _stage_parsed_lines(docs, max_variables)
        matches = _find_recurring_lines(lines, min_documents, max_variables)
        if keep_one:
            matches = matches.where("text_hash != first_text")
        if min_verbatim is not None:
            matches = matches.select(*_LINE_KEY).union(
                _find_verbatim_duplicates(lines, min_verbatim)
            )
        return matches.groupBy(F.struct("id_hash", "text_hash").alias(key_col)).agg(
            F.collect_set("line_no").alias(dropped_col)
        )

    def select_lines(get_indices: Callable[[Column], Column]) -> Column:
        """Select lines by index from texts with dropped lines. Binding the split to a lambda argument evaluates it only once."""
        wrapped_lines = F.array(
            F.when(F.col(dropped_col).isNotNull(), F.split(sanitize_text(), "\n"))
        )
        return F.transform(
            wrapped_lines,
            lambda lines: F.transform(
                get_indices(lines), lambda index: F.get(lines, index)
            ),
        )[0]

    key_col = unique_column_name(docs, "row_key")
    dropped_col = unique_column_name(docs, "gone")
    flagged_docs = docs.withColumn(key_col, F.struct(*_row_hashes())).join(
        stage_result(find_lines_to_drop), key_col, "left"
    )
    remaining_lines = select_lines(
        lambda lines: F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_col
        )
    )
    if max_loss is not None:
        remaining_text = F.array_join(remaining_lines, "\n")
        exceeds_max_loss = (F.size(dropped_col) > 1) & (
            F.octet_length(remaining_text) < (1 - max_loss) * F.octet_length("text")
        )
        flagged_docs = flagged_docs.withColumn(
            dropped_col,
            F.when(
                ~(exceeds_max_loss & remaining_text.rlike(r"\S")), F.col(dropped_col)
            ),
        )
    output_columns = {
        "text": F.coalesce(F.array_join(remaining_lines, "\n"), "text"),
        "dropped_lines": F.coalesce(
            select_lines(lambda lines: F.sort_array(dropped_col)), F.array()
        ),
    }
    return flagged_docs.withColumns(output_columns).drop(key_col, dropped_col)


def find_recurring_templates(
    docs: DataFrame,
    min_documents: int = DEFAULT_MIN_DOCUMENTS,
    max_variables: int | None = MAX_VARIABLES,
) -> DataFrame:
    """Return each recurring ``template``, with ``<*>`` for variable tokens, and its ``documents`` count."""
    _validate_thresholds(min_documents)
    matches = stage_result(
        lambda: _find_recurring_lines(
            _stage_parsed_lines(docs, max_variables), min_documents, max_variables
        )
    )
    lines = docs.select(
        *_row_hashes(),
        F.posexplode(F.split(sanitize_text(), "\n")).alias("line_no", "line"),
    )
    variants = (
        lines.join(matches, _LINE_KEY)
        .select("template", "documents", "line")
        .distinct()
    )
    tokens = F.posexplode(F.regexp_extract_all("line", F.lit(r"[^ \t-\r]+"), 0)).alias(
        "position", "token"
    )
    token_or_wildcard = F.when(
        F.min("token") == F.max("token"), F.min("token")
    ).otherwise(WILDCARD)
    return (
        variants.select("template", "documents", tokens)
        .groupBy("template", "documents", "position")
        .agg(token_or_wildcard.alias("token"))
        .groupBy("template", "documents")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "token"))).alias("tokens")
        )
        .groupBy(F.array_join("tokens.token", " ").alias("template"))
        .agg(F.max("documents").alias("documents"))
    )


def _validate_thresholds(*thresholds: int | None) -> None:
    if any(threshold is not None and threshold < 2 for threshold in thresholds):
        raise ValueError("min_documents and min_verbatim must be at least 2.")


def _row_hashes() -> list[Column]:
    """Return the row key columns. The id is included so that duplicate texts do not create a hot key."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _variable_limit(max_variables: int | None) -> int:
    return NUM_FIELDS if max_variables is None else min(max_variables, NUM_FIELDS)


def _stage_parsed_lines(docs: DataFrame, max_variables: int | None) -> DataFrame:
    texts = repartition_if_small(
        docs.select(*_row_hashes(), sanitize_text().alias("text")), docs, "id_hash"
    )
    return stage_bulk(
        texts.mapInArrow(
            partial(_parse_lines, _variable_limit(max_variables)), _PARSED_LINES_SCHEMA
        )
    )


def _filter_recurring_templates(
    lines: DataFrame, templates: Column, min_documents: int
) -> DataFrame:
    """Return templates found in at least ``min_documents`` distinct texts, with the text count and lowest text hash."""
    return (
        lines.select(templates, "text_hash")
        .distinct()
        .groupBy("template")
        .agg(F.count("*").alias("documents"), F.min("text_hash").alias("first_text"))
        .where(F.col("documents") >= min_documents)
    )


def _find_verbatim_duplicates(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the keys of lines that recur verbatim, excluding occurrences in the text with the lowest hash."""
    candidates = lines.where("wording IS NOT NULL").select(
        *_LINE_KEY, F.col("wording").alias("template")
    )
    recurring = stage_bulk(
        _filter_recurring_templates(candidates, F.col("template"), min_documents).drop(
            "documents"
        )
    )
    return (
        salted_join(candidates, recurring, ["template"])
        .where("text_hash != first_text")
        .select(*_LINE_KEY)
    )


def _find_recurring_lines(
    lines: DataFrame, min_documents: int, max_variables: int | None
) -> DataFrame:
    """Return lines matching recurring templates, with the most frequent match and the lowest text hash of any match."""
    # Prune leaves with too few lines to contain a recurring template. This eliminates most lines of prose.
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .where(F.col("count") >= min_documents)
        .select("leaf")
    )
    lines = salted_join(lines.drop("wording"), frequent_leaves, ["leaf"], "left_semi")
    lines = stage_bulk(lines.withColumn("form", F.xxhash64("leaf", "fields")))
    templates = F.explode(
        _candidate_template_hashes(_variable_limit(max_variables))
    ).alias("template")
    recurring = _filter_recurring_templates(lines, templates, min_documents)

    # Lines that are identical after masking share a ``form`` and the same templates, so deduplicate before the join.
    forms = stage_bulk(lines.drop(*_LINE_KEY).distinct()).select("form", templates)
    best_matches = (
        salted_join(forms, stage_bulk(recurring), ["template"])
        .groupBy("form")
        .agg(
            F.max(F.struct("documents", "template")).alias("widest"),
            F.min("first_text").alias("first_text"),
        )
    )
    return salted_join(
        lines.select(*_LINE_KEY, "form"),
        best_matches.select("form", "widest.*", "first_text"),
        ["form"],
    )


def _candidate_template_hashes(max_variables: int) -> Column:
    """Return an array with one hash of the leaf and constant fields per combination of variable fields."""

    def hash_combinations(num_variables: int) -> Column:
        constant_field_sets = combinations(
            [f"fields[{field}]" for field in range(NUM_FIELDS)],
            NUM_FIELDS - num_variables,
        )
        return F.array(
            *[
                F.expr(f"xxhash64({', '.join(['leaf', *fields])})")
                for fields in constant_field_sets
            ]
        )

    templates = hash_combinations(0)
    for num_variables in range(1, max_variables + 1):
        templates = F.when(
            F.col("variables") == num_variables, hash_combinations(num_variables)
        ).otherwise(templates)
    return templates


def _parse_lines(
    max_variables: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the leaf, field and verbatim hashes of each non-blank line."""
    for chunk in arrays.chunks(batches, "text"):
        lines = pc.split_pattern(chunk["text"], "\n")
        line_offsets = lines.offsets.to_numpy()
        words = arrays.split_words(lines.flatten())
        token_counts = np.diff(words.offsets)
        token_hashes, (is_masked, has_word) = arrays.hash_strings(words.vocabulary)[
            words.codes
        ], _compute_token_masks(words)
        positions = arrays.segment_positions(words.offsets).view(np.uint64)
        verbatim_hashes = np.diff(
            arrays.prefix_sums(arrays.mix64(token_hashes + positions))[words.offsets]
        )

        hash_sums = arrays.prefix_sums(
            arrays.mix64(np.where(is_masked, 0, token_hashes) + positions)
        )
        num_leading = np.minimum(token_counts, LEADING_TOKENS)
        field_offsets = (words.offsets[:-1] + num_leading)[:, None] + np.outer(
            token_counts - num_leading, np.arange(NUM_FIELDS + 1)
        ) // NUM_FIELDS
        leaf_hashes = (
            hash_sums[field_offsets[:, 0]]
            - hash_sums[words.offsets[:-1]]
            + arrays.mix64(token_counts)
        )
        field_hashes = np.diff(hash_sums[field_offsets]).view(np.int64)

        doc_indices = arrays.segment_ids(line_offsets)
        parsed = {
            "id_hash": chunk["id_hash"].take(doc_indices),
            "text_hash": chunk["text_hash"].take(doc_indices),
            "line_no": arrays.segment_positions(line_offsets).astype(np.int32),
            "leaf": leaf_hashes.view(np.int64),
            "fields": pa.FixedSizeListArray.from_arrays(
                field_hashes.ravel(), NUM_FIELDS
            ).cast(pa.list_(pa.int64())),
            "variables": (
                np.minimum(token_counts // TOKENS_PER_VARIABLE, max_variables)
                * has_word
            ).astype(np.int32),
            "wording": pa.array(
                verbatim_hashes.view(np.int64),
                mask=(token_counts < MIN_VERBATIM_TOKENS) | ~has_word,
            ),
        }
        yield pa.record_batch(parsed).filter(token_counts > 0)


def _compute_token_masks(words: arrays.TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean arrays indicating which tokens are masked as values and which lines contain a word.

    A line with no words, such as a row of numbers, would become all wildcards, so it is compared unmasked.
    """
    is_value, has_letter = (
        pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        for pattern in (VALUE_PATTERN, r"\pL")
    )
    has_word = (
        np.diff(
            arrays.prefix_sums((has_letter & ~is_value)[words.codes])[words.offsets]
        )
        > 0
    )
    return is_value[words.codes] & np.repeat(has_word, np.diff(words.offsets)), has_word
