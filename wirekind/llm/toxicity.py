"""Toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model whose inputs are the text features and the predicted probabilities of
the preceding categories. Training uses out-of-fold predictions for those probabilities, so later models learn how
reliable earlier ones are on unseen texts.

Binary features indicate whether a hashed word occurs at least once, twice or three times. The same features for word
prefixes let a model generalize to inflected forms. Counts are not normalized by length, so an insult has the same
weight in long and short texts. Additional style features cover uppercase words, symbols, repetition and text length.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirekind.functions.sql import quoted
from wirekind.llm import arrays
from wirekind.llm.documents import sanitize_text
from wirekind.llm.logistic import SparseBinaryMatrix, fit_logistic, sigmoid
from wirekind.sources.paths import SharedPath

# Limits on the row count and total text size of the training sample drawn from the labelled documents.
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 32 << 20

NUM_FOLDS = 3
DECISION_THRESHOLD = 0.5

STEM_LENGTHS = (3, 4, 5, 7)
COUNT_THRESHOLDS = (1, 2, 3)
STYLE_RATIO_THRESHOLDS = (0.05, 0.1, 0.2, 0.4, 0.8)
STYLE_LENGTH_THRESHOLDS = (4, 8, 16, 32, 64)

# Default limit on the number of features per category model. The most informative ones are selected.
MAX_FEATURES = 512
L1_PENALTY = 0.05
L2_PENALTY = 0.2


@dataclass(frozen=True)
class CategoryModel:
    """Logistic model for one category. ``earlier`` holds the weights for the preceding categories' probabilities."""

    category: str
    bias: float
    earlier: list[float]
    features: list[int]
    weights: list[float]


@dataclass(frozen=True)
class ClassifierChain:
    links: list[CategoryModel]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one column per category. ``texts`` must not contain nulls."""
        vocabulary = np.unique(
            np.array(
                [feature for model in self.links for feature in model.features],
                np.uint32,
            )
        )
        rows, features = extract_text_features(texts, vocabulary).T
        columns = np.searchsorted(vocabulary, features)
        probabilities = np.empty((len(texts), 0))
        for model in self.links:
            weights = np.zeros(len(vocabulary))
            weights[np.searchsorted(vocabulary, model.features)] = model.weights
            margins = (
                model.bias
                + probabilities @ model.earlier
                + np.bincount(rows, weights[columns], len(texts))
            )
            probabilities = np.column_stack([probabilities, sigmoid(margins)])
        return probabilities

    def transform(
        self,
        docs: DataFrame,
        reject: Sequence[str] = (),
        threshold: float = DECISION_THRESHOLD,
    ) -> DataFrame:
        """Add a ``probabilities`` struct with one field per category and a ``rejected`` flag.

        A row is rejected if any category in ``reject`` (default: all) exceeds ``threshold``. Rows are scored
        independently on their full text, without a shuffle, and null text is treated as empty. Existing columns with
        these two names are overwritten, other columns are kept, and empty input gives empty output.
        """
        categories = [model.category for model in self.links]

        @F.arrow_udf(", ".join(f"{quoted(name)} double" for name in categories))
        def predict(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(list(self.predict(texts).T), categories)

        # Mark the UDF nondeterministic so that a downstream filter does not make Spark score every text twice.
        scored_df = docs.withColumn(
            "probabilities", predict.asNondeterministic()(sanitize_text())
        )
        reject_probabilities = F.array(
            *[F.col("probabilities")[name] for name in reject or categories]
        )
        return scored_df.withColumn(
            "rejected", F.array_max(reject_probabilities) > threshold
        )

    def save(self, spark: SparkSession, path: str) -> None:
        SharedPath(spark, path).write_json([asdict(model) for model in self.links])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassifierChain":
        return cls(
            [CategoryModel(**fields) for fields in SharedPath(spark, path).read_json()]
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    num_folds: int = NUM_FOLDS,
    max_features: int | None = MAX_FEATURES,
) -> ClassifierChain:
    """Train a chain over ``categories`` in order. Each names a 0/1 column of ``labels``, keyed by ``doc_id``.

    Untruncated texts are sampled by hash, up to ``max_rows`` and ``max_bytes``. Identical texts are deduplicated and
    count as positive if any of their labels is positive. A null label excludes a text from that category only, and a
    category with no positive examples is never predicted. Each model selects at most ``max_features`` of the sample's
    features; with None, only regularization limits their number.
    """
    label_aggs = [
        F.max((F.col(quoted(name)).cast("double") > 0).cast("int"))
        for name in categories
    ]
    target_cols = [f"target_{index}" for index in range(len(categories))]
    doc_labels_df = (
        labels.groupBy("doc_id").agg(*label_aggs).toDF("doc_id", *target_cols)
    )
    texts_df = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "lot", F.xxhash64("text")
    )
    # Downsample to a few times the sample size first, or every partition would send a full sample to a single task.
    sample_modulus = doc_labels_df.count() // (4 * max_rows) + 1
    sampled_labels_df = (
        texts_df.select("doc_id", "lot", F.octet_length("text").alias("bytes"))
        .where(
            (F.col("bytes") <= max_bytes) & (F.pmod("lot", F.lit(sample_modulus)) == 0)
        )
        .join(doc_labels_df, "doc_id")
        .groupBy("lot", "bytes")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *[F.max(target).alias(target) for target in target_cols],
        )
        .orderBy("lot")
        .limit(max_rows)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("lot")))
        .where(F.col("bytes") <= max_bytes)
    )
    sample = (
        texts_df.join(F.broadcast(sampled_labels_df), ["doc_id", "lot"])
        .select("lot", "text", *target_cols)
        .distinct()
    )
    sample = sample.toArrow().sort_by("lot")
    targets = np.column_stack(
        [sample[target].fill_null(-1).to_numpy() for target in target_cols]
    )
    return fit_chain(
        sample["text"].combine_chunks(), targets, categories, num_folds, max_features
    )


def fit_chain(
    texts: pa.Array,
    targets: np.ndarray,
    categories: Sequence[str],
    num_folds: int = NUM_FOLDS,
    max_features: int | None = MAX_FEATURES,
) -> ClassifierChain:
    """Fit a chain on ``targets``, one column per category with 1, 0 or -1 (unlabelled). Rows must be in random order."""
    if num_folds < 2:
        raise ValueError("Out-of-fold predictions need at least two folds.")
    vocabulary, presence = _build_presence_matrix(texts)
    fold_ids = np.arange(len(texts)) % num_folds
    feature_limit = max_features or len(vocabulary)
    dense, models = np.ones((len(texts), 1)), []
    for category, target in zip(categories, targets.T, strict=True):

        def fit(train_mask: np.ndarray):
            return fit_logistic(
                presence,
                dense,
                target,
                train_mask & (target >= 0),
                feature_limit,
                L1_PENALTY,
                L2_PENALTY,
            )

        full_fit = fit(np.full(len(texts), True))
        bias, *chain_weights = full_fit.dense_weights.tolist()
        models.append(
            CategoryModel(
                category,
                bias,
                chain_weights,
                vocabulary[full_fit.columns].tolist(),
                full_fit.weights.tolist(),
            )
        )
        if len(models) < len(categories):
            margins = np.choose(
                fold_ids, [fit(fold_ids != fold).margins for fold in range(num_folds)]
            )
            dense = np.column_stack([dense, sigmoid(margins)])
    return ClassifierChain(models)


def extract_text_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> np.ndarray:
    """Return distinct (text index, feature) pairs sorted by feature, optionally restricted to ``vocabulary``.

    A feature is a 30-bit hash followed by two bits that identify which of the ``COUNT_THRESHOLDS`` is reached.
    """
    packed = [np.empty(0, "<u8")]
    for chunk_slice in arrays.slice_by_bytes(
        texts, arrays.CHUNK_BYTES if vocabulary is not None else 1 << 20
    ):
        words = arrays.split_words(texts[chunk_slice])
        hashes = _hash_words(
            words.vocabulary, None if vocabulary is None else vocabulary >> 2
        )
        term_hashes, offsets = arrays.unpack_segments(
            hashes.take(words.codes), np.uint32
        )
        style_text_ids, style_features = np.nonzero(_extract_style_features(words))
        text_ids = np.append(arrays.segment_ids(offsets[words.offsets]), style_text_ids)
        keys, counts = np.unique(
            text_ids << 30 | np.append(term_hashes, style_features), return_counts=True
        )
        pairs = np.concatenate(
            [
                keys[counts >= min_count] << 2 | level
                for level, min_count in enumerate(COUNT_THRESHOLDS)
            ]
        )
        if vocabulary is not None:
            pairs = pairs[np.isin(pairs.astype(np.uint32), vocabulary)]
        packed.append((pairs << 32 | (pairs >> 32) + chunk_slice.start).astype("<u8"))
    packed = np.concatenate(packed)
    packed.sort()
    return packed.view("<u4").reshape(-1, 2)


def _hash_words(words: pa.Array, allowed_hashes: np.ndarray | None) -> pa.Array:
    """Return packed term and stem hashes per whitespace-delimited word. Punctuation may split a word into terms."""
    terms = arrays.split_words(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", " ")
    )
    forms = [
        terms.vocabulary,
        *(
            pc.utf8_slice_codeunits(terms.vocabulary, 0, length)
            for length in STEM_LENGTHS
        ),
    ]
    hashes = (
        np.column_stack(
            [arrays.hash_strings(form) + salt for salt, form in enumerate(forms)]
        )
        % 2**30
    )
    # Only keep stems that are strictly shorter than the term.
    keep_mask = pc.utf8_length(terms.vocabulary).to_numpy()[:, None] > (
        0,
        *STEM_LENGTHS,
    )
    if allowed_hashes is not None:
        keep_mask &= np.isin(hashes, allowed_hashes)
    offsets = arrays.lengths_to_offsets(keep_mask.sum(axis=1)[terms.codes])[
        terms.offsets
    ]
    return arrays.pack_segments(
        hashes[terms.codes][keep_mask[terms.codes]].astype(np.uint32), offsets
    )


def _extract_style_features(words: arrays.TokenizedTexts) -> np.ndarray:
    """Return threshold flags for each text's ratios of uppercase, symbolic and repeated words, and its word count."""
    text_ids = arrays.segment_ids(words.offsets)
    lengths = np.diff(words.offsets)
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    has_symbol = pc.match_substring_regex(
        words.vocabulary, r"[^\pL\pM\pN.,'-]"
    ).to_numpy(zero_copy_only=False)
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(text_ids, prepend=-1) == 0
    )
    ratio_flags = [
        np.bincount(text_ids, mask, len(lengths))[:, None]
        > np.outer(lengths, STYLE_RATIO_THRESHOLDS)
        for mask in (is_upper[words.codes], has_symbol[words.codes], is_repeat)
    ]
    return np.hstack([*ratio_flags, lengths[:, None] < STYLE_LENGTH_THRESHOLDS])


def _build_presence_matrix(texts: pa.Array) -> tuple[np.ndarray, SparseBinaryMatrix]:
    """Return the features that occur in at least two texts and their binary text-by-feature matrix."""
    rows, features = extract_text_features(texts).T
    pa.default_memory_pool().release_unused()
    feature_offsets = arrays.run_offsets(features)
    doc_freqs = np.diff(feature_offsets)
    columns = arrays.segment_ids(arrays.lengths_to_offsets(doc_freqs[doc_freqs > 1]))
    vocabulary = features[feature_offsets[:-1][doc_freqs > 1]]
    return vocabulary, SparseBinaryMatrix(
        rows[np.repeat(doc_freqs > 1, doc_freqs)],
        columns,
        (len(texts), len(vocabulary)),
    )
