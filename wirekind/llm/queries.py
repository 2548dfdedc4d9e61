"""Named queries, each applying one operator to a full table from a directory of Parquet tables.

Large outputs, such as token ids, are reported as digests so that runs can be compared cheaply.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirekind.llm import bpe, pii, simhash, streaming_bpe, toxicity
from wirekind.llm.documents import resolve_tokenizer_path
from wirekind.llm.embedding_dedup import find_near_duplicate_vectors
from wirekind.llm.language_model import score_corpus
from wirekind.llm.line_templates import drop_recurring_lines
from wirekind.llm.main_text import extract_main_text
from wirekind.llm.merge_list import MergeList
from wirekind.llm.neighbours import OneBitIndex
from wirekind.llm.packing import pack_into_sequences
from wirekind.llm.vector_codes import compress_vectors
from wirekind.operators.joins import join_lookup

BYTE_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Use every 20th vector as a query and retrieve its 20 nearest neighbours.
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20

# One in every HOLDOUT_MODULUS documents is held out from language model training.
HOLDOUT_MODULUS = 10


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [detector.kind for detector in pii.BASE_DETECTORS]
    return pii.with_pii_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and whether it is rejected as toxic."""
    return classify_toxicity(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    ).select(
        "doc_id",
        F.col("probabilities.junk").alias("junk_probability"),
        F.col("probabilities.toxic").alias("toxic_probability"),
        "rejected",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY_FILE))
    return bpe.decode(
        bpe.encode(read_corpus_table(spark, data_dir, "documents"), ranks), ranks
    ).selectExpr(
        "doc_id",
        "octet_length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k neighbours by inner product, using a fixed sample of the embeddings as queries."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), NUM_NEIGHBOURS
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is the group's representative."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose templates recur across the corpus or that are retained verbatim in another document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_recurring_lines(docs, min_verbatim=2)
    return cleaned.select(
        "doc_id",
        "text",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        "dropped_lines",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on all but the holdout set."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    scores = score_corpus(
        read_corpus_table(spark, data_dir, "documents"), ~is_held_out
    ).scores
    return scores.selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def streamed_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's streaming BPE token count and digests of its token ids and decoded text."""
    merges = MergeList.read(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    encoded = streaming_bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), merges
    ).selectExpr(
        "*",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
    )
    decoded = streaming_bpe.decode(encoded, merges)
    return decoded.selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code, its quantization error, its label's total error and a codebook digest."""
    compressed = compress_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), "label"
    )
    digest = F.lit(None).cast("string")
    for dimension, quantizer in compressed.quantizers.items():
        codebook_bytes = ",".join(
            map(str, quantizer.codebooks.ravel().tolist())
        ).encode()
        digest = F.when(
            F.col("dimension") == dimension, hashlib.sha256(codebook_bytes).hexdigest()
        ).otherwise(digest)
    # Wrap the label in a struct to make the join key null-safe.
    codes = compressed.codes.withColumn("label", F.struct("label"))
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_lookup(codes, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        digest.alias("codebooks_sha256"),
    )


def classify_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` with a classifier chain (junk, then toxic) trained on ``data_dir``; only toxic causes rejection."""
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    chain = toxicity.train_chain(
        read_corpus_table(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )
    return chain.transform(docs, reject=["toxic"])


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each chunk with its token ids and their checksum."""
    chunks = pack_into_sequences(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
