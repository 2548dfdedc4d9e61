"""Line deduplication tests. The boilerplate and the names in it are synthetic."""

import random
import re
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import VOCABULARY, documents, edge_case_rows, random_text
from tests.support.compare import collect_sorted_rows
from wirekind.llm import queries
from wirekind.llm.line_templates import drop_recurring_lines, find_recurring_templates


def reference_templates(line: str) -> list[tuple]:
    tokens = re.findall(r"[^ \t-\r]+", line)
    masked = [
        "" if re.search(r"[0-9@]|://|^www\.", token) else token for token in tokens
    ]
    has_word = any(char.isalpha() for token in masked for char in token)
    tokens, num_variables = (
        (masked, min(2, len(tokens) // 4)) if has_word else (tokens, 0)
    )
    suffix = tokens[2:]
    fields = [
        tuple(enumerate(suffix))[len(suffix) * n // 6 : len(suffix) * (n + 1) // 6]
        for n in range(6)
    ]
    return (
        [
            (len(tokens), *tokens[:2], *fixed_fields)
            for fixed_fields in combinations(fields, 6 - num_variables)
        ]
        if tokens
        else []
    )


def reference_verbatim_key(line: str) -> tuple | None:
    tokens = re.findall(r"[^ \t-\r]+", line)
    unmasked_text = "".join(
        token for token in tokens if not re.search(r"[0-9@]|://|^www\.", token)
    )
    return (
        tuple(tokens)
        if len(tokens) >= 4 and any(map(str.isalpha, unmasked_text))
        else None
    )


def text_hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64(text.encode(), seed=42).digest(), signed=True)


def brute_force_line_dedup(
    rows: list[tuple], min_documents: int, min_verbatim: int | None = None
) -> Counter:
    texts_by_template = defaultdict(set)
    texts_by_verbatim_key = defaultdict(set)
    for _, text in rows:
        for line in (text or "").split("\n"):
            texts_by_verbatim_key[reference_verbatim_key(line)].add(text)
            for template in reference_templates(line):
                texts_by_template[template].add(text)

    def should_keep_line(text: str, line: str) -> bool:
        verbatim_key = reference_verbatim_key(line)
        if (
            verbatim_key
            and min_verbatim
            and len(texts_by_verbatim_key[verbatim_key]) >= min_verbatim
        ):
            if text != min(texts_by_verbatim_key[verbatim_key], key=text_hash):
                return False
        return all(
            len(texts_by_template[template]) < min_documents
            for template in reference_templates(line)
        )

    return Counter(
        (
            doc_id,
            text
            and "\n".join(filter(partial(should_keep_line, text), text.split("\n"))),
        )
        for doc_id, text in rows
    )


def make_boilerplate_text(doc_id: int) -> str:
    name = VOCABULARY[doc_id]
    town = VOCABULARY[-doc_id]
    return "\n".join(
        [
            f"2026-03-{doc_id:02d} INFO worker {doc_id} started",
            random_text(doc_id),
            f"Posted by {name} from {town} with the mobile app",
            "",
            f"{doc_id} {doc_id * 7} {doc_id * 13}",
            "All  rights reserved.\r" if doc_id % 2 else "All rights reserved.",
        ]
    )


def test_masks_variable_fields_and_keeps_unique_lines(spark):
    docs = documents(
        spark, [(doc_id, make_boilerplate_text(doc_id)) for doc_id in range(1, 9)]
    )
    cleaned_df = drop_recurring_lines(docs)
    assert cleaned_df.columns == [*docs.columns, "dropped_lines"]
    expected = [
        (doc_id, f"{random_text(doc_id)}\n\n{doc_id} {doc_id * 7} {doc_id * 13}", 3)
        for doc_id in range(1, 9)
    ]
    assert (
        collect_sorted_rows(cleaned_df, "doc_id", "text", "size(dropped_lines)")
        == expected
    )
    assert collect_sorted_rows(find_recurring_templates(docs)) == [
        ("<*> INFO worker <*> started", 8),
        ("All rights reserved.", 8),
        ("Posted by <*> from <*> with the mobile app", 8),
    ]


def test_duplicate_documents_and_repeats_within_a_document_count_once(spark):
    repetitive_text = "\n".join(f"step {i} is done" for i in range(20))
    docs = documents(
        spark, edge_case_rows() + [(doc_id, repetitive_text) for doc_id in range(20)]
    )
    cleaned_df = drop_recurring_lines(docs, min_documents=2)
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        docs.selectExpr("*", "array()")
    )
    assert drop_recurring_lines(documents(spark, [])).isEmpty()


def test_keep_one_preserves_lines_in_one_near_duplicate(spark):
    body = "\n".join(random_text(seed) for seed in range(5))
    docs = documents(
        spark, [(doc_id, f"{body}\n{random_text(100 + doc_id)}") for doc_id in range(9)]
    )
    assert (
        collect_sorted_rows(
            drop_recurring_lines(docs, keep_one=True), "size(dropped_lines)"
        )
        == [(0,)] + [(5,)] * 8
    )


def test_verbatim_duplicate_line_is_kept_in_one_text(spark):
    shared_line = random_text(50, 60)
    short_line = "Read on below"
    numeric_line = "1 2 3 4 5"
    base_texts = [
        f"{random_text(i)}\n{short_line}\n{numeric_line}\nThe ferry leaves at {i} sharp"
        for i in range(2)
    ]
    texts = [f"{text}\n{shared_line}" for text in base_texts]
    cleaned_df = drop_recurring_lines(
        documents(spark, enumerate(texts * 2)), min_verbatim=2
    )
    canonical_text = min(texts, key=text_hash)
    expected = [
        text if text == canonical_text else base_text
        for text, base_text in zip(texts, base_texts, strict=True)
    ]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate(expected * 2)
    )
    assert drop_recurring_lines(documents(spark, []), min_verbatim=2).isEmpty()


def test_max_loss_preserves_near_duplicate_while_dropping_boilerplate(spark):
    body = "\n".join(random_text(seed) for seed in range(5))
    texts = [
        body,
        f"{body}\nshort",
        f"{body}\n{random_text(9, 900)}",
        f"{random_text(0)}\nbrief",
    ]
    cleaned_df = drop_recurring_lines(
        documents(spark, enumerate(texts)), min_documents=2, max_loss=0.8
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate(["", texts[1], random_text(9, 900), "brief"])
    )


def test_max_variables_none_allows_more_variable_fields_in_long_lines(spark):
    template = "Posted by {} today from {} using the {} app for many phones and tablets"
    docs = documents(
        spark, [(n, template.format(*VOCABULARY[3 * n : 3 * n + 3])) for n in range(5)]
    )
    assert find_recurring_templates(docs).isEmpty()
    assert collect_sorted_rows(find_recurring_templates(docs, max_variables=None)) == [
        (template.format(*["<*>"] * 3), 5)
    ]


def test_rebuilds_text_with_many_lines_under_downstream_filter(spark):
    long_text = "\n".join(f"{i}\nAll rights reserved." for i in range(60_000))
    docs = documents(spark, [(1, long_text), (2, "All rights reserved.")])
    cleaned_df = drop_recurring_lines(docs, min_documents=2).where(
        "text != '' AND size(dropped_lines) > 0"
    )
    assert collect_sorted_rows(cleaned_df, "text") == [
        ("\n".join(map(str, range(60_000))),)
    ]


@pytest.mark.parametrize(
    ("min_documents", "min_verbatim"), [(2, None), (6, None), (6, 2)]
)
def test_overlapping_templates_match_brute_force(
    spark, no_broadcast, min_documents, min_verbatim
):
    rng = random.Random(1)

    def random_line() -> str:
        return " ".join(rng.choices("abc78|", [9, 3, 1, 1, 1, 1], k=rng.randrange(16)))

    rows = [
        (rng.choice([None, n // 2]), "\n".join(random_line() for _ in range(n % 9)))
        for n in range(300)
    ]
    cleaned_df = drop_recurring_lines(
        documents(spark, rows), min_documents, min_verbatim=min_verbatim
    )
    assert (
        Counter(collect_sorted_rows(cleaned_df, "doc_id", "text"))
        == brute_force_line_dedup(rows, min_documents, min_verbatim)
        != Counter(rows)
    )


def test_query_matches_brute_force(spark, tiny_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{tiny_tables}/documents.parquet").to_pylist()
    ]
    assert Counter(
        collect_sorted_rows(queries.line_dedup(spark, tiny_tables), "doc_id", "text")
    ) == brute_force_line_dedup(rows, 5, 2)
