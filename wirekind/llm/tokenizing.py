"""Batch tokenization with the ``tokenizers`` library.

The library's throughput is only slightly above 1 MB/s. If a tokenizer drops whitespace, ignores case and marks word
endings, a text's ids are the concatenation of its words' ids, so each distinct word is encoded only once.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wirekind.llm import arrays

_WORD_BATCH_SIZE = 256
_PROBE_TEXT = " One  of The\ttwo,\r\nor\x0bit's.\x0c 3. End.. "


class BulkTokenizer:
    """Produce the same ids as the library, without adding special tokens, as integers of ``id_type``."""

    def __init__(self, tokenizer_json: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = id_type
        self._cache = []
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._is_by_word = bool(suffix) and self._by_word(
            pa.array([_PROBE_TEXT])
        ) == self._one_by_one([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        packed_ids = (
            self._by_word(texts)
            if self._is_by_word
            else self._one_by_one(texts.to_pylist())
        )
        return arrays.unpack_segments(packed_ids, self._id_type)

    def _one_by_one(self, texts: Sequence[str]) -> pa.Array:
        # Encode one text per call: larger batches make the library start threads that compete with Spark tasks.
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, self._id_type).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        return arrays.encode_words(
            arrays.split_words(_normalize_word_forms(texts)),
            self._encode_words,
            self._cache,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching alphabetic ones into one text and splitting on each word's single end-of-word token."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        texts = words.to_numpy(zero_copy_only=False)
        chunks = [self._one_by_one(texts[~is_alpha])]
        for batch in batched(texts[is_alpha], _WORD_BATCH_SIZE):
            ids, _ = arrays.unpack_segments(
                self._one_by_one([" ".join(batch)]), self._id_type
            )
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            chunks.append(
                arrays.pack_segments(ids, [0, *ends])
                if len(ends) == len(batch)
                else self._one_by_one(batch)
            )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )


def _normalize_word_forms(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial capitals and insert a space between a lowercase letter and a following period or comma."""
    content, offsets = arrays.unpack_segments(texts, np.uint8)
    is_lower, is_upper = (
        (content >= ord(first)) & (content <= ord(last)) for first, last in ("az", "AZ")
    )
    lowercased = content.copy()
    lowercased[1:-1][is_upper[1:-1] & (content[:-2] <= ord(" ")) & is_lower[2:]] += 32
    insert_at = (
        np.flatnonzero(
            is_lower[:-1] & ((content[1:] == ord(".")) | (content[1:] == ord(",")))
        )
        + 1
    )
    normalized = arrays.pack_segments(
        np.insert(lowercased, insert_at, ord(" ")),
        offsets + np.searchsorted(insert_at, offsets),
    )
    return normalized.view(pa.string())
