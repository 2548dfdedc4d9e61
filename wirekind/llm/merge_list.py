"""The merge list of a byte-level BPE tokenizer, and a bound on the lookahead needed to tokenize incrementally.

Appending text to a pre-token can only change its tokens from the right, through a chain of merges: one merge consumes
the last token before its left neighbour can, a later one then merges that neighbour differently, and so on. Ranks
increase along such a chain, so the longest chain can be computed in a single pass over the list. The bound is based on
Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

# In a tokenizer file these bytes map to their own code points. The others map, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# Tokenizer options that must be disabled, because only plain byte-level BPE is supported.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

_NO_MERGE = (1 << 30) - 1


def compute_safe_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many known bytes must follow a token to guarantee that further input cannot change it."""
    # Per token, the maximum distance from its start to the end of the known text when it starts at the last stable boundary.
    lookahead_by_token: dict[bytes, int] = defaultdict(int)
    used_tokens = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"The token {left + right!r} is used before it is merged, so no lookahead is sufficient."
            )
        used_tokens.update((left, right))
        lookahead_by_token[left] = max(
            lookahead_by_token[left], len(left) + lookahead_by_token[right]
        )
        lookahead_by_token[left + right] = max(
            lookahead_by_token[left + right], lookahead_by_token[left]
        )
    return max(lookahead_by_token.values(), default=0)


class MergeList:
    """A byte-level BPE encoder. ``tokens`` maps ids to bytes. ``added`` tokens are matched verbatim, never merged."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added_tokens: Mapping[bytes, int] | None = None,
    ):
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError(
                "This is not a byte-level vocabulary: some single bytes have no id."
            )
        self.added = dict(added_tokens or {})
        id_to_token = {
            token_id: token for token, token_id in [*ids.items(), *self.added.items()]
        }
        self.tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        self.lookahead = compute_safe_lookahead(merges)
        # The window is long enough for its first two tokens to be stable.
        self.window = self.lookahead + 2 * max(map(len, ids))
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._merged = [ids[left + right] for left, right in merges]
        self._ranks: list[dict[int, int]] = [{} for _ in self.tokens]
        for rank, (left, right) in enumerate(merges):
            self._ranks[ids[left]][ids[right]] = rank

    @classmethod
    def read(cls, path: str) -> "MergeList":
        """Load a byte-level BPE file in the ``tokenizers`` format, ignoring its truncation and padding settings."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported_options += [model.get(option) for option in _MODEL_OPTIONS]
        unsupported_options += [
            token[option] for token in added_tokens for option in _ADDED_TOKEN_OPTIONS
        ]
        if (
            "merges" not in model
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(
                f"{path} does not describe plain byte-level byte pair encoding."
            )
        added_ids = {token["content"]: token["id"] for token in added_tokens}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                _token_to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
                if token not in added_ids
            },
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs],
            {content.encode(): token_id for content, token_id in added_ids.items()},
        )

    def encode(self, pre_token: bytes) -> list[int]:
        """Encode a complete pre-token as token ids."""
        if pre_token in self.added:
            return [self.added[pre_token]]
        ids, consumed = self.stable_ids(pre_token)
        return ids + self.merge(pre_token[consumed:])

    def stable_ids(self, prefix: bytes) -> tuple[list[int], int]:
        """Encode a pre-token's ``prefix`` with a sliding window. Return the stable ids and the bytes consumed."""
        ids, consumed = [], 0
        while len(prefix) - consumed >= self.window:
            stable_end = consumed + self.window - self.lookahead
            for token_id in self.merge(prefix[consumed : consumed + self.window]):
                if consumed + len(self.tokens[token_id]) > stable_end:
                    break
                ids.append(token_id)
                consumed += len(self.tokens[token_id])
        return ids, consumed

    def merge(self, window: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked pair, taking the leftmost on ties, until no merge applies."""
        ranks, byte_ids = self._ranks, self._byte_ids
        ids = [byte_ids[byte] for byte in window]
        pair_ranks = [
            ranks[left].get(right, _NO_MERGE) for left, right in pairwise(ids)
        ]
        while pair_ranks and (rank := min(pair_ranks)) < _NO_MERGE:
            index = pair_ranks.index(rank)
            ids[index] = merged_id = self._merged[rank]
            del ids[index + 1], pair_ranks[index]
            if index:
                pair_ranks[index - 1] = ranks[ids[index - 1]].get(merged_id, _NO_MERGE)
            if index < len(pair_ranks):
                pair_ranks[index] = ranks[merged_id].get(ids[index + 1], _NO_MERGE)
        return ids


def _token_to_bytes(token: str) -> bytes:
    return bytes(_CHAR_TO_BYTE[char] for char in token)
