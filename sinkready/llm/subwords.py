"""Subword tokenization with a pretrained byte-pair encoding (BPE) vocabulary."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from sinkready.llm.batches import lengths_to_bounds, pack_arrays, unpack_arrays

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# BPE merges apply within a word and its leading space. Merging is quadratic, so long words are split into chunks.
_PRETOKEN_PATTERN = r" ?[^ ]{1,32}"


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }


class SubwordEncoder:
    """BPE encoder that prefixes each word with a space. The end-of-text id is the highest vocabulary id plus one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.end = end_id(ranks)
        # Words never contain a newline. With no special tokens, the encoder would search for one at every character.
        special_tokens = {"\n": self.end}
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._sizes = np.zeros(self.end, np.int64)
        self._sizes[list(ranks.values())] = [*map(len, ranks)]

    def encode(
        self, words: pa.DictionaryArray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and text boundaries for pre-tokenized texts, appending ``end`` to each text.

        Each distinct word is encoded once.
        """
        dtype = id_type(self.end)
        joined_words = " ".join(
            ["", *words.dictionary.to_numpy(zero_copy_only=False).tolist()]
        )
        ids = self._encoding.encode_to_numpy(
            joined_words, disallowed_special=()
        ).astype(dtype)
        is_word_start = np.frombuffer(joined_words.encode(), np.uint8)[
            lengths_to_bounds(self._sizes[ids])[:-1]
        ] == ord(" ")
        ids_by_word = pack_arrays(
            ids, np.append(np.flatnonzero(is_word_start), len(ids))
        )
        ids, word_bounds = unpack_arrays(ids_by_word.take(words.indices), dtype)
        bounds = word_bounds[bounds]
        return np.insert(ids, bounds[1:], self.end), bounds + np.arange(len(bounds))


def end_id(ranks: dict[bytes, int]) -> int:
    return max(ranks.values()) + 1


def id_type(max_id: int) -> np.dtype:
    return np.min_scalar_type(max_id).newbyteorder("<")
