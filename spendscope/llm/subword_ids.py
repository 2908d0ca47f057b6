"""Ids of whole texts by a file of the tokenizers library, with repeated words looked up."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from spendscope.llm.common import WordCache


@lru_cache(maxsize=2)
def word_ids(file: bytes) -> WordCache:
    """Packed ids by word, for tokenizers that drop white space and split texts at it."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(file.decode())

    def make(word: bytes) -> bytes:
        lower = word.lower()
        if lower != word and b"<|" not in word:  # special tokens are spelt one way only
            return words[lower]
        # A mark after plain letters is a token of its own.
        if len(word) > 1 and word[-1:] in b".,;:!?" and word[:-1].isalpha():
            return words[word[:-1]] + words[word[-1:]]
        return np.array(tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    words = WordCache(make)
    return words


def tokenize(texts: list[str], file: bytes, end_id: int) -> list[bytes]:
    """Packed ids of each text, ``end_id`` last.

    The tokenizer must ignore ASCII case and white space, so that a text's ids
    are those of its words in a row.
    """
    words = word_ids(file)
    end = np.array([end_id], "<u4").tobytes()
    return [b"".join(map(words.__getitem__, t.encode().split())) + end for t in texts]
