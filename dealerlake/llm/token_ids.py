"""Fast token ids for jobs that only need a corpus tokenized: the same ids as the tokenizers library gives.

Whole texts go through a compiled encoder that holds the same vocabulary.
Texts with characters that Unicode versions class differently go through
the tokenizers library itself.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from dealerlake.llm.bpe import SETTLED, WORDS, PrefixEncoder


class TokenIds:
    """Token ids of texts under a byte-level BPE vocabulary (the content of a tokenizers JSON file)."""

    def __init__(self, specification: str):
        source = PrefixEncoder(specification)
        in_merge_order = [r for r in source.formed_at if r >= 0]
        if in_merge_order != sorted(in_merge_order):
            raise ValueError("the vocabulary's ids must be in the order of its merges")
        self.special, self.vocabulary_size = source.special, len(source.tokens)
        self.cut_special = re.compile(f"({'|'.join(map(re.escape, source.special))})") if source.special else None
        self.fast = tiktoken.Encoding("corpus", pat_str=WORDS.pattern, mergeable_ranks=source.ids, special_tokens={})
        self.library = Tokenizer.from_str(specification)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; special tokens written out in it become their ids."""
        if not SETTLED.fullmatch(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        if not any(s in text for s in self.special):
            return self._plain(text)
        parts = self.cut_special.split(text)
        return np.concatenate([np.array([self.special[p]], np.uint32) if p in self.special else self._plain(p) for p in parts])

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self.fast.encode_ordinary(text), np.uint32)


_made: dict[str, TokenIds] = {}


def token_ids_of(specification: str) -> TokenIds:
    """The encoder of a vocabulary, built once in each process."""
    key = hashlib.sha1(specification.encode()).hexdigest()
    if key not in _made:
        _made[key] = TokenIds(specification)
    return _made[key]
