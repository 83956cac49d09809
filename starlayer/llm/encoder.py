"""Token ids of texts, with remembered words.

A byte-level BPE tokenizer cuts a text at each blank before a word and merges bytes
only inside the pieces. ``TokenEncoder`` therefore encodes each distinct piece once
and joins the remembered ids, which gives the same ids as encoding the whole text at a
fraction of the time. Texts with runs of white space, and tokenizers of other kinds,
go to the library whole.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

#: Added tokens and runs of white space depend on more than one piece.
_RUN = re.compile(r"\s\s|[^\S \n]|^\s|\s$")
_PUNCTUATION = ",.;:!?"


class TokenEncoder:
    """Encodes texts with the tokenizer file at ``path``, without special tokens."""

    def __init__(self, path: str, most: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.most = most
        self.pieces = _Pieces(self)
        described = json.loads(self.tokenizer.to_str())
        splitter = described.get("pre_tokenizer") or {}
        self.by_piece = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not described.get("normalizer")
        )
        self.added = [t["content"] for t in described.get("added_tokens", [])]
        self.end_marks = {c: self.whole(c) for c in _PUNCTUATION} if self.by_piece else {}

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, self.dtype)
        if not self.by_piece or _RUN.search(text) or any(t in text for t in self.added):
            return np.frombuffer(self.whole(text), self.dtype)
        first, *rest = text.replace("\n", " \n").split(" ")
        return np.frombuffer(self.whole(first) + b"".join(map(self.pieces.__getitem__, rest)), self.dtype)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()


def shared_encoder(path: str) -> TokenEncoder:
    """This process's encoder for ``path``, with the words that earlier tasks met."""
    if path not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[path] = TokenEncoder(path)
    return _ENCODERS[path]


_ENCODERS: dict[str, TokenEncoder] = {}


class _Pieces(dict):
    """Ids of the words after a blank; a word after a line break starts with it."""

    def __init__(self, encoder: TokenEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.encoder.most:
            self.clear()
        if word[-1] in _PUNCTUATION and word[:-1].isalpha():
            ids = self[word[:-1]] + self.encoder.end_marks[word[-1]]
        else:
            ids = self.encoder.whole(word if word[0] == "\n" else " " + word)
        self[word] = ids
        return ids
