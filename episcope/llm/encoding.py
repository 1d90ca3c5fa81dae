"""Byte-level BPE token ids for whole texts.

The vocabulary comes from a tokenizer folder that holds ``byte_bpe_50k.json`` and the same
vocabulary as ranks in ``byte_bpe_50k.tiktoken``. A text's ids are the tokenizer's ids without
added special tokens, followed by one end-of-document id; a null text counts as empty.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

END_OF_DOCUMENT = 1
_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_WHITE_RUN = re.compile(r"\s\s")
_LONG_RUN = re.compile(r"\s{4096}")  # looking ahead from so many characters exhausts the pattern's stack


class CorpusEncoder:
    """Encodes whole texts with the rank tables, several times faster than the tokenizer file.

    The split into words needs look-ahead only where white space follows white space, so most
    texts take a pattern without it. Texts that spell out an added token, or hold a very long run of
    white space, go to the tokenizer itself.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, f)}
        tables = {"mergeable_ranks": ranks, "special_tokens": {}}
        self._single = tiktoken.Encoding("single", pat_str=_WORDS + r"|\s", **tables)
        self._runs = tiktoken.Encoding("runs", pat_str=_WORDS + r"|\s+(?!\S)|\s+", **tables)
        self._tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str | None) -> array:
        """The ids of ``text`` and the end-of-document id, as unsigned 32-bit integers."""
        if not text:
            ids = []
        elif any(token in text for token in self._added) or _LONG_RUN.search(text):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        elif _WHITE_RUN.search(text):
            ids = self._runs.encode_ordinary(text)
        else:
            ids = self._single.encode_ordinary(text)
        ids.append(END_OF_DOCUMENT)
        return array("I", ids)


@functools.lru_cache(maxsize=2)
def corpus_encoder(folder: str) -> CorpusEncoder:
    """One encoder per Python worker, kept between tasks."""
    return CorpusEncoder(folder)
