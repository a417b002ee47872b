"""Token ids of whole texts with the ``tokenizers`` library, encoding each distinct word once per process."""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import SparkSession

# A single space between two visible characters. Word-level BPE tokenizers never
# merge across it, so the parts on both sides can be encoded apart.
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")

_encoders: dict[tuple[int, str], "TokenEncoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str):
    """The tokenizer's JSON (a few MB, whatever the data), so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class TokenEncoder:
    """Encodes texts to little-endian id bytes.

    Words repeat far more often than texts, so ids are kept per word, for the
    first ``cache_words`` different words that a process meets.
    """

    def __init__(self, tokenizer_json: str, dtype: str = "<u4", cache_words: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._dtype = dtype
        self._cache_words = cache_words
        self._cache: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self._dtype).tobytes() for x in found]

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``, the same as the tokenizer gives for the whole text; none for null."""
        if not text:
            return b""
        cache, tail = self._cache, b""
        first, *words = text.split(" ")
        unseen = list(set(words).difference(cache))
        # A space beside another blank is no break. Parts that show one are never cached, so they are always found here.
        if not first or first[-1].isspace() or any(not w or w[0].isspace() or w[-1].isspace() for w in unseen):
            first, *words = _WORD_BREAK.split(text)
            if words and words[-1][-1].isspace():
                tail = self._ids([" " + words.pop()])[0]
            unseen = list(set(words).difference(cache))
        if unseen:
            cache.update(zip(unseen, self._ids([" " + w for w in unseen])))
        ids = self._ids([first])[0] + b"".join(map(cache.__getitem__, words)) + tail
        if len(cache) > self._cache_words:
            for w in unseen:
                del cache[w]
        return ids


def encoder(tokenizer_json: str, dtype: str = "<u4") -> TokenEncoder:
    """This process's encoder for a tokenizer; tasks that run in the same worker share its word cache."""
    key = (hash(tokenizer_json), dtype)
    if key not in _encoders:
        _encoders[key] = TokenEncoder(tokenizer_json, dtype)
    return _encoders[key]
