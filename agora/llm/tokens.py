"""Count tokens of a word-level BPE vocabulary without merging words that are one token each."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How the vocabulary's tokenizer cuts a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
# Characters tried when proving that PIECES cuts like the tokenizer; texts with others go through the tokenizer as a whole.
TRIED = range(1, 0x3000)
# Merged words remembered in each Python worker (about 40 MB).
REMEMBERED = 400_000


def normalised(text: str) -> str:
    return unicodedata.normalize("NFC", text).lower()


@cache
def _byte_characters() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for bytes."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


class TokenCounter:
    """Counts tokens as ``tokenizer`` gives them, without adding special tokens.

    Before any text is read it is proved which vocabulary strings the tokenizer
    encodes, standing alone, as one token.  Pieces of text among them count one each;
    only the rest is merged.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith(WORD_END)]] = True
        self.whole = dict.fromkeys(self._whole_words(vocabulary), 1)
        self.merged: dict[str, int] = {}
        proved = "".join(regex.escape(c) for c in map(chr, TRIED) if self._cut_alike(c))
        self.unproved = regex.compile(f"[^{proved}]")

    def _merge(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece, merged in one go: the last token of a piece carries the word end."""
        lengths: list[int] = []
        for at in range(0, len(pieces), 10_000):
            ids = self.tokenizer.encode_batch_fast([" ".join(pieces[at : at + 10_000])], add_special_tokens=False)[0].ids
            lengths += np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1).tolist()
        return lengths

    def _whole_words(self, vocabulary: Iterable[str]) -> list[str]:
        stands_for, words = _byte_characters(), []
        for token in vocabulary:
            if token.endswith(WORD_END):
                word = bytes(stands_for[c] for c in token.removesuffix(WORD_END)).decode("utf-8", "replace")
                if PIECES.fullmatch(word) and normalised(word) == word:
                    words.append(word)
        return [w for w, n in zip(words, self._merge(words), strict=True) if n == 1]

    def _cut_alike(self, c: str) -> bool:
        """Whether the tokenizer lowers and cuts texts with this character as :data:`PIECES` does."""
        if c == "\N{GREEK CAPITAL LETTER SIGMA}":  # its lower case depends on the letters around it
            return False
        probe = f"a{c}1{c}{c}!{c} a"
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(probe))
        stands_for = _byte_characters()
        return [bytes(stands_for[x] for x in piece).decode() for piece, _ in cut] == PIECES.findall(normalised(probe))

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; 0 for null."""
        texts = [t or "" for t in texts]
        counts = [0] * len(texts)
        direct = [i for i, t in enumerate(texts) if not t.isascii() and self.unproved.search(t) or "\0" in t or any(s in t for s in self.special)]
        for i in direct:
            counts[i] = len(self.tokenizer.encode_batch_fast([texts[i]], add_special_tokens=False)[0])
        for i in set(range(len(texts))).difference(direct):
            pieces = PIECES.findall(normalised(texts[i]))
            rest = [p for p in pieces if p not in self.whole]
            new = list({p for p in rest if p not in self.merged})
            if len(self.merged) + len(new) > REMEMBERED:
                self.merged, new = {}, list(set(rest))
            self.merged.update(zip(new, self._merge(new), strict=True))
            counts[i] = len(pieces) - len(rest) + sum(map(self.merged.__getitem__, rest))
        return counts


@cache
def _counter(definition: str) -> TokenCounter:
    """One counter per Python worker."""
    return TokenCounter(definition)


def token_counts(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of every whole text; 0 for null and blank ones.

    The tokenizer's definition is read here and sent to the executors, so the
    file needs to be on this machine only.  Its size is that of the vocabulary.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(definition.value).count(texts), dtype="int64")

    return count(text)
