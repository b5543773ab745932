"""Byte-level tokenization of whole documents, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words whose ids one Python worker remembers, at most (about 200 bytes each).
REMEMBERED_WORDS = 1_200_000


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Marks that a byte-level tokenizer keeps together after a word.
MARKS = ".,;:!?*$%&#|()\"-"


def byte_characters() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}


_LOOSE = re.compile(r" \s")
_BYTES = byte_characters()
_SPACE = chr(_BYTES[32])
#: Words that the vocabulary's merges run over at once.
_WORDS_AT_ONCE = 32


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    A byte-level tokenizer splits before each space that follows a non-space, so
    a text's ids are those of its space-separated words in a row.  Texts with
    white space after a space, and other kinds of tokenizer, are encoded in one piece.
    With ``special_tokens``, the string of a special token in a text becomes that
    token, as the tokenizer does by itself; otherwise it is ordinary text.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS, special_tokens: bool = False):
        self._remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        added = self.tokenizer.get_added_tokens_decoder().values()
        self._added = [t.content for t in added if special_tokens or not t.special]
        split = self.tokenizer.pre_tokenizer
        tokens = self.tokenizer.get_vocab()
        self._by_word = (
            isinstance(split, ByteLevel) and not split.add_prefix_space and self.tokenizer.normalizer is None
            and all(self.tokenizer.decode([i]).isspace() for t, i in tokens.items() if _SPACE in t.lstrip(_SPACE))
        )
        self._begins = np.zeros(max(tokens.values(), default=0) + 1, dtype=bool)
        self._begins[[i for t, i in tokens.items() if t.startswith(_SPACE)]] = True
        self._known: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of each word of letters with a space before it.

        No token holds a space after a letter, so words in a row have the ids that
        each has alone, and a word begins where a token begins with a space.
        """
        written = " ".join(words).encode().decode("latin-1").translate(_BYTES).split(_SPACE)
        rows = (_SPACE + _SPACE.join(written[k : k + _WORDS_AT_ONCE]) for k in range(0, len(words), _WORDS_AT_ONCE))
        ids = np.array([t.id for row in rows for t in self.tokenizer.model.tokenize(row)], "<u4")
        cuts = (4 * np.append(np.flatnonzero(self._begins[ids]), len(ids))).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encode_word(self, word: str, after_space: bool = True) -> bytes | None:
        """Ids of letters and the marks or line ends after them; None for any other word.

        Letters, a run of marks and a line end between two words are split from
        each other whatever stands around them, so each has its own ids.  Letters
        after a space are known already.
        """
        core = word.rstrip(MARKS)
        if core.isalpha():
            ids = self._known[core] if after_space else self._line_start(core)
            return ids if core == word else ids + self._mark(word[len(core) :])
        first, line_end, rest = word.partition("\n")
        if line_end and first and rest and not rest[0].isspace() and not first[-1].isspace():
            before, after = self._encode_word(first, after_space), self._encode_word(rest, False)
            return None if before is None or after is None else before + self._mark("\n") + after
        return None

    def _line_start(self, letters: str) -> bytes:
        written = letters.encode().decode("latin-1").translate(_BYTES)
        return np.array([t.id for t in self.tokenizer.model.tokenize(written)], "<u4").tobytes()

    def _mark(self, text: str) -> bytes:
        if text not in self._marks:
            if len(self._marks) > 10_000:
                self._marks.clear()
            self._marks[text] = self._encode([text])[0]
        return self._marks[text]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        texts = [t or "" for t in texts]
        if len(self._known) > self._remembered:  # the words met first are the frequent ones
            for word in list(self._known)[self._remembered // 2 :]:
                del self._known[word]
        known, whole = self._known, [not self._by_word or _LOOSE.search(t) is not None or any(a in t for a in self._added) for t in texts]
        words = [[] if w else t.split(" ") for t, w in zip(texts, whole)]
        first = iter(self._encode([t if w else ws[0] for t, w, ws in zip(texts, whole, words)]))
        found = [list(map(known.get, ws[1:])) for ws in words]
        new = list({w for ws, ids in zip(words, found) if None in ids for w, i in zip(ws[1:], ids) if i is None})
        if new:
            letters = {w.partition("\n")[0].rstrip(MARKS) for w in new}
            letters = [w for w in letters if w.isalpha() and w not in known]
            known.update(zip(letters, self._encode_letters(letters) if letters else ()))
            ids = [self._encode_word(w) for w in new]
            known.update(zip(new, ids))
            others = [w for w, i in zip(new, ids) if i is None]
            known.update(zip(others, self._encode([f" {w}" for w in others])))
        return [next(first) + b"".join(map(known.__getitem__, ws[1:]) if None in ids else ids) for ws, ids in zip(words, found)]


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = REMEMBERED_WORDS, special_tokens: bool = False) -> TextEncoder:
    """One encoder per worker process, tokenizer file and setting."""
    return TextEncoder(path, remembered, special_tokens)


def ids_checksum(ids: Column) -> Column:
    """CRC-32 of ids stored as little-endian unsigned 32-bit integers."""
    return F.crc32(ids)
