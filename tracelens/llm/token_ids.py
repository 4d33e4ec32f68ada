"""Token ids of whole texts from a byte-level BPE vocabulary file.

The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``. The
vocabulary splits text into words before it merges bytes, so a text's ids are
the ids of its words one after another. Words repeat far more often than texts,
and each worker therefore keeps the ids of the words it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: Words whose ids a worker keeps, unless a job says otherwise (about 60 MB); others are
#: encoded each time.
KEPT_WORDS = 300_000

_TWO_SPACES = re.compile(r"\s\s")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_LETTERS_THEN_REST = re.compile(r"([A-Za-zÀ-ÖØ-öø-ſ]+)([\x00-@\[-`{-\x7f].*)?", re.DOTALL)


def default_tokenizer_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 bytes stand for themselves, the others for U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class TokenEncoder(dict):
    """Maps a word to the packed ids of the word with a space before it.

    Ids are packed as unsigned 16-bit integers when the vocabulary allows it,
    else as 32-bit ones (``dtype``).
    """

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(np.uint16 if self.code == "H" else np.uint32)
        self.characters = _byte_characters()
        self.kept_words, self.not_kept = kept_words, 0

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array(self.code, ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of one run of letters, straight from the merge table."""
        symbols = (" " + word).encode().decode("latin-1").translate(self.characters)
        return array(self.code, [t.id for t in self.tokenizer.model.tokenize(symbols)]).tobytes()

    def _keep(self, key: str, ids: bytes) -> bytes:
        if len(self) < self.kept_words:
            self[key] = ids
        elif self.not_kept < self.kept_words:
            self.not_kept += 1
        else:  # the texts have changed: start afresh
            self.clear()
            self.not_kept = 0
        return ids

    def __missing__(self, word: str) -> bytes:
        parts = _LETTERS_THEN_REST.fullmatch(word)
        if not parts:
            ids = self._encode(" " + word)
        elif parts[2] is None:
            ids = self._word(word)
        else:
            # "\0" marks keys that stand for text without a space before it.
            rest = self.get("\0" + parts[2])
            if rest is None:
                rest = self._keep("\0" + parts[2], self._encode(parts[2]))
            ids = self[parts[1]] + rest
            if len(word) > 8:
                return ids
        return self._keep(word, ids) if len(word) < 64 else ids

    def packed(self, text: str | None) -> bytes:
        """The ids of a whole text as packed integers; null counts as empty."""
        if not text:
            return b""
        if "\0" in text or any(t in text for t in self.added):
            return self._encode(text)
        if _TWO_SPACES.search(text) or text[0].isspace() or text[-1].isspace():
            words = _BETWEEN_WORDS.split(text)
        else:
            words = text.split(" ")
        return self._encode(words[0]) + b"".join(map(self.__getitem__, words[1:]))


@lru_cache(maxsize=1)
def encoder(path: str, kept_words: int = KEPT_WORDS) -> TokenEncoder:
    """The worker's encoder, loaded once and kept between tasks."""
    return TokenEncoder(path, kept_words)
