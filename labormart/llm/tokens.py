"""Token ids of whole texts, through a lexicon of words already encoded.

BPE treats every word on its own, so a text's ids are its words' ids in a row. Each
Python worker keeps a bounded lexicon from word to ids and asks the tokenizer for new
words only.
"""

from __future__ import annotations

import os
import re

from tokenizers import Tokenizer

# Words kept by a worker, about 150 bytes each; beyond it the lexicon starts anew.
LEXICON_WORDS = 600_000
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# White space to Python, but not to the tokenizer's patterns.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Up to here letters have one lower-case form and no decomposed spelling to normalise.
LATIN_END = "\u00ff"
# Byte-level vocabularies spell bytes as letters: visible ones as themselves, the others from U+0100 on.
# A full stop or comma alone after a word is a token of its own; parted from it, the word is found in the lexicon.
LONE_SIGN = re.compile(r"([.,])(?=\s)(?<=[a-zß-öø-ÿ][.,])")
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder(dict):
    """Maps white-space separated words to their ids as little-endian 32-bit integers.

    For tokenizers that split at white space, drop it and lower-case, and that split words
    into runs of letters and runs of signs, as ``word_bpe_49k.json`` does.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.bits = max(1, (self.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            lower = word.lower()
            if not word.isascii() and max(word) > LATIN_END:
                ids = self._encode(word)
            elif lower != word:
                return self[lower]
            else:
                spelled = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])
        else:
            letters = word.rstrip(PUNCTUATION)
            # A capital with a dot ends in a loose mark in lower case, which joins the signs after it.
            if letters != word and letters.isalpha() and len(letters[-1].lower()) == 1:
                return self[letters] + self[word[len(letters) :]]
            ids = self._encode(word)
        if len(self) >= LEXICON_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def text(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null. Texts that name special tokens are encoded in one piece."""
        if not text:
            return b""
        if "<|" in text or any(c in text for c in SEPARATORS):
            return self._encode(text)
        if text.isascii() or max(text) <= LATIN_END:
            text = LONE_SIGN.sub(r" \1", text.lower())
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a vocabulary file, with what its lexicon has learned so far."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
