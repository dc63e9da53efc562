"""Token ids of single words, remembered between the texts of a task.

Encoding a text costs far more than looking up its words. So each distinct word is encoded
once, and most words are cut further: lower-cased letters go straight to the tokenizer's
merge model, and their punctuation is encoded apart.
"""

from __future__ import annotations

import json
import re
from array import array

from tokenizers import Tokenizer

WORD = re.compile(r"[^ \t-\r]+")
# Letters whose lower case and composed form need no context, then marks that never join them.
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?$%&*#()|\"]*)\Z")
MAX_WORDS = 50_000
MAX_CORES = 500_000


def _byte_characters() -> dict[int, str]:
    """The characters that byte-level vocabularies use for bytes outside ASCII.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + n) for n, b in enumerate(others)}


def cuts_at_letters(tokenizer_json: str) -> bool:
    """Whether the tokenizer lower-cases and encodes every run of letters by itself, as bytes."""
    config = json.loads(tokenizer_json)
    steps = (config.get("normalizer") or {}).get("normalizers", [])
    cuts = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
        and "|[\\p{L}]+|" in cuts[0]["pattern"].get("Regex", "")
        and not cuts[1]["add_prefix_space"]
    )


class WordEncoder:
    """Encodes words as little-endian 32-bit ids. White space must separate the tokenizer's tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize if cuts_at_letters(tokenizer_json) else None
        self.characters = _byte_characters()
        self.words: dict[str, bytes] = {}
        self.cores: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = WORD.findall(text)
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        if len(self.cores) > MAX_CORES:
            self.cores.clear()
        known = self.words
        for word in [w for w in set(words) if w not in known]:
            simple = SIMPLE.match(word) if self.merge else None
            known[word] = self._letters(simple[1].lower()) + self._whole(simple[2]) if simple else self._whole(word)
        return b"".join([known[w] for w in words])

    def _letters(self, core: str) -> bytes:
        code = self.cores.get(core)
        if code is None:
            plain = core if core.isascii() else core.encode().decode("latin-1").translate(self.characters)
            code = self.cores[core] = array("I", [token.id for token in self.merge(plain)]).tobytes()
        return code

    def _whole(self, word: str) -> bytes:
        if not word:
            return b""
        code = self.cores.get(word)
        if code is None:
            code = self.cores[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return code


_encoders: dict[str, WordEncoder] = {}


def encoder_for(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process; later tasks profit from the words of earlier ones."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]
