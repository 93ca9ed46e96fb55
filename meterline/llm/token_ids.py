"""Token ids of whole texts, with the ids of frequent words kept between texts.

A tokenizer first splits a text into pieces and then merges the characters of each
piece into tokens by itself.  Words repeat, so a text is taken apart at its blanks,
and each process keeps the ids of the parts it has seen; only new parts are split
into pieces and given to the tokenizer's model.  This is done for texts in ASCII and
Latin letters, where the split is known to be the same as the tokenizer's; any other
text goes through the tokenizer as a whole.
"""

from __future__ import annotations

import re
from codecs import charmap_decode
from collections.abc import Callable
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

#: Parts of texts remembered by a process (about 60 MB).
REMEMBERED = 340_000

_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
#: Characters whose class is the same for both regular-expression engines.
_PLAIN = re.compile(r"[\n\x20-\x7E¡-©«-±´¶-¸»¿-ÿ]*")
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: How the two kinds of vocabulary split a text, in the characters above.
_WORD_SPLIT = re.compile(rf"{_ENDINGS}|[{_LETTER}]+|[0-9]|[^\s{_LETTER}0-9]+")
_BYTE_SPLIT = re.compile(rf"{_ENDINGS}| ?[{_LETTER}]+| ?[0-9]+| ?[^\s{_LETTER}0-9]+|\s+(?!\S)|\s+")

#: The models know each byte as a character that can be seen: the one of its number, or else one from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SHOWN = "".join(chr(0x100 + _HIDDEN.index(byte) if byte in _HIDDEN else byte) for byte in range(0x100))


class Remembered(dict[str, bytes]):
    """The ids of parts of texts, found when they are first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, part: str) -> bytes:
        ids = self.find(part)
        if len(self) >= REMEMBERED:
            # frequent words are met early, so the first half is worth keeping
            kept = list(islice(self.items(), REMEMBERED // 2))
            self.clear()
            self.update(kept)
        self[part] = ids
        return ids


class TokenEncoder:
    """Encodes texts with the tokenizer of a file, without special tokens added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lower = self.tokenizer.normalizer is not None  # lower-cases and drops blanks
        self.split = _WORD_SPLIT if self.lower else _BYTE_SPLIT
        self.bytes = [k.to_bytes(4, "little") for k in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.seen = Remembered(self._part)

    def _part(self, part: str) -> bytes:
        pieces = self.split.findall(part)
        if len(pieces) != 1:
            return b"".join([self.seen[p] for p in pieces])
        shown, _ = charmap_decode(pieces[0].encode(), "strict", _SHOWN)
        return b"".join([self.bytes[t.id] for t in self.model.tokenize(shown)])

    def _parts(self, text: str) -> list[str]:
        """The text cut at places where a new piece starts whatever stands around them."""
        if self.lower:
            return text.lower().split()
        if "  " in text or " \n" in text or text.endswith(" "):
            return self.split.findall(text)  # how a run of white space is split depends on what follows it
        if "\n\n" not in text:
            text = text.replace("\n", "\0\n\0")
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        text = text or ""
        if not _PLAIN.fullmatch(text) or any(t in text for t in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        seen = self.seen
        return b"".join([seen[p] for p in self._parts(text)])


_ENCODERS: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """The encoder of a file, kept for the life of the process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TokenEncoder(path)
    return _ENCODERS[path]
