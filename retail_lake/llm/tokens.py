"""Token ids of whole texts, with the ids of known words kept in memory.

A tokenizer file of the `tokenizers` library first splits a text into words and then encodes each
word by itself. A text can therefore be cut wherever every such splitter cuts, and each part
encoded once, however often it occurs. The ids equal those of the whole text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator

from tokenizers import Tokenizer

#: Words of a generation of the memory (see WordMemory). Each Python worker holds two at most.
KEPT_WORDS = 400_000
#: Characters of a text that are cut into words at once.
PIECE = 1_000_000

_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Texts of these characters only are cut into words, numbers, marks and white space.
_PLAIN = re.compile(f"[\\t\\n\\r -~{_LATIN}‐-‧]*")
_WORDS = re.compile(f" ?'[{_LATIN}]+| ?[{_LATIN}]+| ?[0-9]+| ?[^\\s{_LATIN}0-9]+|\\s+(?!\\S)|\\s+")
# The same without spaces, for tokenizers that drop them.
_BARE = re.compile(f"'[{_LATIN}]+|[{_LATIN}]+|[0-9]+|[^\\s{_LATIN}0-9]+")
# Any other text is only cut before a space that a visible character follows.
_SPACED = re.compile(r" (?=\S)")
# Without İ, whose lower case is two characters.
_LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")


class _Marks(dict):
    """How a tokenizer's model writes each character, by code point."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._write = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self._write(chr(code)))
        return self[code]


class WordMemory(dict):
    """What a function gave for each word, in bounded memory.

    When a generation is full it becomes the old one, and the old one before it is dropped. Words
    in use are taken over from the old generation, so frequent words are never worked out anew.
    """

    def __init__(self, function: Callable[[str], bytes], kept: int = KEPT_WORDS):
        super().__init__()
        self._function, self._kept = function, kept
        self._old: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        value = self._old.get(word)
        if value is None:
            value = self._function(word)
        if len(self) >= self._kept:
            self._old = dict(self)
            self.clear()
        self[word] = value
        return value


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Holds for tokenizers that split texts at white space and between letters, digits and marks.
    A text that holds one of the file's special tokens is encoded in one piece, since a special
    token also acts on the spaces around it.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._folds = self._whole(" Aé") == self._whole("aé")  # spaces and upper case make no difference
        self._model = self._tokenizer.model
        self._marks = _Marks(self._tokenizer)
        # Words of letters can skip the steps that split and rewrite texts, if that gives the same ids.
        probe = [" The", "the", " unbelievably", "Xylophone", " a", " Größe", "ÉLÈVE"]
        self._direct = all(self._letters(w) == self._whole(w) for w in probe)
        self._ids = WordMemory(self._word)

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        if self._folds:
            word = word.strip(" ").lower()
        word = word.replace(" ", self._marks[32]) if word.isascii() else word.translate(self._marks)
        return array("I", [t.id for t in self._model.tokenize(word)]).tobytes()

    def _word(self, word: str) -> bytes:
        letters = word.isascii() and word.lstrip(" ").isalpha() or _LETTERS.fullmatch(word)
        return self._letters(word) if self._direct and letters else self._whole(word)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if self._special and self._special.search(text):
            return self._whole(text)
        known = self._ids
        return b"".join([known[word] for piece in _pieces(text) for word in _parts(piece, self._folds)])

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text in turn."""
        return map(self.encode, texts)


def _parts(text: str, folds: bool) -> list[str]:
    if _PLAIN.fullmatch(text):
        return _BARE.findall(text.lower()) if folds else _WORDS.findall(text)
    starts = [0, *(m.start() for m in _SPACED.finditer(text, 1))]
    return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)], strict=True)]


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces that start at a space before a visible character."""
    start = 0
    while len(text) - start > PIECE and (cut := _SPACED.search(text, start + PIECE)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


_OPEN: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once in each Python worker."""
    if path not in _OPEN:
        _OPEN[path] = WordTokenizer(path)
    return _OPEN[path]
