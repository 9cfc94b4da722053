"""Token ids of whole texts, with the ids of frequent words remembered."""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: The end-of-document id that follows every document.
END = b"\0\0\0\0"
#: Remembered words per worker, some 200 bytes each. Half of them are dropped at a time, the longest unused ones first.
REMEMBERED = 400_000

_LOOSE_SPACE = re.compile(r"[ \n](?:\s|\Z)")
_BEFORE_WORD = re.compile(r"(?= \S)")
_WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:-@]+)")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


_LETTERS = _byte_letters()


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class _Pieces(dict):
    """Ids of the pieces seen lately, all of which follow the text ``before``."""

    def __init__(self, tokenizer: Tokenizer, before: str):
        super().__init__()
        self.tokenizer, self.before, self.older = tokenizer, before, {}
        self.letters_before = "".join([_LETTERS[b] for b in before.encode()])
        self.marks = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.look_up(piece)
        if len(piece) <= 64:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def mark(self, marks: str) -> bytes:
        """The ids of marks that follow a word without a space."""
        ids = self.marks.get(marks)
        if ids is None:
            ids = _packed(self.tokenizer.encode(marks, add_special_tokens=False).ids)
            if len(marks) < 3:
                self.marks[marks] = ids
        return ids

    def look_up(self, piece: str) -> bytes:
        if piece.isalpha():  # one pre-token, so the merges apply to it as it is
            letters = piece if piece.isascii() else "".join([_LETTERS[b] for b in piece.encode()])
            ids = [t.id for t in self.tokenizer.model.tokenize(self.letters_before + letters)]
        elif (parts := _WORD_AND_MARKS.fullmatch(piece)) and parts[1].isalpha():  # marks are a pre-token of their own
            return self[parts[1]] + self.mark(parts[2])
        else:
            ids = self.tokenizer.encode(self.before + piece, add_special_tokens=False).ids
        return _packed(ids)


class DocumentTokenizer:
    """Encodes texts with a byte-level BPE file whose pre-tokenizer starts a new piece at a space before a word.

    No token crosses such a space, so a text's ids are those of its pieces in a row. Texts with the string of a special token
    are encoded whole, as white space before that string is split differently.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.tokenizer, self.vocabulary = tokenizer, tokenizer.get_vocab_size()
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.first, self.later = _Pieces(tokenizer, ""), _Pieces(tokenizer, " ")

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers, then the end-of-document id; null is empty."""
        if not text:
            return END
        for special in self.special:
            if special in text:
                return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids) + END
        if _LOOSE_SPACE.search(text):  # white space in a row: its last space alone belongs to the next word
            first, *later = _BEFORE_WORD.split(text)
            return b"".join([self.first[first], *[self.later[piece[1:]] for piece in later], END])
        ids = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            ids += [self.first[first], *map(self.later.__getitem__, later), self.first.mark("\n")]
        ids[-1] = END
        return b"".join(ids)


@lru_cache(maxsize=1)
def document_tokenizer(path: str) -> DocumentTokenizer:
    """The process's tokenizer, so that a worker's later tasks still know the words of the earlier ones."""
    return DocumentTokenizer(path)


def forget_words() -> None:
    """Free the process's tokenizer; for work of another kind in a worker that has encoded texts before."""
    document_tokenizer.cache_clear()
