"""Token ids of texts by way of their distinct pieces.

A tokenizer first cuts a text into words, numbers and punctuation and then
encodes each by itself.  Most pieces occur again and again, so a Python process
remembers their ids and asks the tokenizer only about new ones.  Texts of
characters whose cuts are certain are cut here; any other word is encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

# Pieces remembered before the older half is given up.
REMEMBERED = 600_000
JOINED = 200
TEXTS_AT_ONCE = 500

# Letters, numbers and white space among the characters up to U+017F.  Left out
# as uncertain: control characters, U+0085 and U+00A0, which are white space to
# some rules only, and U+0130, whose lower case has two characters.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-įı-ſ"
NUMBERS = "0-9²³¹¼-¾"
SPACES = "\t-\r "
CERTAIN = re.compile(rf"[{SPACES}!-~¡-įı-ſ]*")
# Byte-level vocabularies write a byte that is no visible character, or a soft
# hyphen, as the next free character from U+0100 on.  Spaces stay to part words.
UNSEEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(UNSEEN) if byte != 32}


def word_tokenizer(tokenizer: str) -> Tokenizer:
    """The same vocabulary for words in byte letters, parted by spaces, with nothing left to normalise."""
    words = Tokenizer.from_str(tokenizer)
    words.normalizer, words.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
    return words


class PieceMemory:
    """Ids by piece.  When the newer half is full the older is dropped, so pieces in use stay."""

    def __init__(self) -> None:
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def missing(self, pieces: set[str]) -> set[str]:
        """Pieces with no known ids; all others are then in ``newer``."""
        if len(self.newer) > REMEMBERED:
            self.newer, self.older = {}, self.newer
        unknown = pieces.difference(self.newer)
        known = unknown.intersection(self.older)
        self.newer.update((piece, self.older[piece]) for piece in known)
        return unknown - known


class PieceEncoder:
    """Encodes texts piece by piece with a BPE tokenizer.  Subclasses say how it cuts a text."""

    # Where a text may always be cut, the pieces of a certain text, and which of
    # them are words, which can be encoded many at once.
    SEAM: re.Pattern
    PIECES: re.Pattern
    WORD: re.Pattern

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.words = word_tokenizer(tokenizer)
        self.id_type = id_type(self.tokenizer)
        self.memory = PieceMemory()
        vocabulary = self.tokenizer.get_vocab()
        self.marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self.marked[[i for token, i in vocabulary.items() if self.marks(token)]] = True

    def marks(self, token: str) -> bool:
        """Does this token show where a word begins or ends?"""
        raise NotImplementedError

    def parted(self, words: list[str]) -> str:
        """Words as the text that ``word_tokenizer`` reads."""
        raise NotImplementedError

    def word_starts(self, ids: np.ndarray) -> list[int]:
        raise NotImplementedError

    def pieces(self, text: str) -> list[str]:
        if CERTAIN.fullmatch(text):
            return self.cut(text)
        found = []
        for part in self.SEAM.split(text):
            found += self.cut(part) if CERTAIN.fullmatch(part) else [part]
        return found

    def cut(self, text: str) -> list[str]:
        return self.PIECES.findall(text)

    def learn(self, pieces: set[str]) -> None:
        """Encode words many at once, cut where one begins, and everything else piece by piece."""
        # Those in ASCII come first, as most of them need no byte letters.
        words = sorted(filter(self.WORD.fullmatch, pieces), key=str.isascii, reverse=True)
        others, known = list(pieces.difference(words)), self.memory.newer
        for at in range(0, len(words), JOINED):
            part = words[at : at + JOINED]
            ids = self._ids(self.words, [self.parted(part)])[0]
            cuts = [i * ids.itemsize for i in (*self.word_starts(ids), len(ids))]
            packed = ids.tobytes()
            known.update(zip(part, (packed[a:b] for a, b in zip(cuts, cuts[1:], strict=False)), strict=True))
        known.update(zip(others, (ids.tobytes() for ids in self._ids(self.tokenizer, others)), strict=True))

    def _ids(self, tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        # The batch form leaves out the characters' offsets, which nobody reads here.
        return [np.array(e.ids, self.id_type) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text."""
        cut = [self.pieces(t) for t in texts]
        self.learn(self.memory.missing(set().union(*cut)))
        for pieces in cut:
            yield b"".join(map(self.memory.newer.__getitem__, pieces))


class LowerCaseEncoder(PieceEncoder):
    """For tokenizers that lower case, drop white space and mark the ends of words."""

    SEAM = re.compile(f"[{SPACES}]+")
    PIECES = re.compile(rf"[{LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
    WORD = re.compile(rf"[{LETTERS}]+")

    def cut(self, text: str) -> list[str]:
        return self.PIECES.findall(text.lower())

    def marks(self, token: str) -> bool:
        return token.endswith("</w>")

    def parted(self, words: list[str]) -> str:
        return in_byte_letters(" ".join(words))

    def word_starts(self, ids: np.ndarray) -> list[int]:
        return [0, *(np.flatnonzero(self.marked[ids])[:-1] + 1).tolist()]


class ByteLevelEncoder(PieceEncoder):
    """For tokenizers that keep every byte, a word with the space before it."""

    # A space between two visible characters goes with the second.
    SEAM = re.compile(r"(?<=\S)(?= \S)")
    PIECES = re.compile(
        rf" ?[{LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )
    WORD = re.compile(rf" [{LETTERS}]+")
    SPACE_LETTER = "\u0120"

    def marks(self, token: str) -> bool:
        return token.startswith(self.SPACE_LETTER)

    def parted(self, words: list[str]) -> str:
        return in_byte_letters("".join(words)).replace(" ", " " + self.SPACE_LETTER)

    def word_starts(self, ids: np.ndarray) -> list[int]:
        return np.flatnonzero(self.marked[ids]).tolist()


def in_byte_letters(words: str) -> str:
    return words if words.isascii() else words.encode().decode("latin-1").translate(BYTE_LETTERS)


def id_type(tokenizer: Tokenizer) -> str:
    """The smallest unsigned type, of two or four bytes, that holds every id."""
    return "<u2" if max(tokenizer.get_vocab().values(), default=0) < 1 << 16 else "<u4"


@functools.lru_cache(maxsize=1)
def encoder(tokenizer: str) -> PieceEncoder:
    """One encoder in each Python process, so that pieces stay known from task to task.

    Spark runs one process for each core, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    ends_words = Tokenizer.from_str(tokenizer).model.end_of_word_suffix
    return (LowerCaseEncoder if ends_words else ByteLevelEncoder)(tokenizer)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer file's content, read by Spark so that any file system will do."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]).decode()


def token_ids(text: Column, tokenizer: str, end_id: int) -> Column:
    """Ids of a text column followed by ``end_id``, packed in the tokenizer's ``id_type``.

    A null or empty text has the end id alone.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = encoder(tokenizer)
        end = np.array([end_id], pieces.id_type).tobytes()
        for texts in batches:
            parts = (texts[at : at + TEXTS_AT_ONCE] for at in range(0, len(texts), TEXTS_AT_ONCE))
            yield pd.Series([ids + end for part in parts for ids in pieces.encode([t or "" for t in part])], dtype=object)

    return encode(text)
