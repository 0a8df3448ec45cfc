"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

from tarmac.llm.storage import kept_in_worker

SPACE = r"\t-\r \x85\xa0  -     　"
LETTER = r"A-Za-zÀ-ÖØ-öø-ſ"
SIGN = r"!-&(-/:-@\[-`{-~"
#: Pieces that a byte-level tokenizer with the usual word pattern never merges across.
PIECE = re.compile(f" ?[{LETTER}]+(?=[{SPACE}{SIGN}]|$)|[{SIGN}]+(?=[{SPACE}{LETTER}]|$)"
                   f"| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WORD = re.compile(f" ?[{LETTER}]+")
WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")
SECTION_CHARS = 1_000_000
KEPT_WORDS = 700_000
KEPT_CHARS = 60
#: Byte-level vocabularies write bytes without a visible sign as the letters from U+0100 on.
UNSEEN = [*range(33), *range(127, 161), 173]
BYTE_SIGNS = "".join(chr(256 + UNSEEN.index(byte) if byte in UNSEEN else byte) for byte in range(256))
SPACE_SIGN = BYTE_SIGNS[32]


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordIds(dict):
    """The ids of each word as little-endian unsigned 32-bit integers, found when first needed."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # Texts are split at these tokens before they are split into words.
        self.special = {t.content: array("I", [k]).tobytes() for k, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        # What is one word for the tokenizer too needs only its merges.
        if word.isascii() and word.removeprefix(" ").isalpha():
            ids = [t.id for t in self.merge(word.replace(" ", SPACE_SIGN))]
        elif WORD.fullmatch(word):
            ids = [t.id for t in self.merge(word.encode().decode("latin-1").translate(BYTE_SIGNS))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = array("I", ids).tobytes()
        if len(word) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = found
        return found


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    A byte-level tokenizer splits a text into words before it merges bytes, so
    the ids of a text are the ids of its words in order. Words repeat far more
    often than texts: their ids are kept in a table of bounded size. The string of a
    special token in a text becomes that token.
    """

    def __init__(self, path: str):
        self.words = WordIds(path)
        self.special = re.compile(f"({'|'.join(map(re.escape, self.words.special)) or '(?!)'})")

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for a null text."""
        text, found, ids = text or "", self.words.__getitem__, []
        parts = self.special.split(text) if any(s in text for s in self.words.special) else [text]
        for part in filter(None, parts):
            if part in self.words.special:
                ids.append(self.words.special[part])
            else:
                ids.extend(b"".join(map(found, PIECE.findall(s))) for s in sections(part))
        return b"".join(ids)


def sections(text: str) -> Iterator[str]:
    """Cut a very long text after whole words, so that its pieces need little memory."""
    start = 0
    while len(text) - start > SECTION_CHARS:
        found = WORD_END.search(text, start + SECTION_CHARS)
        if not found:
            break
        yield text[start:found.end()]
        start = found.end()
    yield text[start:]


def text_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return kept_in_worker(path, lambda: TextEncoder(path))
