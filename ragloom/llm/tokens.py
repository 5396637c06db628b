"""Subword ids of whole texts, one dictionary lookup per word.

The vocabulary drops white space, so the ids of a text are the ids of its
words one after another. Words repeat far more often than they are new; each
is encoded by the ``tokenizers`` library once and looked up from then on.
"""

from __future__ import annotations

import os
import re
import struct

# The word-level BPE vocabulary used by default, in the folder TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
# Most words a Python worker remembers, and the longest word worth remembering.
REMEMBERED_WORDS = 200_000
REMEMBERED_LENGTH = 48

# Letters whose lower case and byte pieces need no context, then marks that form one piece.
_PLAIN = re.compile(r"""([A-Za-zÀ-ÖØ-öø-ÿ]+)([!"#$%&()*+,./:;=?@\[\]^_`{|}~-]*)""")

_ENCODERS: dict[str, tuple[dict | None, "WordEncoder"]] = {}


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the default vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class _ByteLetters(dict):
    """How the vocabulary writes the bytes of a letter, by code point."""

    def __init__(self, byte_level):
        super().__init__()
        self.byte_level = byte_level

    def __missing__(self, point: int) -> str:
        self[point] = written = self.byte_level.pre_tokenize_str(chr(point))[0][0]
        return written


class WordEncoder(dict):
    """Maps a word (text without spaces and line feeds) to its ids, little-endian unsigned 32-bit.

    ``known`` holds words encoded before. A word not known is encoded when it
    is first asked for and remembered, within bounds.
    """

    def __init__(self, path: str, known: dict[str, bytes] | None = None):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__(known or {})
        self[""] = b""
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = _ByteLetters(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False))
        self.room = len(self) + REMEMBERED_WORDS

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain is None:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        elif plain[2]:
            ids = self[plain[1]] + self._piece(plain[2])
        elif word != (lower := word.lower()):
            ids = self[lower]
        else:
            ids = self._piece(word)
        if len(word) <= REMEMBERED_LENGTH and len(self) < self.room:
            self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.translate(self.letters)
        return struct.pack(f"<{len(tokens := self.model.tokenize(piece))}I", *[token.id for token in tokens])

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; a null text has none."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b""



def local_file(path: str) -> str:
    """``path`` where this machine has it, else the copy that ``addFile`` has sent here."""
    from pyspark import SparkFiles

    return path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))


def worker_encoder(path: str, known: dict[str, bytes] | None = None) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task while ``known`` is the same table."""
    table, encoder = _ENCODERS.get(path, (None, None))
    if encoder is None or (known is not None and table is not known):
        encoder = WordEncoder(local_file(path), known)
        _ENCODERS[path] = known, encoder
    return encoder


def written_pieces(path: str) -> list[str]:
    """The written form of every id of the vocabulary at ``path``, special ones included."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
