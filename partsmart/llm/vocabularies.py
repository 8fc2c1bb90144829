"""Vocabulary files of byte-pair tokenizers, as fast encoders.

Both encoders give the ids that the ``tokenizers`` library gives for the same
file.  They load once per Python process.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import numpy as np
import regex
import tiktoken

#: The split pattern of byte-level vocabularies.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: The split pattern of lower-case vocabularies with word ends; white space is listed, since libraries differ on it.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}\t-\r \x85\xa0  -     　]+"
)

WORD_END = "</w>"

#: Up to this character, all versions of Unicode agree on what is a letter; words beyond it are left to the library.
LAST_AGREED = "\u0557"


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write each byte as a printable character; others stand at 256 and up, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _read(path: str) -> tuple[dict[str, int], dict[str, int]]:
    """Vocabulary and added tokens of a tokenizer file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {k: i for k, i in spec["model"]["vocab"].items() if k not in added}, added


class ByteLevel:
    """A byte-level vocabulary: encoder, bytes of each id, and added tokens."""

    def __init__(self, path: str):
        vocabulary, self.added = _read(path)
        symbols = _byte_of_symbol()
        ranks = {bytes(symbols[c] for c in k): i for k, i in vocabulary.items()}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in self.added.items()}


class WordLevel:
    """A lower-case vocabulary whose tokens carry word ends.

    White space never reaches a token, so texts are split there and each
    distinct word is encoded once; words are kept until ``most`` are known.
    A word's end is written as a space after it, which makes the vocabulary
    an ordinary one over bytes.
    """

    def __init__(self, path: str, most: int = 200_000):
        vocabulary, self.added = _read(path)
        symbols = _byte_of_symbol()
        ranks = {}
        for k, i in vocabulary.items():
            end = k.endswith(WORD_END) and k != WORD_END
            ranks[bytes(symbols[c] for c in k.removesuffix(WORD_END)) + b" " * end if end else bytes(symbols[c] for c in k)] = i
        self.encoding = tiktoken.Encoding("word-level", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.path = path
        self.ends = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.ends[[i for b, i in ranks.items() if b.endswith(b" ")]] = True
        self.most = most
        self.known: dict[bytes, bytes] = {}

    @functools.cached_property
    def whole(self):
        """The library's own tokenizer, loaded when a word needs it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _learn(self, words: list[bytes]) -> None:
        pieces, counts, plain, rare = [], [], [], []
        for w in words:
            text = w.decode()
            if not text.isascii():
                if max(text) > LAST_AGREED:
                    rare.append(w)
                    continue
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            if any(t in text for t in self.added):
                rare.append(w)
                continue
            found = WORD_PATTERN.findall(text.lower())
            pieces += found
            counts.append(len(found))
            plain.append(w)
        for w, e in zip(rare, rare and self.whole.encode_batch([w.decode() for w in rare], add_special_tokens=False)):
            self.known[w] = np.array(e.ids, dtype="<u4").tobytes()
        ids = self.encoding.encode_to_numpy(" ".join([*pieces, ""])).astype("<u4")
        after = np.concatenate(([0], np.flatnonzero(self.ends[ids]) + 1)) * 4
        data, piece = ids.tobytes(), 0
        for w, n in zip(plain, counts):
            self.known[w] = data[after[piece] : after[piece + n]]
            piece += n

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned little-endian 32-bit integers."""
        split = [t.encode().split() for t in texts]
        if len(self.known) > self.most:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(list(new))
        known = self.known
        return [b"".join([known[w] for w in words]) for words in split]


@functools.lru_cache(maxsize=2)
def byte_level(path: str) -> ByteLevel:
    return ByteLevel(path)


@functools.lru_cache(maxsize=2)
def word_level(path: str) -> WordLevel:
    return WordLevel(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    import os

    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
