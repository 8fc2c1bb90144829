"""Byte-pair encoding and decoding of texts of any length.

Encoding one long run of characters takes time that grows faster than its
length.  So a text above ``leaf`` characters is halved until its parts are
short, the parts are encoded side by side, and the halves are joined from the
bottom up.

Where two halves meet, the split may have cut a token.  A cut between two
kinds of characters, such as a letter and a space, never does: the vocabulary's
pattern splits there anyway.  Halves are cut at such a place if one lies near
the middle.  Otherwise the middle lies in one long run of letters, digits,
signs or spaces, which byte-pair merges treat as one piece.  Then a window
around the join is encoded again and grows until its first and last token
agree with what the two sides have there.  An encoding is the right one if
every two neighbouring tokens would also stay apart on their own, and an
agreeing window leaves only such neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from partsmart.llm.store import table
from partsmart.llm.vocabularies import ByteLevel, byte_level, vocabulary_path

#: A place where the pattern always splits: after a letter, digit or sign (no apostrophe, which may open "'s"), before another kind.
SAFE_CUT = regex.compile(r"(?<=\p{L})(?=[^\p{L}])|(?<=\p{N})(?=[^\p{N}])|(?<=[^\s\p{L}\p{N}'])(?=[\s\p{L}\p{N}])")


def _middle(text: str) -> tuple[int, bool]:
    """Where to halve a text, and whether the pattern splits there in any case."""
    half = len(text) // 2
    found = SAFE_CUT.search(text, half, half + len(text) // 4)
    return (found.start(), True) if found else (half, False)


def _starts(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte offset of each token, and the end."""
    return np.concatenate(([0], np.cumsum(lengths[ids])))


def _whole_character(data: bytes, at: int) -> bool:
    return at >= len(data) or data[at] & 0xC0 != 0x80


def join(left: np.ndarray, right: np.ndarray, left_text: str, right_text: str, model: ByteLevel, lengths: np.ndarray, window: int = 64) -> np.ndarray:
    """The encoding of two neighbouring parts of one run, given the encoding of each."""
    a, b = left_text.encode(), right_text.encode()
    at_a, at_b = _starts(left, lengths), _starts(right, lengths)
    while window < len(a) + len(b):
        i = int(np.searchsorted(at_a, max(0, len(a) - window)))
        j = int(np.searchsorted(at_b, min(len(b), window), side="right")) - 1
        window *= 2
        if i >= len(left) or j < 1 or not (_whole_character(a, at_a[i]) and _whole_character(b, at_b[j])):
            continue
        again = model.encoding.encode_to_numpy((a[at_a[i] :] + b[: at_b[j]]).decode())
        if (i == 0 or again[0] == left[i]) and (j == len(right) or again[-1] == right[j - 1]):
            return np.concatenate((left[:i], again, right[j:]))
    return model.encoding.encode_to_numpy(left_text + right_text)


def _encode_tree(text: str, model: ByteLevel, lengths: np.ndarray, leaf: int, threads: int) -> np.ndarray:
    leaves: list[str] = []

    def split(part: str):
        if len(part) <= leaf:
            leaves.append(part)
            return len(leaves) - 1
        at, safe = _middle(part)
        return split(part[:at]), split(part[at:]), part, at, safe

    tree = split(text)
    encoded = [np.array(x, dtype=np.uint32) for x in model.encoding.encode_ordinary_batch(leaves, num_threads=threads)]

    def merged(node) -> np.ndarray:
        if isinstance(node, int):
            return encoded[node]
        left, right, part, at, safe = node
        left, right = merged(left), merged(right)
        return np.concatenate((left, right)) if safe else join(left, right, part[:at], part[at:], model, lengths)

    return merged(tree)


class Encoder:
    """Encodes and decodes whole texts with one byte-level vocabulary file."""

    def __init__(self, path: str, leaf: int = 8192, threads: int = 1):
        self.model, self.leaf, self.threads = byte_level(path), leaf, threads
        self.lengths = np.zeros(max(self.model.bytes_of) + 1, dtype=np.int64)
        for i, b in self.model.bytes_of.items():
            self.lengths[i] = len(b)
        self.added = regex.compile("(" + "|".join(map(regex.escape, self.model.added)) + ")") if self.model.added else None

    def encode(self, text: str) -> list[int]:
        """Ids of a text.  Strings of added tokens become those tokens, as in the ``tokenizers`` library."""
        if len(text) <= self.leaf and not (self.added and self.added.search(text)):
            return self.model.encoding.encode_ordinary(text)
        ids: list[int] = []
        for part in self.added.split(text) if self.added else [text]:
            if part in self.model.added:
                ids.append(self.model.added[part])
            elif part:
                ids += _encode_tree(part, self.model, self.lengths, self.leaf, self.threads).tolist()
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.model.bytes_of.__getitem__, ids)).decode(errors="replace")


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, ids)``: token ids of every whole text.  Null texts count as empty and have no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in batches:
            for rows in _slices(batch):
                ids = [encoder.encode(t or "") for t in rows["text"].to_pylist()]
                yield pa.record_batch([rows["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def _slices(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Short runs of a batch, so that only their results are in memory at once."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def fingerprint_round_trips(docs: DataFrame, path: str) -> DataFrame:
    """Token count of every text, with digests of its ids and of the text decoded from them.

    The ids themselves stay in the task: no text and no list of ids is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        written = {i: str(i) for i in encoder.model.bytes_of}
        for batch in batches:
            for rows in _slices(batch):
                counts, ids_sha, text_sha = [], [], []
                for text in rows["text"].to_pylist():
                    ids = encoder.encode(text or "")
                    counts.append(len(ids))
                    ids_sha.append(hashlib.sha256(",".join(map(written.__getitem__, ids)).encode()).hexdigest())
                    text_sha.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                yield pa.record_batch(
                    [rows["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents with the byte-level vocabulary of 50,000 merges."""
    return fingerprint_round_trips(table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"))
