"""Packing documents into training sequences with as little padding as possible.

A sequence is filled by a subset-sum search: it starts with the longest piece
left and adds the combination of other lengths that comes closest to the
sequence's limit.  The combination depends on how many pieces there are of
each length, not on which.  So one count per length is all the search needs,
and a combination that fits many times is used that often at once.  The counts
and the resulting plan are bounded by the sequence length, whatever the number
of documents.  Then every piece finds its place by its rank among the pieces
of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmart.llm.positions import with_positions
from partsmart.llm.store import stored, table
from partsmart.llm.vocabularies import vocabulary_path, word_level

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, path: str, limit: int, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those above ``limit`` tokens.

    Returns the span of each piece and a CRC of its ids.  A null text counts
    as empty and is one piece that holds ``end_id`` alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = word_level(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256).to_pydict()
                rows = []
                for doc, ids in zip(part["doc_id"], model.encode([t or "" for t in part["text"]])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * limit)):
                        cut = ids[start : start + 4 * limit]
                        rows.append((doc, piece, start // 4, len(cut) // 4, zlib.crc32(cut)))
                columns = zip(*rows)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


def fullest(counts: dict[int, int], limit: int) -> dict[int, int]:
    """How many pieces of each length to put into one sequence.

    The longest length comes first.  Bit ``s`` of ``reached`` says that some
    choice of the lengths so far sums to ``s``; longer lengths are tried
    first, and the search ends as soon as the sequence can be filled.
    """
    first = max(counts)
    room = limit - first
    steps: list[tuple[int, int, int]] = []  # length, copies, sums reached before them
    reached, mask = 1, (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        if reached >> room & 1:
            break
        left = min(counts[length] - (length == first), room // length) if length <= room else 0
        copies = 1
        while left > 0:  # 1, 2, 4, ... copies and the rest cover every number of copies
            take = min(copies, left)
            steps.append((length, take, reached))
            reached |= reached << (take * length) & mask
            left -= take
            copies *= 2
    total = reached.bit_length() - 1
    chosen = {first: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= take * length
    return chosen


def plan_sequences(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: rows of length, first rank, pieces per sequence, first sequence, sequences, offset."""
    left = {length: n for length, n in counts.items() if n > 0}
    places, used, sequence = [], dict.fromkeys(left, 0), 0
    while left:
        chosen = fullest(left, limit)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            places.append((length, used[length], n, sequence, times, offset))
            used[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return places


def pack(pieces: DataFrame, limit: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``limit`` tokens.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, and is read twice, so
    it should be a stored table.  Pieces lie in a sequence one after another
    without gaps.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `limit` rows
    places = np.array(sorted(plan_sequences(counts, limit)), dtype=np.int64).reshape(-1, 6)
    length, first, per_sequence, sequence, _, offset = places.T.copy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = {n: np.searchsorted(length, [n, n + 1]) for n in np.unique(length).tolist()}
        for batch in batches:
            size, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            row = np.zeros(len(size), dtype=np.int64)
            for n in np.unique(size).tolist():
                a, b = starts[n]
                mine = size == n
                row[mine] = a + np.searchsorted(first[a:b], rank[mine], side="right") - 1
            into = rank - first[row]
            columns = {name: batch[name] for name in batch.schema.names if name != "_rank"}
            columns["sequence_id"] = pa.array(sequence[row] + into // per_sequence[row])
            columns["offset"] = pa.array(offset[row] + into % per_sequence[row] * size)
            yield pa.record_batch(list(columns.values()), list(columns))

    ranked = with_positions(pieces, ["length"], ["doc_id", "piece"], "_rank")
    kept = [f for f in ranked.schema if f.name != "_rank"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", sequence_id long, offset long"
    return ranked.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, path: str, limit: int = 4096) -> DataFrame:
    """Every document's pieces with their place in a sequence of at most ``limit`` tokens."""
    pieces = stored(token_pieces(docs, path, limit), "packing-pieces")
    return pack(pieces, limit).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens of the lower-case vocabulary."""
    return pack_documents(table(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json"))
