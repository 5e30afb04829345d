"""Pack documents into training sequences of one length with bounded memory.

Each task keeps a fixed number of open sequences.  A document goes into the fullest one that still has
room for it.  If none has, the fullest is closed.  Leftovers are merged when the input ends.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlake.llm.tokens import tokenizer_json, worker_encoder
from roundlake.llm.words import text_chunks

PIECE_SCHEMA = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tokens binary"
)


@dataclass
class Piece:
    """A run of one document's token ids."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[:length], self.doc_tokens),
            Piece(self.doc_id, self.start + length, self.ids[length:], self.doc_tokens),
        )


@dataclass
class Packer:
    """Places pieces into open sequences; ``place`` and ``finish`` return the sequences that are complete."""

    length: int
    open_sequences: int
    max_padding: int
    rooms: list[tuple[int, int]] = field(default_factory=list)  # (free tokens, number), ascending
    pieces: dict[int, list[Piece]] = field(default_factory=dict)
    opened: int = 0

    def place(self, piece: Piece) -> list[list[Piece]]:
        done = []
        while len(piece) >= self.length:
            head, piece = piece.cut(self.length)
            done.append([head])
        if not len(piece):
            return done
        at = bisect_left(self.rooms, (len(piece), -1))
        if at == len(self.rooms) and len(self.rooms) >= self.open_sequences:
            free, number = self.rooms.pop(0)
            fullest = self.pieces.pop(number)
            if free > self.max_padding:
                head, piece = piece.cut(free)
                fullest.append(head)
            done.append(fullest)
        if at >= len(self.rooms):
            free, number = self.length, self.opened
            self.pieces[number] = []
            self.opened += 1
        else:
            free, number = self.rooms.pop(at)
        self.pieces[number].append(piece)
        if free == len(piece):
            done.append(self.pieces.pop(number))
        else:
            insort(self.rooms, (free - len(piece), number))
        return done

    def finish(self) -> list[list[Piece]]:
        """Merge what is open into full sequences, and the rest into sequences as long as powers of two."""
        left = [piece for _, number in self.rooms for piece in self.pieces[number]]
        self.rooms, self.pieces = [], {}
        total, done = sum(map(len, left)), []
        while total:
            size = self.length if total >= self.length else 1 << (total.bit_length() - 1)
            sequence, free = [], size
            while free:
                piece = left.pop()
                if len(piece) > free:
                    piece, rest = piece.cut(free)
                    left.append(rest)
                sequence.append(piece)
                free -= len(piece)
            done.append(sequence)
            total -= size
        return done


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = 4096,
    end_id: int = 2,
    open_sequences: int = 64,
    max_padding: int = 32,
    with_tokens: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize all documents, end each with ``end_id`` and pack them into sequences.

    Returns one row per piece: the id, ``start`` and ``length`` in the document's ids, ``ids_crc32`` of
    these ids as little-endian unsigned 32-bit numbers, ``doc_tokens`` (the document's ids in all),
    ``sequence_id``, ``offset`` in the sequence and, unless ``with_tokens`` is false, the ids as
    ``tokens``.  Sequences hold ``length`` ids at most.  One that lacks up to ``max_padding`` ids is
    padded; larger gaps are filled with the beginning of the next document.  The last sequences of a
    task have a power of two as length and need no padding.

    Documents are packed where they lie, without a shuffle.  A task holds one Arrow batch of texts and
    ``open_sequences`` sequences.  NULL and empty texts become the end id alone; repeated rows are
    packed each by itself; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, {PIECE_SCHEMA}"

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(definition.value)
        packer = Packer(length, open_sequences, max_padding)
        next_sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            done = []
            for part in text_chunks(batch):
                ids, begins = encoder.encode(part["text"])
                ids = np.insert(ids, begins[1:], end_id)
                begins += np.arange(len(begins))
                for doc_id, begin, end in zip(part["doc_id"], begins[:-1].tolist(), begins[1:].tolist()):
                    done += packer.place(Piece(doc_id, 0, ids[begin:end], end - begin))
            yield piece_rows(done, next_sequence, with_tokens)
            next_sequence += len(done)
        yield piece_rows(packer.finish(), next_sequence, with_tokens)

    pieces = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(pack, schema)
    pieces = pieces.withColumnRenamed("doc_id", id_col)
    return pieces if with_tokens else pieces.drop("tokens")


def piece_rows(sequences: list[list[Piece]], first: int, with_tokens: bool) -> pd.DataFrame:
    rows = []
    for number, sequence in enumerate(sequences, first):
        offset = 0
        for piece in sequence:
            tokens = piece.ids.tobytes() if with_tokens else None
            rows.append((piece.doc_id, piece.start, len(piece), zlib.crc32(piece.ids), piece.doc_tokens, number, offset, tokens))
            offset += len(piece)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tokens"]
    return pd.DataFrame(rows, columns=columns)
