"""Harmonic bin packing of documents into training sequences.

Based on Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (1985). A piece longer than capacity / (j + 1)
and at most capacity / j is in size class j, and a sequence of that class holds exactly j pieces. The last class
concatenates all shorter pieces. Each task keeps one open sequence per class and is independent of the other
tasks, so a corpus is tokenized and packed in one pass without a shuffle.

The classic algorithm wastes about a sixth of all token positions on padding. To reduce this, a document that
underfills its slot is split: its head exactly fills a slot of the next class, and the remainder is reclassified.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    crc32,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    rpad,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waystone.llm.tokenizing import ID_BYTES, DocumentEncoder, ids_to_bytes

TOKENS_PER_BATCH = 1 << 20

_SEQUENCE_SCHEMA = (
    "size_class int, n_tokens bigint, ids binary,"
    " pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"
)


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> _Piece:
        return _Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start * ID_BYTES : stop * ID_BYTES],
        )


@dataclass(frozen=True)
class HarmonicClasses:
    """Size class configuration for harmonic packing.

    A document is split if the unused space in its slot exceeds `max_waste` times its length. A `max_waste` of 1
    or more gives the classic algorithm, where only documents longer than `capacity` are split to fit a class.
    """

    capacity: int = 4096
    count: int = 32
    max_waste: float = 0.02

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.count < 1 or self.max_waste < 0:
            raise ValueError(
                "capacity and count must be positive, and max_waste must not be negative"
            )

    def of(self, length: int) -> int:
        """Return the size class for a piece length, or 0 if it exceeds the sequence capacity."""
        return min(self.capacity // length, self.count)

    def cuts(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the (start, stop) token offsets of each piece of a document."""
        start = 0
        while not self._fits(length - start, self.max_waste * length):
            stop = start + self.capacity // (self.of(length - start) + 1)
            yield start, stop
            start = stop
        yield start, length

    def _fits(self, length: int, max_padding: float) -> bool:
        size_class = self.of(length)
        return (
            size_class == self.count
            or size_class > 0
            and self.capacity // size_class - length <= max_padding
        )


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    classes: HarmonicClasses = HarmonicClasses(),
) -> DataFrame:
    """Pack documents into one row per sequence: `sequence_id`, `size_class`, `n_tokens`, `ids` and `pieces`.

    `ids` are little-endian unsigned 32-bit integers, without padding. Each entry in `pieces` has a `doc_id`,
    a `start` within the document's `doc_tokens` tokens, a `length`, and an `offset` within the sequence.

    Every input token belongs to exactly one piece. Null or empty text encodes to just the end id, long text is
    split to fit, duplicate rows are packed separately, and a null `doc_id` stays null. Other columns are
    ignored, and empty input returns no sequences. Sequence ids are unique but not consecutive, and which
    documents share a sequence depends on how the input is partitioned.
    """
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    broadcast_encoder = encoder.broadcast(documents.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch in batches:
            encoded_texts = broadcast_encoder.value.encode_all(batch["text"])
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoded_texts, strict=True
            ):
                yield _Piece(doc_id, len(ids) // ID_BYTES, 0, ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            _Packer(classes).pack(encode_batches(batches)),
            max(1, TOKENS_PER_BATCH // classes.capacity),
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sequences = documents.select("doc_id", "text").mapInArrow(pack_partition, schema)
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output to one row per piece, with its `ids` and their checksum `ids_crc32`."""
    piece_ids = expr(
        f"substring(ids, CAST(offset * {ID_BYTES} + 1 AS INT), CAST(length * {ID_BYTES} AS INT))"
    )
    pieces = sequences.select(
        "sequence_id", "size_class", "ids", inline("pieces")
    ).withColumn("ids", piece_ids)
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def pad_sequences(
    sequences: DataFrame, pad_id: int, capacity: int = HarmonicClasses.capacity
) -> DataFrame:
    """Convert `pack_documents` output to training rows: `sequence_id`, `ids`, `boundaries` and `doc_ids`.

    `ids` are right-padded to `capacity` with `pad_id`. Piece i belongs to `doc_ids[i]` and spans `boundaries[i]`
    to `boundaries[i + 1]`, so attention can be masked per piece. Padding starts at the last boundary.
    A sequence longer than `capacity` raises an error instead of being truncated.
    """
    padded_ids = rpad("ids", capacity * ID_BYTES, lit(ids_to_bytes([pad_id])))
    length_error = raise_error(f"A sequence is longer than {capacity} tokens")
    return sequences.select(
        "sequence_id",
        when(col("n_tokens") <= capacity, padded_ids)
        .otherwise(length_error)
        .alias("ids"),
        array_append("pieces.offset", col("n_tokens")).alias("boundaries"),
        col("pieces.doc_id").alias("doc_ids"),
    )


class _Packer:
    """Packs one task's documents, keeping one open sequence per size class."""

    def __init__(self, classes: HarmonicClasses):
        self.classes = classes
        self.open: dict[int, list[_Piece]] = defaultdict(list)
        self.room = classes.capacity

    def pack(self, documents: Iterable[_Piece]) -> Iterator[dict]:
        last_class = self.classes.count
        for document in documents:
            for start, stop in self.classes.cuts(document.length):
                yield from self._place(document.part(start, stop))
        # Flush incomplete sequences into the last class, so a task ends with at most one partial sequence.
        for size_class in sorted(self.open.keys() - {last_class}):
            for piece in self.open.pop(size_class):
                yield from self._append(piece)
        if self.open[last_class]:
            yield self._close(last_class)

    def _place(self, piece: _Piece) -> Iterator[dict]:
        size_class = self.classes.of(piece.length)
        if size_class == self.classes.count:
            yield from self._append(piece)
            return
        self.open[size_class].append(piece)
        if len(self.open[size_class]) == size_class:
            yield self._close(size_class)

    def _append(self, piece: _Piece) -> Iterator[dict]:
        """Append a piece to the last size class, carrying any overflow into the next sequence."""
        while piece.length:
            chunk_length = min(piece.length, self.room)
            self.open[self.classes.count].append(piece.part(0, chunk_length))
            piece = piece.part(chunk_length, piece.length)
            self.room -= chunk_length
            if not self.room:
                self.room = self.classes.capacity
                yield self._close(self.classes.count)

    def _close(self, size_class: int) -> dict:
        pieces = self.open.pop(size_class)
        offsets = list(accumulate((piece.length for piece in pieces), initial=0))
        return {
            "size_class": size_class,
            "n_tokens": offsets[-1],
            "ids": b"".join(piece.ids for piece in pieces),
            "pieces": [
                (p.doc_id, p.start, p.length, p.doc_tokens, offset)
                for p, offset in zip(pieces, offsets)
            ],
        }
