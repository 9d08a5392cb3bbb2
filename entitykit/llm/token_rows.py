"""Packs the token ids of documents into matrices of full rows for training.

Documents are placed by best-fit decreasing: the longest first, each into the row with the
least room that still holds it.  A segment tree over the possible amounts of room finds that
row.  Documents longer than a row are split without loss.  A matrix comes with the cumulative
segment lengths of its rows and with positions that start anew at every segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_TOKENS = 4096
SHARD_TOKENS = 1 << 20
PAD, END, FIRST_BYTE = 0, 1, 2

MATRIX = "shard bigint, matrix int, rows int, row_tokens int, ids binary, positions binary, cu_seqlens array<array<int>>, segments array<struct<doc_id:string,piece:int,row:int,start:int,size:int>>"


def byte_ids(text: str | None) -> np.ndarray:
    """A text's UTF-8 bytes as ids from ``FIRST_BYTE`` on, closed by ``END``."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    return np.append(data.astype(np.uint16) + FIRST_BYTE, np.uint16(END))


def byte_text(ids: np.ndarray) -> str:
    """The text of ``byte_ids``, from all its pieces joined."""
    return (ids[ids >= FIRST_BYTE] - FIRST_BYTE).astype(np.uint8).tobytes().decode("utf-8")


class RoomTree:
    """Counts rows by the room they have left, and finds the least sufficient room."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, times: int) -> None:
        at = room + self.leaves
        while at:
            self.counts[at] += times
            at >>= 1

    def least(self, room: int) -> int | None:
        """The smallest room of at least ``room`` that a row has."""
        at = room + self.leaves
        if not self.counts[at]:
            # climb until a subtree to the right holds a row, then go down its left side
            while at > 1 and (at & 1 or not self.counts[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.counts[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """``(row, start)`` of every segment; ``sizes`` descend and are at most ``capacity``."""
    tree, open_rows, rows, placed = RoomTree(capacity), {}, 0, []
    for size in sizes:
        room = tree.least(size)
        if room is None:
            row, room, rows = rows, capacity, rows + 1
        else:
            row = open_rows[room].pop()
            tree.add(room, -1)
        placed.append((row, capacity - room))
        if room > size:
            open_rows.setdefault(room - size, []).append(row)
            tree.add(room - size, 1)
    return placed


def pack_shard(doc_ids: list, ids: list[np.ndarray], row_tokens: int) -> tuple[np.ndarray, np.ndarray, list[list[int]], list[dict]]:
    """``(ids, positions, cumulative segment lengths, segments)`` of one matrix.

    The last entry of a row's cumulative lengths is where its padding starts.
    """
    pieces = [(len(part[a : a + row_tokens]), d, a // row_tokens) for d, part in enumerate(ids) for a in range(0, len(part), row_tokens)]
    pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
    placed = best_fit_decreasing([p[0] for p in pieces], row_tokens)
    rows = max(row for row, _ in placed) + 1
    matrix = np.full((rows, row_tokens), PAD, dtype=ids[0].dtype)
    positions = np.zeros((rows, row_tokens), dtype=np.uint16 if row_tokens <= 1 << 16 else np.uint32)
    ends: list[list[int]] = [[0] for _ in range(rows)]
    segments = []
    for (size, d, piece), (row, start) in zip(pieces, placed):
        matrix[row, start : start + size] = ids[d][piece * row_tokens : piece * row_tokens + size]
        positions[row, start : start + size] = np.arange(size)
        ends[row].append(start + size)
        segments.append({"doc_id": doc_ids[d], "piece": piece, "row": row, "start": start, "size": size})
    return matrix, positions, ends, segments


def pack_tokens(
    docs: DataFrame, encode: Callable[[str | None], np.ndarray] = byte_ids, row_tokens: int = ROW_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Matrices (see ``MATRIX``) holding the ids of every row of ``docs (doc_id, text)``.

    Documents are packed where they are read, in shards of about ``shard_tokens`` ids; a
    document's pieces stay in one shard, and one longer than a shard has a shard to itself.
    ``ids`` and ``positions`` are row-major, little-endian unsigned integers, of 16 bits with
    the default settings.  A null text is an empty one: its only id is ``END``.  Rows without
    an id, and repeated rows, are packed like any other.
    """
    schema = pa.schema([
        ("shard", pa.int64()), ("matrix", pa.int32()), ("rows", pa.int32()), ("row_tokens", pa.int32()),
        ("ids", pa.binary()), ("positions", pa.binary()), ("cu_seqlens", pa.list_(pa.list_(pa.int32()))),
        ("segments", pa.list_(pa.struct([
            ("doc_id", pa.string()), ("piece", pa.int32()), ("row", pa.int32()), ("start", pa.int32()), ("size", pa.int32()),
        ]))),
    ])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, doc_ids, ids, shard = 0, 0, [], [], 0

        def full() -> pa.RecordBatch:
            matrix, positions, ends, segments = pack_shard(doc_ids, ids, row_tokens)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "matrix": number, "rows": len(matrix), "row_tokens": row_tokens, "ids": matrix.tobytes(),
                "positions": positions.tobytes(), "cu_seqlens": ends, "segments": segments,
            }], schema=schema)

        for part in parts:
            for doc_id, text, shard in zip(*(part.column(i).to_pylist() for i in range(3))):
                own = encode(text)
                if held and held + len(own) > shard_tokens:
                    yield full()
                    number, held, doc_ids, ids = number + 1, 0, [], []
                doc_ids.append(doc_id)
                ids.append(own)
                held += len(own)
        if ids:
            yield full()

    rows = docs.select(F.col("doc_id").cast("string"), "text", F.spark_partition_id().cast("long"))
    return rows.mapInArrow(run, MATRIX)


def unpack(matrix: pd.Series) -> dict[str, np.ndarray]:
    """The ids of each document of one matrix, its pieces joined in order."""
    ids = np.frombuffer(matrix["ids"], dtype=np.uint16).reshape(matrix["rows"], matrix["row_tokens"])
    found: dict[str, list[np.ndarray]] = {}
    for s in sorted(matrix["segments"], key=lambda s: s["piece"]):
        found.setdefault(s["doc_id"], []).append(ids[s["row"], s["start"] : s["start"] + s["size"]])
    return {doc_id: np.concatenate(parts) for doc_id, parts in found.items()}


def corpus_token_rows(spark: SparkSession, root: str) -> DataFrame:
    """The corpus as packed matrices of byte ids."""
    return pack_tokens(spark.read.parquet(f"{root}/documents.parquet"))
