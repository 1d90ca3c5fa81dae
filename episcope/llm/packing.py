"""Pack documents into fixed-length training sequences with next to no padding.

Documents are dealt into random groups. In each group, whole sequences are cut off long
documents, and the rests are placed by first-fit decreasing, with a tournament tree over the free
space of the open sequences. What space stays free is filled by cutting documents of the emptiest
sequences, so at most one sequence per group is short; it is cut into powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.encoding import corpus_encoder

GROUP_TOKENS = 4_000_000
_SCHEMA = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class SpaceTree:
    """Free space per open sequence; finds the first sequence with enough of it.

    A tournament tree: every inner node holds the larger free space of its two children.
    """

    def __init__(self, places: int, size: int):
        self.leaves = 1 << max(0, places - 1).bit_length()
        self.most = [size] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Take ``length`` from the first sequence that has it: (sequence, free space before)."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        found, free = node - self.leaves, most[node]
        most[node] = free - length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found, free


def first_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Indices of ``lengths`` per sequence of at most ``size``, longest first."""
    tree = SpaceTree(len(lengths), size)
    sequences: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at, _ = tree.place(lengths[i])
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(i)
    return sequences


def plan_group(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces that hold every token of a group once."""
    full = [[(d, s, size)] for d, n in enumerate(lengths) for s in range(0, n - size + 1, size)]
    rests = [(d, n - n % size, n % size) for d, n in enumerate(lengths) if n % size]
    packed = [[rests[i] for i in s] for s in first_fit_decreasing([r[2] for r in rests], size)]
    filled = lambda sequence: sum(piece[2] for piece in sequence)
    packed.sort(key=filled, reverse=True)
    low, high = 0, len(packed) - 1
    while low < high:  # the emptiest sequence gives its pieces to fill the fullest ones
        free = size - filled(packed[low])
        if not free:
            low += 1
        elif not packed[high]:
            high -= 1
        else:
            d, s, n = packed[high].pop()
            if n > free:
                packed[high].append((d, s + free, n - free))
            packed[low].append((d, s, min(n, free)))
    packed = [s for s in packed if s]
    if packed and filled(packed[-1]) < size:
        packed.extend(_powers_of_two(packed.pop()))
    return full + packed


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    left = sum(p[2] for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out = []
        while room:
            d, s, n = pieces.pop()
            if n > room:
                pieces.append((d, s + room, n - room))
            out.append((d, s, min(n, room)))
            room -= out[-1][2]
        yield out


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit integers. A null or
    empty text is one end-of-document id. Rows that share an id, or have none, are packed as
    separate documents. An empty table gives no rows. ``size`` must be a power of two.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = corpus_encoder(tokenizer_dir)
        next_sequence = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0

        def flush() -> pd.DataFrame:
            nonlocal next_sequence, ids, tokens, held
            rows = []
            for sequence in plan_group([len(t) for t in tokens], size):
                offset = 0
                for d, start, length in sequence:
                    crc = zlib.crc32(memoryview(tokens[d])[start : start + length])
                    rows.append((ids[d], start, length, crc, len(tokens[d]), next_sequence, offset))
                    offset += length
                next_sequence += 1
            ids, tokens, held = [], [], 0
            names = [id_col, *(c.split()[0] for c in _SCHEMA.split(", "))]
            out = pd.DataFrame(rows, columns=names)
            return out.astype({id_col: "Int64"}) if id_type in ("bigint", "int") else out

        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                ids.append(None if pd.isna(doc_id) else doc_id)
                tokens.append(encoder.encode(text))
                held += len(tokens[-1])
                if held >= GROUP_TOKENS:
                    yield flush()
        if ids:
            yield flush()

    dealt = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartition(
        F.xxhash64(F.lit(seed), "id", F.substring("text", 1, 64))
    )
    return dealt.mapInPandas(pack, f"`{id_col}` {id_type}, {_SCHEMA}")
