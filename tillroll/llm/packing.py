"""Pack documents into training sequences using minimum bin slack bin packing (Gupta and Ho, 1999).

Each full-length piece of a document becomes its own sequence, and the remainder is added to a pool of pieces that
are packed without further splitting. Some length distributions pack poorly, such as many duplicates that each fill
just over half a sequence; setting a slack limit allows a few extra splits in that case. Each task packs its own
partition, so tokens are never shuffled and memory is bounded by the pool size.
"""

from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.rows import sanitize_utf8_text
from tillroll.llm.tasks import ship_library
from tillroll.llm.tokens import ID_TYPE, shared_encoder

PACKED_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens")
    ]
    + [("ids", pa.binary())]
)

_SEQUENCE_BITS = 36
_ROWS_PER_BATCH = 1024


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, max_tokens: int) -> "Piece":
        """Return a slice of up to ``max_tokens`` tokens starting at ``offset``."""
        ids = self.ids[
            offset * ID_TYPE.itemsize : (offset + max_tokens) * ID_TYPE.itemsize
        ]
        return Piece(
            self.doc_id,
            self.start + offset,
            len(ids) // ID_TYPE.itemsize,
            self.doc_tokens,
            ids,
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    pool_size: int = 8192,
    max_slack: int | None = None,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and pack its pieces into sequences of ``capacity`` tokens.

    Returns one row per piece: ``sequence_id``, ``offset`` in the sequence, ``doc_id``, ``start`` in the document,
    ``length``, the document's ``doc_tokens``, and ``ids`` as little-endian unsigned 32-bit integers. Sequence
    ids are unique but not consecutive. Rows are sorted within each partition, so task retries are deterministic.
    ``tokenizer_file`` is read on the driver. Pieces are packed ``pool_size`` at a time.

    Without ``max_slack``, only documents longer than a sequence are split. With it, a sequence with more unused
    tokens than that is filled using one extra split, so at most one sequence per task exceeds the padding limit.

    Null or empty text produces only ``end_id``. Long text is split, never truncated. Duplicate rows and rows with
    a null id are packed normally, with equal-length pieces in id order. Empty input returns no rows.
    """
    if capacity < 1 or pool_size < 1:
        raise ValueError("capacity and pool_size must be at least 1")
    slack_limit = capacity if max_slack is None else max_slack
    if slack_limit < 0:
        raise ValueError("max_slack must not be negative")
    ship_library(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())
    end_token_bytes = np.array([end_id], ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(broadcast_tokenizer.value)
        pieces = (
            piece
            for batch in batches
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
            for piece in _split_document(
                doc_id, encoder.encode(text.as_py() or "") + end_token_bytes, capacity
            )
        )
        sequences = _pack_sequences(pieces, capacity, pool_size, slack_limit)
        rows = _assign_offsets(
            sequences, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=PACKED_PIECE_SCHEMA)

    sorted_docs = documents.select(
        col("doc_id").cast("long"), sanitize_utf8_text()
    ).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(
        pack_partition, from_arrow_schema(PACKED_PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble packed pieces into training rows: ``sequence_id``, ``ids`` padded to ``capacity``, and ``lengths``.

    ``lengths`` lists the piece lengths in order, so a trainer can mask attention across piece boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "placed"
    )
    token_ids = aggregate("placed.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(
        token_ids,
        capacity * ID_TYPE.itemsize,
        lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("placed.length").alias("lengths")
    )


def minimum_slack_windows(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Bin-pack ``lengths`` into windows, filling each as close to ``capacity`` as the remaining lengths allow.

    Each window is seeded with the longest remaining length, since long pieces are the hardest to place last
    (Fleszar and Hindi, 2002). The same combination is reused while enough of its lengths remain.
    """
    remaining_counts = Counter(lengths)
    sorted_lengths = sorted(remaining_counts)
    while sorted_lengths:
        longest = sorted_lengths[-1]
        remaining_counts[longest] -= 1
        window = solve_subset_sum(remaining_counts, sorted_lengths, capacity - longest)
        remaining_counts[longest] += 1
        window[longest] += 1
        repeats = min(
            remaining_counts[length] // count for length, count in window.items()
        )
        for length, count in window.items():
            remaining_counts[length] -= repeats * count
            if not remaining_counts[length]:
                del sorted_lengths[bisect_right(sorted_lengths, length) - 1]
        yield from [sorted(window.elements(), reverse=True)] * repeats


def solve_subset_sum(
    length_counts: Counter, sorted_lengths: list[int], target: int
) -> Counter:
    """Return the subset of ``length_counts`` with the largest total length that does not exceed ``target``.

    Bit s of ``reachable_sums`` is set if the lengths tried so far can sum to s. Lengths are tried longest first
    until ``target`` is reachable, which saves short ones for later windows. The counts are recovered by
    backtracking through the saved bitsets.
    """
    reachable_sums = 1
    mask = (2 << target) - 1
    history = []
    for index in reversed(range(bisect_right(sorted_lengths, target))):
        length = sorted_lengths[index]
        history.append((length, reachable_sums))
        for _ in range(min(length_counts[length], target // length)):
            reachable_sums |= (reachable_sums << length) & mask
        if reachable_sums >> target:
            break

    total = reachable_sums.bit_length() - 1
    selected_counts = Counter()
    for length, previous_sums in reversed(history):
        while not previous_sums >> total & 1:
            total -= length
            selected_counts[length] += 1
    return selected_counts


def _split_document(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[Piece]:
    num_tokens = len(ids) // ID_TYPE.itemsize
    document = Piece(doc_id, 0, num_tokens, num_tokens, ids)
    return (document.part(start, capacity) for start in range(0, num_tokens, capacity))


def _pack_sequences(
    pieces: Iterable[Piece], capacity: int, pool_size: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Pack pieces one pool at a time, carrying the least-filled sequences over to the next pool."""
    pool: list[Piece] = []
    for piece in pieces:
        if piece.length == capacity:
            yield [piece]
            continue
        pool.append(piece)
        if len(pool) >= pool_size:
            sequences, pool = _pack_pool(pool, capacity), []
            while (
                _count_tokens(sequences[-1]) < capacity
                and len(pool) + len(sequences[-1]) <= pool_size // 8
            ):
                pool += sequences.pop()
            for sequence in _fill_sequence_slack(sequences, capacity, max_slack):
                if capacity - _count_tokens(sequence) > max_slack:
                    pool += sequence
                else:
                    yield sequence
    yield from _fill_sequence_slack(_pack_pool(pool, capacity), capacity, max_slack)


def _pack_pool(pool: list[Piece], capacity: int) -> list[list[Piece]]:
    """Pack the pool into minimum-slack sequences without splitting pieces, sorted by descending token count."""
    pieces_by_length = defaultdict(list)
    for piece in reversed(pool):
        pieces_by_length[piece.length].append(piece)
    windows = minimum_slack_windows((piece.length for piece in pool), capacity)
    return sorted(
        ([pieces_by_length[length].pop() for length in window] for window in windows),
        key=_count_tokens,
        reverse=True,
    )


def _fill_sequence_slack(
    sorted_sequences: list[list[Piece]], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Fill sequences whose slack exceeds ``max_slack`` with tokens from the least-filled sequences.

    The input must be sorted by descending token count. Only the last output sequence can exceed ``max_slack``.
    """
    pending = deque(sorted_sequences)
    while pending:
        sequence = pending.popleft()
        slack = capacity - _count_tokens(sequence)
        while slack > max_slack and pending:
            piece = pending[-1].pop()
            if piece.length > slack:
                pending[-1].append(piece.part(slack, capacity))
            elif not pending[-1]:
                pending.pop()
            sequence.append(piece.part(0, slack))
            slack -= sequence[-1].length
        yield sequence


def _count_tokens(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _assign_offsets(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for piece in sequence:
            yield sequence_id, offset, *piece
            offset += piece.length
