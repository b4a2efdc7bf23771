"""Pack documents into training sequences using best-fit decreasing (Ding et al., "Fewer Truncations Improve ...").

Only documents longer than a sequence are split, into full windows and a remainder. Chunks are hash-partitioned evenly
across shards. Each shard assigns its chunks, longest first, to the open sequence with the smallest sufficient remaining
capacity. A segment tree over the remaining capacities finds that sequence in logarithmic time.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from starmart.llm.frames import map_partitions, store, sanitize_text
from starmart.llm.tokenizing import TOKEN_TYPE, Encoder

# Each distinct word is looked up once per batch, so larger batches save more lookups.
_TEXT_BATCH_BYTES = 4 << 20
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class BestFitPacker:
    """Packs chunks into sequences of ``window_size`` tokens, choosing the fullest sequence that fits each chunk."""

    def __init__(self, window_size: int):
        self._window = window_size
        self._leaves = 1 << window_size.bit_length()
        # Leaf c is true if some sequence has exactly c free tokens. An inner node is true if any leaf below it is.
        self._occupied = [False] * (2 * self._leaves)
        self._with_room = defaultdict(list)
        self._sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence index and the chunk's offset within it."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"A piece of {length} tokens does not fit sequences of {self._window}"
            )
        if capacity := self._tightest_room(length):
            sequence_index = self._with_room[capacity].pop()
            self._update(capacity)
        else:
            capacity = self._window
            sequence_index = self._sequences
            self._sequences += 1
        if capacity > length:
            self._with_room[capacity - length].append(sequence_index)
            self._update(capacity - length)
        return sequence_index, self._window - capacity

    def _tightest_room(self, length: int) -> int:
        """Return the smallest remaining capacity of at least ``length``, or 0 if there is none."""
        node = self._leaves + length
        while not self._occupied[node]:
            while node % 2:
                node //= 2
            if node == 0:
                return 0
            node += 1
        while node < self._leaves:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        return node - self._leaves

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._occupied[node] = bool(self._with_room[capacity])
        while node := node // 2:
            self._occupied[node] = (
                self._occupied[2 * node] or self._occupied[2 * node + 1]
            )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, window_size: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split the token ids into full windows and a remainder.

    Each chunk has a ``doc_id``, a ``start`` offset within the document's ``doc_tokens`` tokens, a ``length``, and
    ``ids`` encoded as little-endian unsigned 32-bit integers. Null or empty text produces only ``end_id``. Every row is
    treated as a document, including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    encoder = Encoder.from_file(docs.sparkSession, tokenizer_path)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // window_size)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = concat_ranges(0, chunk_counts) * window_size
            lengths = np.minimum(token_counts[doc_indices] - starts, window_size)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": to_binary_array(
                    np.insert(token_ids, offsets[1:], end_id),
                    lengths_to_offsets(lengths),
                ),
            }

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return map_partitions(texts, chunk_partition, _CHUNK_SCHEMA, _TEXT_BATCH_BYTES)


def pack_chunks(
    chunks: DataFrame, window_size: int, pieces_per_shard: int = 20_000
) -> DataFrame:
    """Assign each ``tokenize_and_chunk`` row a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Only ``doc_id``, ``start`` and ``length`` are required, and the first two break ties in length. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and other columns pass through. Sequence ids are unique but not
    consecutive. Empty input produces empty output.
    """
    chunks = store(chunks.drop("sequence_id", "offset"))
    num_shards = max(1, math.ceil(chunks.count() / pieces_per_shard))
    # Chunks with a null id are keyed by their position in the materialized table, which is stable across task retries.
    doc_key = F.coalesce("doc_id", F.monotonically_increasing_id())
    sharded_chunks = chunks.withColumn(
        "sequence_id", F.pmod(F.xxhash64(doc_key, "start", "length"), F.lit(num_shards))
    )
    partitioned_chunks = sharded_chunks.repartitionById(
        num_shards, F.col("sequence_id").cast("int")
    )
    sorted_chunks = partitioned_chunks.sortWithinPartitions(
        F.desc("length"), "doc_id", "start"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        packer = BestFitPacker(window_size)
        for batch in batches:
            sequence_indices, offsets = np.array(
                [packer.place(length) for length in batch["length"].to_numpy().tolist()]
            ).T
            sequence_ids = (
                sequence_indices * num_shards + batch["sequence_id"].to_numpy()
            )
            yield dict(
                zip(batch.column_names, batch.columns),
                sequence_id=sequence_ids,
                offset=offsets,
            )

    return map_partitions(
        sorted_chunks, pack_partition, f"{sharded_chunks.schema.toDDL()}, offset bigint"
    )


def assemble_sequences(
    packed_chunks: DataFrame, window_size: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, chunk ``offsets`` and padded token ``ids``.

    A sequence is padded to ``window_size`` unless its length is a power of two, which already batches efficiently.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded_ids = F.rpad(
        token_ids,
        window_size * TOKEN_TYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_TYPE).tobytes()),
    )
    token_ids = F.when(F.bit_count("length") == 1, token_ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.offset").alias("offsets"),
        token_ids.alias("ids"),
    )
