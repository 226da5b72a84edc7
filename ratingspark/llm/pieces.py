"""SentencePiece encoding that tokenises each distinct word in the corpus once.

A chunk is a run of whitespace markers plus the characters up to the next marker. If no vocabulary
piece crosses a chunk boundary, a text's token ids are the concatenation of its chunks' ids.

1. Documents are hashed into blocks of bounded size. This is the only shuffle of the full texts.
2. Each block deduplicates its chunks and hash-partitions them into buckets, so even the most
   frequent word is shuffled only once per block.
3. The buckets form a distributed lookup table of distinct chunks. Each tokenises its chunks once.
4. Each block assembles its token ids from the responses, by each chunk's index in its chunk list.

Texts, chunks and ids are shuffled compressed, as one row per block and bucket rather than per word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from ratingspark.cluster import task_count
from ratingspark.llm.corpus import assign_hash_groups

WORD_START_MARKER = "▁"
BLOCK_BYTES = 12 * 2**20
# A task clears its chunk cache at this size. This affects performance, not correctness.
MAX_TABLE_ENTRIES = 1_000_000
ROWS_PER_BATCH = 256

_REQUESTS_SCHEMA = "bucket int, block int, chunks binary"
_RESPONSES_SCHEMA = "bucket int, block int, lengths binary, ids binary"


def encode(
    documents: DataFrame,
    model_file: str | Path,
    add_bos: bool = False,
    add_eos: bool = True,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, matching SentencePiece's output for each full text.

    With ``round_trip``, the ids are also decoded into a ``decoded`` column in the same pass.

    Only ``doc_id`` and ``text`` are read. A null text is treated as empty and gets only the
    requested BOS and EOS tokens. Invalid UTF-8 bytes are replaced with U+FFFD. Each input row
    produces one output row, including duplicates and rows with null ids.

    Raises:
        ValueError: If the model's pieces can span whitespace.
    """
    spark = documents.sparkSession
    model_bytes = Path(model_file).read_bytes()
    _check_chunks_are_independent(SentencePieceProcessor(model_proto=model_bytes))
    broadcast_model = spark.sparkContext.broadcast(model_bytes)
    # Each task gets one bucket and the same number of blocks.
    n_buckets = task_count(spark)
    texts = assign_hash_groups(documents, "block", block_bytes, multiple_of=n_buckets)

    def load_processor() -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=broadcast_model.value)

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _normalise_and_compress(batches, load_processor())

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_chunk_requests(block, n_buckets)

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_chunk_requests(batches, _ChunkCache(load_processor()))

    def assemble(block: pa.Table, responses: pa.Table) -> pa.Table:
        processor = load_processor()
        prefix_ids = [processor.bos_id()] * add_bos
        suffix_ids = [processor.eos_id()] * add_eos
        batches = _assemble_token_ids(
            block, responses, n_buckets, prefix_ids, suffix_ids
        )
        return pa.Table.from_batches(
            _decode_batches(batches, processor) if round_trip else batches
        )

    normalised = texts.mapInArrow(normalise, "block int, doc_id bigint, marked binary")
    # Both consumers of the blocks reuse the same shuffle.
    blocks = normalised.repartitionById(n_buckets, "block")
    requests = blocks.groupBy("block").applyInArrow(build_requests, _REQUESTS_SCHEMA)
    encoded_chunks = requests.repartitionById(n_buckets, "bucket").mapInArrow(
        encode_requests, _RESPONSES_SCHEMA
    )
    responses = encoded_chunks.repartitionById(n_buckets, "block")
    schema = "doc_id bigint, ids array<int>" + ", decoded string" * round_trip
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(assemble, schema)
    )


def decode(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Return ``doc_id`` and the text ``decoded`` from ``ids``. Null or empty ids give empty text."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decode_batches(
            batches, SentencePieceProcessor(model_proto=broadcast_model.value)
        ):
            yield batch.drop_columns("ids")

    ids = coalesce(array_compact("ids"), array()).cast("array<int>").alias("ids")
    cleaned = encoded.select(col("doc_id").cast("bigint"), ids)
    return cleaned.mapInArrow(decode_partition, "doc_id bigint, decoded string")


def _check_chunks_are_independent(processor: SentencePieceProcessor) -> None:
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if multiword_pieces := [
        piece
        for piece in pieces
        if WORD_START_MARKER in piece.lstrip(WORD_START_MARKER)
    ]:
        raise ValueError(f"Pieces such as {multiword_pieces[0]!r} cross white space")
    if (
        WORD_START_MARKER not in pieces
        or processor.normalize("a b") != f"{WORD_START_MARKER}a{WORD_START_MARKER}b"
    ):
        raise ValueError(
            "The model must put a marker before every word, the first included"
        )


def _normalise_and_compress(
    batches: Iterator[pa.RecordBatch], processor: SentencePieceProcessor
) -> Iterator[pa.RecordBatch]:
    """Apply the model's normalisation and compress. Markers are stored as single-byte spaces."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        normalised = (
            processor.normalize(text.as_py()).replace(WORD_START_MARKER, " ")
            for text in batch["text"]
        )
        compressed = pa.array(
            [compress(text.encode()) for text in normalised], pa.binary()
        )
        yield batch.drop_columns("text").append_column("marked", compressed)


@dataclass(frozen=True)
class _BlockLayout:
    """A block's texts, dictionary-encoded as indices into its distinct chunks.

    The dictionary is sorted by bucket and then by chunk, so it is independent of row order.
    """

    chunks: pa.Array
    buckets: np.ndarray
    positions: np.ndarray
    text_bounds: np.ndarray


def _build_block_layout(block: pa.Table, n_buckets: int) -> _BlockLayout:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = [decompress(compressed) for compressed in block["marked"].to_pylist()]
    text_offsets = np.cumsum([0, *map(len, texts)])
    data = b"".join(texts)
    is_marker = np.frombuffer(data, np.uint8) == ord(" ")
    is_chunk_start = np.zeros(len(data) + 1, bool)
    is_chunk_start[1:-1] = is_marker[1:] & ~is_marker[:-1]
    is_chunk_start[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(chunk_offsets) - 1, buffers
    ).dictionary_encode()

    buckets = (
        np.fromiter(map(crc32, encoded.dictionary.to_pylist()), np.int64) % n_buckets
    )
    distinct_chunks = pa.table({"bucket": buckets, "chunk": encoded.dictionary})
    order = pc.sort_indices(
        distinct_chunks, [("bucket", "ascending"), ("chunk", "ascending")]
    ).to_numpy()
    inverse_order = np.empty(len(order), np.int32)
    inverse_order[order] = np.arange(len(order))
    return _BlockLayout(
        chunks=encoded.dictionary.take(order),
        buckets=buckets[order],
        positions=inverse_order[encoded.indices.to_numpy()],
        text_bounds=np.searchsorted(chunk_offsets, text_offsets),
    )


def _build_chunk_requests(block: pa.Table, n_buckets: int) -> pa.Table:
    """Group a block's distinct chunks into one row per bucket, delimited by a byte invalid in UTF-8."""
    layout = _build_block_layout(block, n_buckets)
    buckets, bucket_offsets = np.unique(layout.buckets, return_index=True)
    compress = zstandard.ZstdCompressor(level=1).compress
    chunks = [
        compress(b"\xff".join(layout.chunks[start:end].to_pylist()))
        for start, end in pairwise([*bucket_offsets, len(layout.chunks)])
    ]
    return pa.table(
        {
            "bucket": pa.array(buckets, pa.int32()),
            "block": pa.repeat(block["block"][0], len(buckets)),
            "chunks": pa.array(chunks, pa.binary()),
        }
    )


class _ChunkCache(dict[bytes, bytes]):
    """A cache of serialised token ids by chunk. Chunks are tokenised on a cache miss."""

    def __init__(self, processor: SentencePieceProcessor):
        self.processor = processor

    def __missing__(self, chunk: bytes) -> bytes:
        if len(self) >= MAX_TABLE_ENTRIES:
            self.clear()
        # SentencePiece restores the leading marker, except for empty input.
        text = chunk[1:].decode().replace(" ", WORD_START_MARKER)
        ids = (
            self.processor.encode(text)
            if text
            else [self.processor.piece_to_id(WORD_START_MARKER)]
        )
        return self.setdefault(chunk, np.array(ids, np.int32).tobytes())


def _encode_chunk_requests(
    batches: Iterator[pa.RecordBatch], cache: _ChunkCache
) -> Iterator[pa.RecordBatch]:
    """Encode each request's chunks in order, yielding their token ids and per-chunk token counts."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        lengths, ids = [], []
        for compressed in batch["chunks"]:
            encoded = [
                cache[chunk]
                for chunk in zstandard.decompress(compressed.as_py()).split(b"\xff")
            ]
            lengths.append(
                compress((np.fromiter(map(len, encoded), np.int32) // 4).tobytes())
            )
            ids.append(compress(b"".join(encoded)))
        columns = [
            *batch.columns[:2],
            pa.array(lengths, pa.binary()),
            pa.array(ids, pa.binary()),
        ]
        yield pa.record_batch(columns, ["bucket", "block", "lengths", "ids"])


def _assemble_token_ids(
    block: pa.Table,
    responses: pa.Table,
    n_buckets: int,
    prefix_ids: list[int],
    suffix_ids: list[int],
) -> Iterator[pa.RecordBatch]:
    """For each document, concatenate ``prefix_ids``, its chunks' token ids and ``suffix_ids``."""

    def decompress_ints(column: pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(zstandard.decompress, column.to_pylist())), np.int32
        )

    layout = _build_block_layout(block, n_buckets)
    responses = responses.sort_by("bucket")
    # Append the BOS and EOS ids as two extra chunks that wrap every text.
    lengths = np.append(
        decompress_ints(responses["lengths"]), [len(prefix_ids), len(suffix_ids)]
    )
    values = np.append(
        decompress_ints(responses["ids"]), np.array(prefix_ids + suffix_ids, np.int32)
    )
    ids_by_chunk = pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )
    prefix_index = [len(lengths) - 2]
    suffix_index = [len(lengths) - 1]
    doc_ids = block["doc_id"].combine_chunks()
    for batch_start in range(0, len(block), ROWS_PER_BATCH):
        bounds = layout.text_bounds[batch_start : batch_start + ROWS_PER_BATCH + 1]
        chunk_indices = [
            (prefix_index, layout.positions[start:end], suffix_index)
            for start, end in pairwise(bounds)
        ]
        gathered = ids_by_chunk.take(
            np.concatenate([part for doc_parts in chunk_indices for part in doc_parts])
        )
        offsets = gathered.offsets.take(bounds - bounds[0] + 2 * np.arange(len(bounds)))
        ids = pa.ListArray.from_arrays(offsets, gathered.values)
        yield pa.record_batch(
            [doc_ids[batch_start : batch_start + ROWS_PER_BATCH], ids],
            ["doc_id", "ids"],
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], processor: SentencePieceProcessor
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        id_lists = (ids.values.to_numpy().tolist() for ids in batch["ids"])
        texts = [processor.decode(ids) if ids else "" for ids in id_lists]
        yield batch.append_column("decoded", pa.array(texts, pa.string()))
