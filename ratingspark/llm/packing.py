"""Pack token ids into fixed-length training sequences, with little padding and no truncation.

Documents are hashed into pools of bounded size, which also shuffles them for training. A task
tokenises one pool at a time and packs it with best-fit decreasing. A document that fits in a
sequence is never split. A longer one is split into full sequences plus a remainder, and each
segment records its source document and offset. A pool holds thousands of documents, so packing
pools independently adds negligible padding.

Each output row is one sequence:

- ``pool``, ``sequence_no``: the unique key.
- ``input_ids``, ``position_ids``: rows of two matrices, as little-endian unsigned integers of
  ``item_bytes`` bytes. Positions restart at 0 with every segment. Padding has position 0.
- ``cu_seqlens``: cumulative segment lengths starting at 0, as variable-length attention expects.
- ``doc_ids``, ``doc_offsets``: each segment's source document and its token offset within it.
"""

import base64
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ratingspark.llm.best_fit import best_fit_decreasing
from ratingspark.llm.corpus import assign_hash_groups
from ratingspark.operators.skew import repartition_evenly

POOL_BYTES = 8 * 2**20

# The pre-tokenisation pattern used by byte-level BPE vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokeniser's regex engine overflows its stack on very long runs, so texts are encoded in parts.
MAX_PART_CHARACTERS = 50_000
_UP_TO_LAST_WORD = re.compile(r".*\S(?= \S)", re.DOTALL)

SEQUENCES_SCHEMA = pa.schema(
    {
        "pool": pa.int32(),
        "sequence_no": pa.int32(),
        "item_bytes": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The id after the highest rank is the EOS and padding token."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    pool_bytes: int = POOL_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents and pack them into fixed-length sequences. The output is deterministic.

    Only ``doc_id`` and ``text`` are read. A null or empty text is packed as a single EOS token.
    Duplicate rows and null ids are preserved. A run of over 50,000 characters without a space
    between words is tokenised in parts, which decode to the same text. Invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one id")
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, broadcast_vocabulary.value, sequence_length)

    pooled = assign_hash_groups(documents, "pool", pool_bytes, seed=seed)
    return (
        repartition_evenly(pooled, "pool")
        .groupBy("pool")
        .applyInArrow(pack, from_arrow_schema(SEQUENCES_SCHEMA))
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences to a new Parquet directory and read them back.

    Spark's commit protocol ensures that task retries leave no partial or duplicate shards.
    """
    # Token rows are unique, so skip dictionary encoding. Small row groups allow batch-wise loading.
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(16 * 2**20),
    }
    sequences.write.options(**options).parquet(
        path, mode="errorifexists", compression="zstd"
    )
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def sequences_to_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str
) -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` into a matrix. Requires at least one sequence."""
    dtype = f"<u{sequences['item_bytes'][0].as_py()}"
    return np.frombuffer(b"".join(sequences[column].to_pylist()), dtype).reshape(
        len(sequences), -1
    )


def _pack_pool(pool: pa.Table, vocabulary: Vocabulary, seq_len: int) -> pa.Table:
    encoding = vocabulary.encoding()
    eos_id = vocabulary.end_id
    dtype = np.dtype("<u2" if max(eos_id, seq_len - 1) < 2**16 else "<u4")
    pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    segments = []
    for doc_id, text in zip(pool["doc_id"].to_pylist(), pool["text"]):
        parts = [
            np.array(encoding.encode_ordinary(part), dtype)
            for part in _split_text(text.as_py())
        ]
        ids = np.concatenate([*parts, np.array([eos_id], dtype)])
        segments += [
            (doc_id, offset, ids[offset : offset + seq_len])
            for offset in range(0, len(ids), seq_len)
        ]

    rows = []
    position_range = np.arange(seq_len, dtype=dtype)
    for segment_indices in best_fit_decreasing(
        [len(ids) for _, _, ids in segments], seq_len
    ):
        doc_ids, offsets, ids = zip(*(segments[i] for i in segment_indices))
        cu_seqlens = np.cumsum([0, *map(len, ids)])
        padding = np.zeros(seq_len - cu_seqlens[-1], dtype)
        positions = [position_range[: len(segment)] for segment in ids]
        rows.append(
            {
                "pool": pool["pool"][0].as_py(),
                "sequence_no": len(rows),
                "item_bytes": dtype.itemsize,
                "input_ids": np.concatenate([*ids, padding + eos_id]).tobytes(),
                "position_ids": np.concatenate([*positions, padding]).tobytes(),
                "cu_seqlens": cu_seqlens.tolist(),
                "doc_ids": doc_ids,
                "doc_offsets": offsets,
            }
        )
    return pa.Table.from_pylist(rows, SEQUENCES_SCHEMA)


def _split_text(text: str) -> Iterator[str]:
    """Split text into parts of bounded length, at pre-tokenisation boundaries where possible."""
    start = 0
    while len(text) - start > MAX_PART_CHARACTERS:
        match = _UP_TO_LAST_WORD.match(text, start, start + MAX_PART_CHARACTERS)
        end = match.end() if match else start + MAX_PART_CHARACTERS
        yield text[start:end]
        start = end
    yield text[start:]
