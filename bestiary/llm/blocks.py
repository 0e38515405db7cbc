"""Compute exact corpus-wide n-gram counts and join them back to the documents that contain the n-grams.

Emitting one row per n-gram would shuffle many times the corpus size. Instead, documents are grouped into *blocks* of
word IDs. Each block pre-aggregates its n-grams and sends each *shard* of the hash space one packed row of sorted keys
and values. The shard sums by key and responds in request order, so responses can omit the keys. Even a very frequent
n-gram is sent at most once per block, and the number of shards scales with the corpus.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from bestiary.llm.arrays import changes, list_array, split_text_batches
from bestiary.llm.words import hash_whitespace_words
from bestiary.llm.workspace import Workspace

# Target text bytes per block and keys per shard. These bound per-task memory usage.
BLOCK_BYTES = 8 * 2**20
SHARD_KEYS = 2**20

_REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, amounts array<binary>"
_COUNT_STATS_SCHEMA = (
    "struct<seen: bigint, once: bigint, twice: bigint, totals: array<bigint>>"
)
_RESPONSE_SCHEMA = (
    f"block bigint, shard bigint, sums array<binary>, census {_COUNT_STATS_SCHEMA}"
)
_COUNT_STATS_ARROW_TYPE = pa.struct(
    {
        "seen": pa.int64(),
        "once": pa.int64(),
        "twice": pa.int64(),
        "totals": pa.list_(pa.int64()),
    }
)
# Header of a packed array: element count and bytes per value.
_HEADER_FORMAT = "<QB"


@dataclass(frozen=True)
class Block:
    """A batch of documents whose words are dictionary-encoded against a block-local ``vocabulary`` of word hashes."""

    documents: pa.Table
    lengths: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class AggregateResponse:
    """The corpus-wide sums of each amount, for each key that a block requested.

    Among the blocks with a nonzero first amount for a key, exactly one ``owns`` that key.
    """

    sums: list[np.ndarray]
    owns: np.ndarray


# Takes a block and its previous responses, and returns distinct keys and the block's amounts for them.
RequestBuilder = Callable[
    [Block, pa.Table | None], tuple[np.ndarray, Sequence[np.ndarray]]
]


class BlockedCorpus:
    """A DataFrame's ``text`` column, tokenized on whitespace, ASCII-lowercased and stored in blocks."""

    def __init__(self, df: DataFrame, workspace: Workspace):
        self._work = workspace
        self._carried = df.drop("text").schema
        schema = StructType.fromDDL(
            "n_words bigint, lengths binary, vocabulary binary, words binary"
        )
        schema.add("documents", ArrayType(self._carried))
        blocks_df = df.mapInArrow(partial(_make_blocks, BLOCK_BYTES), schema)
        self._blocks, metrics = workspace.store_and_measure(
            blocks_df.selectExpr("monotonically_increasing_id() AS block", "*"),
            keys="sum(n_words + size(documents))",
        )
        self._shards = (metrics["keys"] or 0) // SHARD_KEYS + 1

    def tally(
        self, question: RequestBuilder, earlier: DataFrame | None = None
    ) -> DataFrame:
        """Sum the amounts by key across all blocks and materialize the responses for :func:`read_response`.

        Summing the ``census`` column gives the number of keys whose first sum is positive (``seen``), one (``once``)
        or two (``twice``), and the ``totals`` of each amount.
        """
        request_fn = partial(_build_requests, question, self._shards)
        if earlier is None:
            requests_df = self._blocks.mapInArrow(
                partial(_build_request_batches, request_fn), _REQUEST_SCHEMA
            )
        else:
            requests_df = self._beside(earlier).applyInArrow(
                lambda block, responses: request_fn(block, responses), _REQUEST_SCHEMA
            )
        return self._work.store(
            requests_df.groupBy("shard").applyInArrow(_sum_shard, _RESPONSE_SCHEMA)
        )

    def per_document(
        self,
        responses_df: DataFrame,
        func: Callable[[Block, pa.Table], dict],
        columns_ddl: str,
    ) -> DataFrame:
        """Return the input rows without ``text``, plus the columns ``func`` computes from a block and its responses."""

        def add_columns(row: pa.Table, block_responses: pa.Table) -> pa.Table:
            block = _read_block(row)
            passthrough_columns = dict(
                zip(block.documents.column_names, block.documents.columns)
            )
            return pa.table(passthrough_columns | func(block, block_responses))

        schema = StructType(
            [*self._carried.toNullable(), *StructType.fromDDL(columns_ddl)]
        )
        return self._beside(responses_df).applyInArrow(add_columns, schema)

    def _beside(self, responses_df: DataFrame):
        return self._blocks.groupBy("block").cogroup(responses_df.groupBy("block"))


def read_response(responses: pa.Table, keys: np.ndarray) -> AggregateResponse:
    """Decode a block's response rows from one aggregation, in the order of the requested ``keys``."""
    sort_order = np.argsort(keys)
    columns = []
    for values in _unpack_columns(responses.sort_by("shard")["sums"]):
        columns.append(np.empty(len(keys), np.int64))
        columns[-1][sort_order] = values
    return AggregateResponse(columns[:-1], columns[-1] > 0)


def _make_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, block_bytes):
        hashed_chunks = [
            hash_whitespace_words(chunk["text"])
            for chunk in split_text_batches([batch], 2**18)
        ]
        encoded = pa.array(
            np.concatenate([hashes for hashes, _ in hashed_chunks])
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary.to_numpy()
        # Assign the smallest IDs to the most frequent words to improve compression.
        frequency_order = np.argsort(-np.bincount(word_ids))
        yield pa.record_batch(
            {
                "n_words": [len(word_ids)],
                "lengths": [
                    _pack(
                        np.concatenate(
                            [np.diff(offsets) for _, offsets in hashed_chunks]
                        )
                    )
                ],
                "vocabulary": [vocabulary[frequency_order].astype("<u8").tobytes()],
                "words": [_pack(np.argsort(frequency_order)[word_ids])],
                "documents": list_array(
                    batch.drop_columns("text").to_struct_array(),
                    np.array([0, len(batch)]),
                ),
            }
        )


def _read_block(row: pa.Table | pa.RecordBatch) -> Block:
    lengths, vocabulary, word_ids = (
        row[name][0].as_py() for name in ("lengths", "vocabulary", "words")
    )
    documents = pa.Table.from_struct_array(row["documents"][0].values)
    return Block(
        documents, _unpack(lengths), np.frombuffer(vocabulary, "<u8"), _unpack(word_ids)
    )


def _build_request_batches(
    ask: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(len(batch)):
            yield from ask(batch.slice(index, 1), None).to_batches()


def _build_requests(
    question: RequestBuilder,
    shards: int,
    row: pa.Table | pa.RecordBatch,
    earlier: pa.Table | None,
) -> pa.Table:
    keys, amounts = question(_read_block(row), earlier)
    sort_order = np.argsort(keys)
    keys, amounts = keys[sort_order], [amount[sort_order] for amount in amounts]
    shard_ids = ((keys >> 32) * np.uint64(shards) >> 32).astype(np.int64)
    shard_starts = np.flatnonzero(changes(shard_ids))
    shard_slices = [slice(*pair) for pair in pairwise([*shard_starts, len(keys)])]
    return pa.table(
        {
            "block": np.full(len(shard_slices), row["block"][0].as_py()),
            "shard": shard_ids[shard_starts],
            "keys": pa.array(
                [_pack_sorted(keys[shard_slice]) for shard_slice in shard_slices],
                pa.binary(),
            ),
            "amounts": _pack_columns(amounts, shard_slices),
        }
    )


def _sum_shard(requests: pa.Table) -> pa.Table:
    requests = requests.sort_by("block")
    requested_keys = [_unpack_sorted(keys) for keys in requests["keys"].to_pylist()]
    distinct_keys, key_ids = np.unique(
        np.concatenate(requested_keys), return_inverse=True
    )
    amounts = _unpack_columns(requests["amounts"])
    sums = [np.bincount(key_ids, amount).astype(np.int64) for amount in amounts]

    nonzero_indices = np.flatnonzero(amounts[0])
    owner_indices = np.full(len(distinct_keys), len(key_ids))
    np.minimum.at(owner_indices, key_ids[nonzero_indices], nonzero_indices)
    is_owner = owner_indices[key_ids] == np.arange(len(key_ids))

    block_slices = [
        slice(*pair) for pair in pairwise(np.cumsum([0, *map(len, requested_keys)]))
    ]
    count_stats = (
        (sums[0] > 0).sum(),
        (sums[0] == 1).sum(),
        (sums[0] == 2).sum(),
        [total.sum() for total in sums],
    )
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "sums": _pack_columns(
                [*(total[key_ids] for total in sums), is_owner], block_slices
            ),
            "census": pa.array(
                [count_stats] + [None] * (len(block_slices) - 1),
                _COUNT_STATS_ARROW_TYPE,
            ),
        }
    )


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd after a byte shuffle that groups bytes of equal significance."""
    byte_width = (int(values.max(initial=1)).bit_length() + 7) // 8
    byte_planes = (
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes()
    )
    return struct.pack(_HEADER_FORMAT, len(values), byte_width) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _unpack(packed: bytes) -> np.ndarray:
    count, byte_width = struct.unpack_from(_HEADER_FORMAT, packed)
    byte_planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :],
        count * byte_width,
        "zstd",
        asbytes=True,
    )
    values = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(byte_planes, np.uint8).reshape(byte_width, count)
    ):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Delta-encode sorted keys: store the first key, then the much smaller differences between consecutive keys."""
    return keys[:1].astype("<u8").tobytes() + _pack(np.diff(keys))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(
        np.concatenate(
            [np.frombuffer(packed, "<u8", 1), _unpack(packed[8:]).view(np.uint64)]
        )
    )


def _pack_columns(columns: Sequence[np.ndarray], slices: Sequence[slice]) -> pa.Array:
    return pa.array(
        [[_pack(column[chunk]) for column in columns] for chunk in slices],
        pa.list_(pa.binary()),
    )


def _unpack_columns(rows: pa.ChunkedArray) -> list[np.ndarray]:
    return [
        np.concatenate([_unpack(chunk) for chunk in chunks])
        for chunks in zip(*rows.to_pylist())
    ]
