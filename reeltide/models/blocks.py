"""Rating cells partitioned by user and packed into blocks for repeated scans during training.

Each block is sorted and indexed once and stored as one compressed value, which avoids Spark's
per-row overhead. Skew is limited: a hot movie is spread across all blocks, and a user contributes
at most one cell per movie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_list, inline, struct

from reeltide.models.arrays import ragged_lists, unnest
from reeltide.models.least_squares import moment_indices
from reeltide.sources.scratch import ScratchDir

CELLS_PER_BLOCK = 250_000
_TOTALS_FIELDS = ("ids", "rating_counts", "rating_sums")
_BLOCKS_SCHEMA = (
    "block int, sides binary, "
    "movies struct<ids: array<bigint>, rating_counts: array<bigint>, rating_sums: array<double>>"
)


@dataclass(frozen=True)
class BlockSide:
    """A block's cells grouped by user or by movie, in ascending order of group size."""

    ids: np.ndarray
    rating_counts: np.ndarray
    rating_sums: np.ndarray
    sizes: np.ndarray
    # Per cell: the index into the opposite side, the rating count and the rating sum.
    partners: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    def moments(self, fixed_factors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (member slice, least-squares moments), using one batched matmul per group size."""
        rank = fixed_factors.shape[1]
        padded = np.pad(fixed_factors, ((0, 0), (0, 1)))
        flat_indices = np.ravel_multi_index(moment_indices(rank), (rank, rank + 1))
        member_slice = cell_slice = slice(0, 0)
        for size, count in zip(*np.unique(self.sizes, return_counts=True)):
            member_slice = slice(member_slice.stop, member_slice.stop + count)
            cell_slice = slice(cell_slice.stop, cell_slice.stop + size * count)
            vectors = padded.take(self.partners[cell_slice], axis=0).reshape(
                count, size, -1
            )
            weighted = vectors * self.counts[cell_slice].reshape(count, size, 1)
            weighted[..., rank] = self.sums[cell_slice].reshape(count, size)
            products = vectors[..., :rank].swapaxes(1, 2) @ weighted
            yield member_slice, products.reshape(count, -1).take(flat_indices, axis=1)


def pack_blocks(cells: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Pack each `tile` of cells into one `block` row holding both `sides`, and store the result."""
    # Spark transfers one long list to Python much faster than the equivalent rows.
    cell_list = collect_list(
        struct("user_id", "movie_id", "rating_count", "rating_sum")
    )
    packed = (
        cells.groupBy("tile")
        .agg(cell_list.alias("cells"))
        .mapInArrow(_pack_tiles, _BLOCKS_SCHEMA)
    )
    # Readers load a whole row group into memory, so write each of these large rows to its own.
    return scratch.store(packed, {"parquet.block.row.count.limit": "1"})


def summarize_block_movies(blocks: DataFrame) -> DataFrame:
    """Return each `movie_id` with its `mean_rating` and the `blocks` that contain its ratings."""
    totals = arrays_zip("movies.ids", "movies.rating_counts", "movies.rating_sums")
    return (
        blocks.select("block", inline(totals))
        .groupBy(col("ids").alias("movie_id"))
        .agg(
            (F.sum("rating_sums") / F.sum("rating_counts")).alias("mean_rating"),
            collect_list("block").alias("blocks"),
        )
    )


def unpack_block(sides: pa.BinaryScalar) -> list[BlockSide]:
    """Deserialize a block into its user side and movie side."""
    block = pa.ipc.open_stream(sides.as_buffer()).read_all()
    return [
        BlockSide(
            **{name: np.asarray(array.values) for name, array in block[side][0].items()}
        )
        for side in ("users", "movies")
    ]


def _pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_pack(batch.slice(i, 1)) for batch in batches for i in range(len(batch)))


def _pack(tile: pa.RecordBatch) -> pa.RecordBatch:
    _, user_ids, movie_ids, *rating_stats = unnest(tile["cells"])
    counts, sums = (np.asarray(values, float) for values in rating_stats)
    user_index = _index_by_frequency(user_ids)
    movie_index = _index_by_frequency(movie_ids)
    columns = []
    for (ids, member_indices), (_, partner_indices) in (
        (user_index, movie_index),
        (movie_index, user_index),
    ):
        order = np.argsort(member_indices * len(counts) + partner_indices)
        side = BlockSide(
            ids=ids.astype(np.int64),
            rating_counts=np.bincount(member_indices, counts).astype(np.int64),
            rating_sums=np.bincount(member_indices, sums),
            sizes=np.bincount(member_indices),
            partners=partner_indices[order].astype(np.int32),
            counts=counts[order],
            sums=sums[order],
        )
        arrays = [ragged_lists(values, [len(values)]) for values in vars(side).values()]
        columns.append(pa.StructArray.from_arrays(arrays, list(vars(side))))
    sides = _serialize_compressed(pa.table(columns, names=["users", "movies"]))
    totals = pa.StructArray.from_arrays(
        [columns[1].field(name) for name in _TOTALS_FIELDS], _TOTALS_FIELDS
    )
    return pa.record_batch({"block": tile["tile"], "sides": [sides], "movies": totals})


def _serialize_compressed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _index_by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids in ascending order of frequency, and each input id's index into them."""
    unique_ids, inverse, counts = np.unique(
        ids, return_inverse=True, return_counts=True
    )
    order = np.argsort(counts, kind="stable")
    return unique_ids[order], np.argsort(order)[inverse]
