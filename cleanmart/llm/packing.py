"""Best-fit packing of documents into training sequences of several allowed lengths.

Implements best-fit decreasing for variable cost and size bin packing (Crainic et al., 2011). Each
piece goes into the open sequence with the smallest remaining capacity that fits it. If none fits,
a new sequence is opened at the size with the lowest cost per token. Finally, each sequence is
shrunk to the cheapest size that holds its tokens.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cleanmart.llm.staging import stage
from cleanmart.operators.rows import repeat_rows


def training_costs(
    sizes: Sequence[int], overhead: float = 64, attention_scale: float = 65_536
) -> dict[int, float]:
    """Return each size's cost in tokens: fixed overhead + length + a quadratic attention term."""
    return {size: overhead + size + size**2 / attention_scale for size in sizes}


def best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list, list, list]:
    """Pack pieces in order, returning their sequence ids and offsets, and each sequence's size."""
    sizes = sorted(costs)
    # Indexed by the smallest size that fits: the size to open a sequence at and to shrink it to.
    open_sizes = [
        min(sizes[i:], key=lambda size: costs[size] / size) for i in range(len(sizes))
    ]
    final_sizes = [min(sizes[i:], key=costs.get) for i in range(len(sizes))]

    loads, sequence_ids, offsets = [], [], []
    free_capacities: list[int] = []
    sequences_by_free_capacity: dict[int, list[int]] = {}
    for length in lengths:
        i = bisect_left(free_capacities, length)
        if i == len(free_capacities):
            sequence_id = len(loads)
            free_capacity = open_sizes[bisect_left(sizes, length)]
            loads.append(0)
        else:
            sequence_id = sequences_by_free_capacity[
                free_capacity := free_capacities[i]
            ].pop()
            if not sequences_by_free_capacity[free_capacity]:
                del sequences_by_free_capacity[free_capacities.pop(i)]
        sequence_ids.append(sequence_id)
        offsets.append(loads[sequence_id])
        loads[sequence_id] += length
        if free_capacity := free_capacity - length:
            if free_capacity not in sequences_by_free_capacity:
                insort(free_capacities, free_capacity)
            sequences_by_free_capacity.setdefault(free_capacity, []).append(sequence_id)
    return (
        sequence_ids,
        offsets,
        [final_sizes[bisect_left(sizes, load)] for load in loads],
    )


def pack_sequences(
    documents: DataFrame, costs: Mapping[int, float], pieces_per_shard: int = 50_000
) -> DataFrame:
    """Pack rows of ``doc_id`` and ``n_tokens`` into sequences of the sizes listed in ``costs``.

    Only documents longer than the largest size are split, into full-size pieces and a remainder.
    Pieces are hash-partitioned into shards of about ``pieces_per_shard``. Each shard is packed
    longest first with ties broken by id, so the result is independent of input order and
    partitioning.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, ``n_tokens``,
    ``sequence_id``, the sequence's ``capacity``, and the piece's ``offset`` in the sequence.

    A document with a null, zero or negative count yields one row with zero tokens and a null
    sequence. Rows with null or duplicate ids are all packed. Empty input yields an empty result.
    """
    if not costs or min(costs) < 1:
        raise ValueError("At least one size is needed, and all must be positive.")
    max_size = max(costs)
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0))
    starts = sequence(lit(0), greatest(total_tokens - 1, lit(0)), lit(max_size))
    pieces = stage(
        documents.select(
            col("doc_id").cast("long"), explode(starts).alias("start"), "n_tokens"
        )
        .withColumn("n_tokens", least(total_tokens - col("start"), lit(max_size)))
        # Number duplicate rows so that they hash to different shards.
        .groupBy("doc_id", "start", "n_tokens")
        .count()
        .transform(repeat_rows, "count", numbered=True)
    )
    num_shards = max(ceil(pieces.count() / pieces_per_shard), 1)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        shard = shard.select(["doc_id", "start", "n_tokens"]).sort_by(sort_keys)
        lengths = [length for length in shard["n_tokens"].to_pylist() if length]
        sequence_ids, offsets, capacities = best_fit(lengths, costs)
        assignments = {
            "sequence_id": [
                local_id * num_shards + key[0].as_py() for local_id in sequence_ids
            ],
            "capacity": [capacities[local_id] for local_id in sequence_ids],
            "offset": offsets,
        }
        null_padding = [None] * (len(shard) - len(lengths))
        for name, values in assignments.items():
            shard = shard.append_column(
                name, pa.array(values + null_padding, pa.int64())
            )
        return shard

    return (
        pieces.withColumn("shard", pmod(xxhash64(*pieces.columns), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            pack_shard,
            "doc_id long, start long, n_tokens long, sequence_id long, capacity long, offset long",
        )
    )
