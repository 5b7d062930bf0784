"""Size-balanced sharding by range partitioning on sampled splitters.

A record's sort key is a pair: the 64-bit hash of its group, and a sub-key for oversized groups.
Keys are sampled in proportion to record size, and the sample quantiles split the key space into
ranges. Range sizes are then computed exactly; a range that is too large for a task, or that crosses
a shard boundary, is resampled and split again. Each shard is a contiguous sequence of ranges. Only
splitters and range totals are collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from salesmart.functions.expressions import aggregate, listed, with_columns
from salesmart.llm.corpus import TEXT_EXPR, pack_row, unpack_row
from salesmart.session import materialize

RECORD_SIZE = f"CAST(octet_length({TEXT_EXPR}) AS bigint) + 8"
# Cap the size of a range, and of an unsplit group, both as a fraction of a shard and in bytes.
RANGES_PER_SHARD = 64
MAX_RANGE_BYTES = 1 << 30

_SAMPLES_PER_SPLITTER = 8
# A range that crosses a shard boundary is split into this many subranges to locate the boundary.
_BOUNDARY_SUBRANGES = 64
_SORT_KEY = "struct(hash, part)"
_RANGE_WINDOW = "OVER (PARTITION BY span ORDER BY hash, part, member)"


def assign_shards(
    rows: DataFrame,
    shards: int,
    size: str = RECORD_SIZE,
    group: str = "text",
    identity: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (consecutive position within the shard) columns.

    ``size``, ``group`` and ``identity`` are SQL expressions. Records are placed in a seeded random
    order that keeps each group contiguous. A group is split only at a shard boundary, and only if
    it exceeds the range size limit. Shard sizes deviate from the mean by at most the larger of that
    limit and the largest record, so a shard may be empty when there are few records.

    Null is a valid group or identity, and a size that is null or below 1 counts as 1. Duplicate
    rows each get their own slot. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    records = pack_row(
        rows,
        size=f"greatest(CAST({size} AS bigint), 1)",
        hash=f"xxhash64({seed}, {group})",
        part="0L",
        member=f"xxhash64({identity})",
    )
    weights = materialize(_aggregate_sizes(records), "weights")
    total_size, max_record_size = weights.selectExpr(
        "coalesce(sum(size), 1)", "max(largest)"
    ).first()
    size_limit = max(
        min(total_size // (shards * RANGES_PER_SHARD), MAX_RANGE_BYTES),
        max_record_size or 1,
    )
    records, weights = _subdivide_large_groups(records, weights, size_limit)
    ranges = _compute_balanced_ranges(weights, total_size, shards, size_limit)

    shard_ids = []
    slot_offsets = []
    shard_row_counts = Counter()
    for key_range, end in zip(
        ranges, accumulate(key_range.size for key_range in ranges)
    ):
        shard = (2 * end - key_range.size) * shards // (2 * total_size)
        shard_ids.append(shard)
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += key_range.rows
    bucketed = with_columns(
        records, span=_range_index_expr([key_range.low for key_range in ranges[1:]])
    )
    offset_in_range = f"row_number() {_RANGE_WINDOW} - 1"
    return unpack_row(
        bucketed,
        shard=f"CAST({_bigint_array_literal(shard_ids)}[span] AS int)",
        slot=f"{_bigint_array_literal(slot_offsets)}[span] + {offset_in_range}",
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to a new folder as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _aggregate_sizes(records: DataFrame) -> DataFrame:
    return aggregate(
        records,
        ["hash", "part", "member"],
        size="sum(size)",
        largest="max(size)",
        rows="count(*)",
    )


def _subdivide_large_groups(
    records: DataFrame, weights: DataFrame, size_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Assign a separate ``part`` to each member of an oversized group; such groups are few.

    Members keep the group's hash, so they stay contiguous but can be split across ranges.
    """

    def build_oversized_filter(totals: DataFrame, key_expr: str) -> str | None:
        keys = (
            totals.where(f"size > {size_limit} AND rows > 1")
            .selectExpr(key_expr)
            .collect()
        )
        return (
            f"{key_expr} IN ({listed(f'{row[0]}L' for row in keys)})" if keys else None
        )

    group_totals = aggregate(weights, ["hash"], size="sum(size)", rows="sum(rows)")
    if not (is_oversized := build_oversized_filter(group_totals, "hash")):
        return records, weights
    part_expr = f"if({is_oversized}, member, part)"
    records = with_columns(records, part=part_expr)
    weights = with_columns(weights, part=part_expr)
    if not (is_oversized := build_oversized_filter(weights, "xxhash64(hash, member)")):
        return records, weights
    # These rows share a key, so salt it with a generated ID and materialize to keep the ID stable.
    salted_part = "xxhash64(part, monotonically_increasing_id())"
    salted = materialize(
        with_columns(records.where(is_oversized), part=salted_part), "repeats"
    )
    return (
        records.where(f"NOT {is_oversized}").unionByName(salted),
        weights.where(f"NOT {is_oversized}").unionByName(_aggregate_sizes(salted)),
    )


def _compute_balanced_ranges(
    weights: DataFrame, total_size: int, shards: int, size_limit: int
) -> list[Row]:
    """Return ranges in key order.

    Only a single-key range may exceed the size limit or cross a shard boundary.
    """
    splitters, sizes, split_counts = (
        [],
        [total_size],
        [math.ceil(2 * total_size / size_limit)],
    )
    ranges, iteration = [], 0
    while any(split_counts):
        iteration += 1
        # Also split at each pending range's last key, to make progress even if its sample is empty.
        last_keys = (
            key_range.high for key_range, count in zip(ranges, split_counts) if count
        )
        sampled = _sample_splitters(weights, splitters, sizes, split_counts, iteration)
        ranges = _collect_range_stats(
            weights, sorted({*splitters, *sampled, *last_keys})
        )
        splitters = [key_range.low for key_range in ranges[1:]]
        sizes = [key_range.size for key_range in ranges]
        split_counts = []
        for key_range, end in zip(ranges, accumulate(sizes)):
            crosses_boundary = (
                (end - key_range.size) * shards // total_size + 1
            ) * total_size < end * shards
            size_splits = (
                math.ceil(2 * key_range.size / size_limit)
                if key_range.size > size_limit
                else 0
            )
            boundary_splits = _BOUNDARY_SUBRANGES if crosses_boundary else 0
            split_counts.append(
                max(size_splits, boundary_splits)
                if key_range.low < key_range.high
                else 0
            )
    return ranges


def _sample_splitters(
    weights: DataFrame,
    splitters: Sequence[Row],
    sizes: Sequence[int],
    split_counts: Sequence[int],
    seed: int,
) -> list[Row]:
    """Return weighted sample quantiles that split each range into about its requested count."""
    strides = (
        max(size // count, 1) if count else 0
        for size, count in zip(sizes, split_counts)
    )
    bucketed = with_columns(weights, span=_range_index_expr(splitters))
    bucketed = with_columns(
        bucketed, stride=f"{_bigint_array_literal(strides)}[span]"
    ).where("stride > 0")
    # Each sampled key represents this many bytes. Larger keys are always sampled, at their own size.
    sample_interval = f"stride DIV {_SAMPLES_PER_SPLITTER} + 1"
    sample = bucketed.where(
        f"pmod(xxhash64({seed}, hash, part, member), {sample_interval}) < size"
    )
    sample = with_columns(sample, weight=f"greatest(size, {sample_interval})")
    cumulative = with_columns(sample, upto=f"sum(weight) {_RANGE_WINDOW}")
    quantiles = cumulative.where("upto DIV stride > (upto - weight) DIV stride")
    return [row.key for row in quantiles.selectExpr(f"{_SORT_KEY} AS key").collect()]


def _collect_range_stats(weights: DataFrame, splitters: Sequence[Row]) -> list[Row]:
    bucketed = with_columns(weights, span=_range_index_expr(splitters), key=_SORT_KEY)
    totals = aggregate(
        bucketed,
        ["span"],
        size="sum(size)",
        rows="sum(rows)",
        low="min(key)",
        high="max(key)",
    )
    return sorted(totals.collect())


def _range_index_expr(splitters: Sequence[Row]) -> str:
    """Build a SQL binary search that counts the sorted splitters at or below a row's key."""
    steps = listed(
        str(1 << power) for power in range(len(splitters).bit_length(), -1, -1)
    )
    splitter_hash, splitter_part = (
        f"get({_bigint_array_literal(splitter[field] for splitter in splitters)}, passed + step - 1)"
        for field in ("hash", "part")
    )
    splitter_le_key = f"{splitter_hash} < hash OR ({splitter_hash} = hash AND {splitter_part} <= part)"
    return f"aggregate(array({steps}), 0, (passed, step) -> passed + if({splitter_le_key}, step, 0))"


def _bigint_array_literal(values: Iterable[int]) -> str:
    """Build an array literal from a single string, which parses quickly and is constant-folded."""
    text = ",".join(map(str, values))
    return f"CAST({f'''split('{text}', ',')''' if text else 'array(NULL)'} AS array<bigint>)"
