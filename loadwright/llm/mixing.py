"""Weighted source mixing by Sainte-Lague (Webster) apportionment, using only DataFrame operations.

The mix consists of fixed-size token blocks. Each block is allocated in turn to the source with the highest quotient
``target / (2 * allocated blocks + 1)``. Every prefix of the shard sequence therefore matches the target proportions to
within about one block, as does each shard. A source's documents are concatenated in a seeded order, and its blocks read
consecutive ranges of that token stream, wrapping around when it is exhausted.

Per-document and per-block data is distributed across all tasks, even within a single source. Only the sources table is
sorted in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadwright.errors import ConfigurationError
from loadwright.functions.columns import sum_or_zero
from loadwright.operators.joins import lookup_side
from loadwright.operators.ordering import with_exclusive_running_total
from loadwright.workspace import checkpoint


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    The mix contains ``share`` times the corpus token count and samples each token at most ``max_repeats`` times. The
    block size is ``block_tokens``, reduced if the mix would otherwise have fewer than ``min_blocks`` blocks, so that a
    small corpus meets its targets as closely as a large one.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_tokens: int = 1024
    min_blocks: int = 2**14
    shard_blocks: int = 2**12
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(
                self.max_repeats, self.block_tokens, self.min_blocks, self.shard_blocks
            )
            < 1
        ):
            raise ConfigurationError(
                "the share must not be negative, and all counts must be positive"
            )


@dataclass(frozen=True)
class MixResult:
    """The result of mixing sources.

    ``documents`` holds each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and sampled
    token count (``taken``). ``quotas`` holds the number of ``blocks`` per ``shard`` and ``source``. ``pieces`` is the
    read plan: ``length`` tokens at offset ``start`` in ``doc_id``, for each ``shard``, ``source`` and ``block``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of ``docs`` as many times as it is sampled, rounded to whole documents.

        Rows with the same id and source are indistinguishable, so their copies are split evenly between them.
        """
        copies = (
            F.round(try_divide(F.sum("taken"), F.sum("size")))
            .cast("int")
            .alias("copies")
        )
        copy_counts = (
            self.documents.groupBy(struct("doc_id", "source").alias("key"))
            .agg(copies)
            .where("copies > 0")
        )
        keyed_rows = docs.select(
            struct("*").alias("row"), struct("doc_id", "source").alias("key")
        )
        return keyed_rows.join(lookup_side(copy_counts), "key").select(
            inline(array_repeat("row", "copies"))
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    position = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = array(*map(lit, weights))[position % len(weights)].alias("weight")
    return docs.select("source").distinct().select("source", weight)


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
) -> MixResult:
    """Sample each ``source`` in proportion to its ``weight``, using ``size`` as the document token count.

    A source too small for its share is repeated ``max_repeats`` times, and the shortfall is redistributed among the
    others. Sources without a positive weight are excluded. Null is a valid source, and a null size is treated as 0, so
    that document is not sampled. Long documents can span many blocks. Every row counts as a document, even if its id is
    null or duplicated. Quotient ties go to the source that sorts first, and the result is deterministic. Other columns
    are ignored, and empty input returns no rows.
    """
    doc_sizes = checkpoint(
        docs.select(
            "doc_id", "source", greatest(size.cast("bigint"), lit(0)).alias("size")
        )
    )
    sources = lookup_side(
        _with_blocks(_with_targets(doc_sizes, weights, settings), settings)
    )
    quotas = checkpoint(apportion_blocks(sources, settings.shard_blocks))
    block_counts = quotas.groupBy("rank").agg(F.sum("blocks").alias("won"))
    token_budget = least(
        coalesce("won", lit(0)) * col("block_tokens"),
        settings.max_repeats * col("source_size"),
    )
    allocations = lookup_side(
        sources.join(block_counts, "rank", "left").withColumn("allowed", token_budget)
    )

    ranked = doc_sizes.join(sources, col("source").eqNullSafe(col("name"))).select(
        "doc_id", "size", "rank"
    )
    sort_key = xxhash64("doc_id", lit(settings.seed))
    doc_offsets = with_exclusive_running_total(
        ranked, ["rank", sort_key, "doc_id", "size"], "size", "position"
    ).join(allocations, "rank")
    doc_offsets = doc_offsets.withColumns(
        {"position": col("position") - col("source_start"), "source": col("name")}
    )

    epoch_size = greatest("source_size", lit(1))
    partial_epoch_tokens = least(
        greatest(col("allowed") % epoch_size - col("position"), lit(0)), "size"
    )
    sampled_tokens = (
        _integer_divide(col("allowed"), epoch_size) * col("size") + partial_epoch_tokens
    )
    return MixResult(
        documents=doc_offsets.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            sampled_tokens.alias("taken"),
        ),
        quotas=quotas.join(sources, "rank").select(
            "shard", col("name").alias("source"), "blocks"
        ),
        pieces=_split_into_block_segments(doc_offsets, quotas, settings.max_repeats),
    )


def apportion_blocks(sources: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Allocate ``total_blocks`` to sources by highest ``target`` quotient, breaking ties by lower ``rank``.

    Returns the number of ``blocks`` and the ``first`` block index per ``shard`` and ``rank``, omitting empty quotas.

    Bounds avoid enumerating every quotient. When H blocks are allocated among S sources, a source with share p gets
    between ``p * (H - S / 2) - 1 / 2`` and ``p * (H + S / 2) + 1 / 2``. At each shard boundary the lower bound is
    allocated up front, and only the few quotients between the bounds are ranked to allocate the remainder.
    """
    global_window = Window.partitionBy()
    active_sources = sources.where("target > 0 AND total_blocks > 0").select(
        "rank", "target", "total_blocks"
    )
    active_sources = active_sources.withColumns(
        {
            "share": col("target") / F.sum("target").over(global_window),
            "slack": count("*").over(global_window) / 2,
        }
    )
    # Generate shard ids in two stages so that no single task has to explode the full range.
    last_shard = _integer_divide(col("total_blocks") - 1, lit(blocks_per_shard))
    stride = 2**10
    shard_ranges = active_sources.withColumn(
        "from", explode(sequence(lit(0), last_shard, lit(stride)))
    ).repartition("from")
    shards = shard_ranges.withColumn(
        "shard", explode(sequence("from", least(col("from") + stride - 1, last_shard)))
    )

    cumulative_blocks = least((col("shard") + 1) * blocks_per_shard, "total_blocks")
    lower_bound = greatest(
        floor(col("share") * (cumulative_blocks - col("slack")) - 0.5), lit(0)
    )
    upper_bound = ceil(col("share") * (cumulative_blocks + col("slack")) + 0.5)
    candidates = shards.withColumns(
        {"house": cumulative_blocks, "granted": lower_bound}
    )
    candidates = candidates.withColumn(
        "held", explode(sequence("granted", upper_bound))
    )
    quotient = col("target") / (2 * col("held") + 1)
    shard_window = Window.partitionBy("shard")
    remaining_blocks = col("house") - F.sum(
        when(col("held") == col("granted"), col("granted"))
    ).over(shard_window)
    candidates = candidates.withColumn(
        "wins",
        row_number().over(shard_window.orderBy(quotient.desc(), "rank"))
        <= remaining_blocks,
    )
    end_offsets = candidates.groupBy("shard", "rank").agg(
        (F.min("granted") + count_if("wins")).alias("until")
    )

    start_offsets = end_offsets.select(
        (col("shard") + 1).alias("shard"), "rank", col("until").alias("first")
    )
    grouped_offsets = end_offsets.unionByName(
        start_offsets, allowMissingColumns=True
    ).groupBy("shard", "rank")
    quotas = grouped_offsets.agg(
        sum_or_zero("first").alias("first"),
        (F.sum("until") - sum_or_zero("first")).alias("blocks"),
    )
    return quotas.where("blocks > 0")


def _with_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each source's ``name``, ``source_size`` and ``target`` token count, computed by water-filling.

    Once the excess is fully redistributed, all uncapped sources have the same tokens per unit of weight. With sources
    sorted by cap-to-weight ratio, that level is the maximum of the levels obtained by capping all preceding sources.
    """
    source_weights = weights.select("source", col("weight").cast("double"))
    combined = doc_sizes.select("source", "size").unionByName(
        source_weights, allowMissingColumns=True
    )
    weight = greatest(F.max("weight"), lit(0.0)).alias("weight")
    sources = combined.groupBy(col("source").alias("name")).agg(
        sum_or_zero("size").alias("source_size"), weight
    )

    cap = (settings.max_repeats * col("source_size")).cast("double")
    global_window = Window.partitionBy()
    cap_ratio_window = Window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "name"
    )
    capped_tokens = coalesce(
        F.sum(cap).over(cap_ratio_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    uncapped_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cap_ratio_window)
        + col("weight")
    )
    tokens_per_weight = try_divide(
        settings.share * F.sum("source_size").over(global_window) - capped_tokens,
        uncapped_weight,
    )
    sources = sources.withColumn("level", when(col("weight") > 0, tokens_per_weight))
    target = least(
        cap, coalesce(col("weight") * F.max("level").over(global_window), lit(0.0))
    )
    return sources.select("name", "source_size", target.alias("target"))


def _with_blocks(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``rank`` and starting token offset, plus the block size and total block count."""
    name_window = Window.orderBy(col("name").asc_nulls_last())
    total_tokens = F.round(F.sum("target").over(Window.partitionBy()))
    block_tokens = greatest(
        least(floor(total_tokens / settings.min_blocks), lit(settings.block_tokens)),
        lit(1),
    )
    return sources.withColumns(
        {
            "rank": row_number().over(name_window),
            "source_start": F.sum("source_size").over(name_window) - col("source_size"),
            "block_tokens": block_tokens,
            "total_blocks": F.round(total_tokens / block_tokens).cast("bigint"),
        }
    )


def _split_into_block_segments(
    doc_offsets: DataFrame, quotas: DataFrame, max_repeats: int
) -> DataFrame:
    """Split each repetition of a document at its source's block boundaries and look up each block's shard."""
    begin = col("begin")
    end = col("end")
    block_tokens = col("block_tokens")
    epochs = doc_offsets.withColumn(
        "pass", explode(sequence(lit(0), lit(max_repeats - 1)))
    )
    epochs = epochs.withColumn(
        "begin", col("pass") * col("source_size") + col("position")
    )
    epochs = epochs.withColumn("end", least(begin + col("size"), "allowed")).where(
        begin < end
    )
    segments = epochs.withColumn(
        "block",
        explode(
            sequence(
                _integer_divide(begin, block_tokens),
                _integer_divide(end - 1, block_tokens),
            )
        ),
    )
    blocks = quotas.withColumn(
        "block", explode(sequence("first", col("first") + col("blocks") - 1))
    )
    segment_start = greatest(begin, col("block") * block_tokens)
    segment_end = least(end, (col("block") + 1) * block_tokens)
    range_columns = (segment_start - begin).alias("start"), (
        segment_end - segment_start
    ).alias("length")
    return segments.join(blocks, ["rank", "block"]).select(
        "shard", "source", "block", "doc_id", *range_columns
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
