"""Mix sources to target weights with a golden-ratio (low-discrepancy) schedule.

Each source is shuffled once per epoch into a stream of words, which is split into fixed-size blocks.
Slot ``i`` of the mix maps to the point ``i / golden ratio`` modulo 1. The cumulative weights map that
point to a source, and the slot's rank within the source selects its block. As a result, every
contiguous range of the mix approximates the target weights, not just the mix as a whole. All steps
use native Spark expressions.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockclock.llm.frames import (
    join_results,
    bisect_right,
    array_literal,
    document_key,
    get_shuffle_partitions,
    unique_column_name,
    stored,
    with_duplicate_index,
)
from dockclock.llm.texts import WORD_PATTERN, text_or_empty, word_count
from dockclock.operators.ordered import with_running_total_by_period

Source = str | None
Weights = Mapping[Source, float]

_SOURCE_SCHEMA = """struct<source: string, source_no: int, source_size: bigint, source_rows: bigint,
    target: double, quota: bigint>"""


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``sources`` holds each source's size and target. ``pieces`` is the schedule: each row places
    ``length`` words of document ``key``, from word ``start``, at ``offset`` in the block of a ``slot``.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and the words ``taken``."""
        key_cols = ("key", "source", "size", "copy")
        zero_usage = self.sizes.selectExpr(*key_cols, "0L AS taken")
        piece_usage = self.pieces.selectExpr(*key_cols, "length AS taken")
        totals = (
            zero_usage.union(piece_usage)
            .groupBy(*key_cols)
            .agg(F.sum("taken").alias("taken"))
        )
        return _join_sources(totals, self.sources).select(
            "key", "key.doc_id", "source", "size", "source_size", "target", "taken"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents, whole and unchanged, repeated as often as they are sampled.

        The one document per source that is truncated by the target counts if at least half of it is
        sampled. Duplicate rows are indistinguishable, so each is repeated their average number of times.
        """
        copies_col = unique_column_name(docs, "copies")
        map_entry_sql = "struct(struct(source), times)"
        counts = self.usage().filter("size > 0").groupBy("key", "source")
        counts = counts.agg(F.expr("int(round(sum(taken) / sum(size))) AS times"))
        counts = counts.filter("times > 0").groupBy("key")
        counts = counts.agg(
            F.expr(f"map_from_entries(collect_list({map_entry_sql})) AS {copies_col}")
        )
        num_copies = F.try_element_at(
            copies_col, F.struct(F.col("source").cast("string").alias("source"))
        )
        with_counts = join_results(docs, counts, **{copies_col: F.lit(None)})
        return with_counts.withColumn(
            copies_col, F.explode(F.array_repeat(F.lit(0), num_copies))
        ).drop(copies_col)

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mix as one row per block, with its ``slot``, ``source`` and ``words``."""
        pieces_by_doc = self.pieces.groupBy("key").agg(
            F.collect_list(
                F.struct("slot", "source", "offset", "start", "length")
            ).alias("pieces")
        )
        return (
            docs.select(document_key().alias("key"), "text")
            .dropDuplicates(["key"])
            .join(pieces_by_doc, "key")
            .select(
                "pieces",
                F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
            )
            .selectExpr(
                """inline(transform(pieces, p -> struct(p.slot, p.source, p.offset,
                    slice(words, int(p.start) + 1, int(p.length)) AS words)))"""
            )
            .groupBy("slot", "source")
            .agg(
                F.expr(
                    "flatten(array_sort(collect_list(struct(offset, words))).words) AS words"
                )
            )
        )


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, share: float, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate ``share`` of the total word count across sources in proportion to their weights.

    Each source is capped at ``max_epochs`` times its size, and any excess goes to the other sources.
    """
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    if share < 0 or any(weight < 0 for weight in active_weights.values()):
        raise ValueError("weights and share must not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        uncapped_target = remaining_words * active_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def golden_ratio_stride(num_slots: int) -> int:
    """Return a stride such that ``stride / num_slots`` approximates the inverse golden ratio.

    The stride is coprime to ``num_slots``, so its multiples visit every point once and each source
    gets exactly its number of blocks. The smaller the terms of the continued fraction, the more
    evenly the sources interleave.
    """

    def max_partial_quotient(stride: int) -> int:
        dividend, max_quotient = num_slots, 0
        while stride:
            max_quotient, dividend, stride = (
                max(max_quotient, dividend // stride),
                stride,
                dividend % stride,
            )
        return max_quotient

    ideal = round(num_slots * (math.sqrt(5) - 1) / 2)
    candidates = (
        s for s in range(max(ideal - 64, 1), ideal + 65) if math.gcd(s, num_slots) == 1
    )
    return min(
        candidates,
        key=lambda stride: (max_partial_quotient(stride), abs(stride - ideal)),
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    lookup = F.broadcast(sources.withColumnRenamed("source", "listed"))
    return df.join(lookup, F.expr("source <=> listed")).drop("listed")


def _rank_slots(
    spark: SparkSession, block_counts: list[int], num_periods: int
) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block``, its rank among that source's slots."""
    num_slots = sum(block_counts)
    point = F.expr(
        f"bigint(cast(id AS decimal(19, 0)) * {golden_ratio_stride(num_slots)} % {num_slots or 1})"
    )
    assignments = spark.range(num_slots).select(
        F.col("id").alias("slot"),
        bisect_right(list(accumulate(block_counts)), point).alias("source_no"),
    )
    period = F.expr(f"slot div {num_slots // num_periods + 1}")
    ranked = with_running_total_by_period(
        assignments, ["source_no"], period, ["slot"], "1", "rank"
    )
    return ranked.selectExpr("slot", "source_no", "rank - 1 AS block")


def _split_into_blocks(
    df: DataFrame, block_words: int, seed: int, rows_per_period: int
) -> DataFrame:
    """Concatenate each source's rows, reshuffled per epoch, and split into blocks up to its quota."""
    shuffled = (
        df.filter("size > 0 AND quota > 0")
        .selectExpr("*", "explode(sequence(0, (quota - 1) div source_size)) AS epoch")
        .selectExpr(
            "*",
            f"shiftrightunsigned(xxhash64({seed:d}L, epoch, key, copy), 11) AS draw",
        )
    )
    period = F.expr(
        f"struct(epoch, floor(draw / {2**53} * source_rows / {rows_per_period}) AS part)"
    )
    order_cols = ["draw", "key", "copy"]
    with_offsets = with_running_total_by_period(
        shuffled, ["source_no"], period, order_cols, "size", "reach"
    )
    blocks_sql = f"sequence(origin div {block_words}, (stop - 1) div {block_words})"
    return (
        with_offsets.selectExpr(
            "*", "reach - size AS origin", "least(reach, quota) AS stop"
        )
        .filter("origin < quota")
        .selectExpr("*", f"explode({blocks_sql}) AS block")
        .selectExpr("*", f"greatest(origin, block * {block_words}) AS begin")
        .selectExpr(
            *("key", "source", "size", "copy", "source_no", "block", "epoch"),
            f"begin - block * {block_words} AS offset",
            "begin - origin AS start",
            f"least(stop, (block + 1) * {block_words}) - begin AS length",
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
    max_sources: int = 100_000,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, using no document over ``max_epochs`` times.

    ``weights`` is keyed by the ``source`` column; a callable receives the sorted sources, nulls last.
    Each source contributes its target, rounded to whole words, and only its last block may be partial.
    The source table is broadcast, so more than ``max_sources`` sources raises ``ValueError``.

    Null is treated as a regular source, and sources without a weight are excluded. Null and empty
    texts have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows and rows
    with null ids are each counted. Ordering is hash-based, so the plan is deterministic. Empty input
    produces an empty mix.
    """
    spark = docs.sparkSession
    sizes = docs.select(
        document_key().alias("key"),
        F.col("source").cast("string"),
        word_count(text_or_empty()).alias("size"),
    )
    sizes = stored(with_duplicate_index(sizes))
    totals = sizes.groupBy("source").agg(F.sum("size"), F.count("*"))
    totals = totals.orderBy(F.asc_nulls_last("source")).limit(max_sources + 1).collect()
    if len(totals) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them or raise max_sources"
        )
    words_by_source = {source: size for source, size, _ in totals}
    weights = weights(list(words_by_source)) if callable(weights) else weights
    targets = compute_source_targets(words_by_source, weights, share, max_epochs)
    source_records = [
        {
            "source": source,
            "source_no": source_no,
            "source_size": size,
            "source_rows": row_count,
            "target": float(targets[source]),
            "quota": round(targets[source]),
        }
        for source_no, (source, size, row_count) in enumerate(totals)
    ]
    sources = spark.range(1, numPartitions=1).select(
        F.inline(array_literal(source_records, _SOURCE_SCHEMA))
    )
    # Compute running totals in periods much smaller than a shuffle partition, so that even the
    # largest source does not cause skew.
    num_periods = 8 * get_shuffle_partitions(docs)
    rows_per_period = sum(row_count for _, _, row_count in totals) // num_periods + 1
    pieces = _split_into_blocks(
        _join_sources(sizes, sources), block_words, seed, rows_per_period
    )
    slots = _rank_slots(
        spark,
        [-(-record["quota"] // block_words) for record in source_records],
        num_periods,
    )
    return MixPlan(
        sizes, sources, pieces.join(slots, ["source_no", "block"]).drop("source_no")
    )
