"""Weighted mixing of data sources, in blocks of a fixed number of words.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. Sample how many slots each source fills in each output shard. The counts are multinomial,
   conditioned on the per-source totals, so that the mix meets the targets exactly.
3. Number each source's slots across shards, and map each number to a block with a pseudorandom
   permutation keyed by source and epoch.
4. Join blocks to slots on the block index.

Only DataFrame functions are used. Planning needs only document sizes; text is shuffled only in
``materialize_mix`` and ``pack_blocks``. No step collects a whole source, so sources can be any size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common.frames import checkpoint, prepare, unwrap_rows, text_or_empty
from larder.llm.common.tokens import WORD_PATTERN
from larder.toolkit.relational import skew_join, add_row_numbers, deduplicate_by_key

_SHUFFLE_ROUNDS = 32
_DRAWS_PER_ROW = 4096
# Rows with equal values in these columns are interchangeable.
_ROW_KEY = ["row_hash", "text_hash"]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. Every table uses ``stream`` as a non-null source key.

    - ``sources``: each ``source``, with its ``source_size`` and ``target`` in words.
    - ``layout``: each input row's ``doc_id``, ``size``, and ``offset`` within its source.
    - ``slots``: the ``block``, ``epoch`` and number of ``words`` for each ``shard`` and ``slot``.
      Only a source's last block and its last draw may be partial.
    """

    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return each slot's row spans: ``n_words`` words from the zero-based ``first_word``."""
        block_words = self.block_words
        blocks = F.expr(
            f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
        )
        exploded = self.layout.filter("size > 0").withColumn("block", F.explode(blocks))
        block_start = F.col("block") * block_words - F.col("offset")
        start = F.greatest(block_start, F.lit(0))
        end = F.least(block_start + F.col("words"), "size")
        return (
            exploded.join(self.slots.hint("shuffle_merge"), ["stream", "block"])
            .withColumns({"first_word": start, "n_words": end - start})
            .filter("n_words > 0")
        )

    def taken(self) -> DataFrame:
        """Return each row's size and sampled word count (``taken``), and its source's size and target."""
        join_keys = ["stream", "offset", "size"]
        sampled_counts = (
            self.pieces().groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        )
        rows = self.layout.join(sampled_counts.hint("shuffle_merge"), join_keys, "left")
        return rows.join(self.sources, "stream").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_words`` words, defaulting to the total word count of the documents.

    ``weights`` has a ``source`` and ``weight`` row for each source to sample from. Words are
    allocated in proportion to weight. Each target is capped at ``max_epochs`` times the source's
    size, and the excess is redistributed among the other sources. Each source contributes its
    target, rounded to a whole word. The mix is deterministic for the same rows and ``seed``,
    regardless of partitioning.

    A null source is treated as a regular source, and null or empty text has size 0. Each row is
    counted separately, so duplicate rows and null ids get no special handling. Other columns are
    ignored.
    """
    prepare(documents.sparkSession)
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = checkpoint(
        documents.select(
            "doc_id",
            "source",
            _stream_key(),
            word_count.alias("size"),
            *_row_key_columns(documents),
        )
    )
    sources = checkpoint(_with_targets(doc_sizes, weights, total_words, max_epochs))

    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    bucket = F.pmod(sort_key, F.lit(math.isqrt(doc_sizes.count()) + 1))
    layout = _with_offsets(
        doc_sizes.drop("source"), ["stream"], bucket, [sort_key, *_ROW_KEY], "size"
    )

    quotas = _with_draws(sources, block_words)
    shard_counts = _sample_shard_counts(quotas, shard_blocks, seed)
    slots = _assign_blocks_to_slots(shard_counts, quotas, block_words, seed)
    return MixPlan(sources, checkpoint(layout), checkpoint(slots), block_words)


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = documents.select("source").distinct()
    numbered = add_row_numbers(sources, [F.asc_nulls_last("source")], "place", after=-1)
    weight = F.lit([float(value) for value in cycle])[F.col("place") % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def materialize_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows the plan was built from, once for each epoch that samples their words.

    The text of a partially sampled row contains only the sampled words, each with its trailing
    whitespace. All other columns are unchanged.
    """
    span = F.struct("first_word", "n_words")
    row_spans = plan.pieces().groupBy(*_ROW_KEY, "stream", "offset", "size", "epoch")
    row_spans = row_spans.agg(
        F.array_sort(F.collect_list(span)).alias("spans"), F.sum("n_words").alias("n")
    )
    # Bind the words to a lambda variable so the text is tokenized once rather than once per span.
    words = F.array(
        F.regexp_extract_all("row.text", F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0)
    )
    word_slices = F.transform(
        words, lambda all_words: _slice_words(all_words, F.col("spans"))
    )[0]
    is_fully_sampled = F.col("n") == F.col("size")
    text = F.when(is_fully_sampled, F.col("row.text")).otherwise(
        F.array_join(F.flatten(word_slices), "")
    )
    return unwrap_rows(_join_documents(row_spans, documents), {"text": text})


def pack_blocks(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Pack training sequences with ``shard``, ``slot``, ``source``, ``words`` and ``doc_ids``."""
    span = F.struct("first_word", "n_words", "shard", "slot")
    row_spans = (
        plan.pieces()
        .groupBy(*_ROW_KEY, "stream", "offset")
        .agg(F.collect_list(span).alias("spans"))
    )
    words = F.array(F.regexp_extract_all("row.text", F.lit(WORD_PATTERN), 0))
    word_slices = F.transform(
        words, lambda all_words: _slice_words(all_words, F.col("spans"))
    )[0]
    segments = _join_documents(row_spans, documents).select(
        "offset",
        "row.doc_id",
        "row.source",
        F.inline(F.arrays_zip("spans", word_slices.alias("words"))),
    )
    sorted_segments = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "words"))
    )
    blocks = segments.groupBy("spans.shard", "spans.slot", "source").agg(
        sorted_segments.alias("pieces")
    )
    return blocks.selectExpr(
        "shard",
        "slot",
        "source",
        "flatten(pieces.words) AS words",
        "pieces.doc_id AS doc_ids",
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012), which supports any size.
    """

    def swap_or_not(value: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_num), size) - value, size)
        should_swap = F.xxhash64(key, round_num, F.greatest(value, partner)) < 0
        return F.when(should_swap, partner).otherwise(value)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _stream_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")).alias(
        "stream"
    )


def _row_key_columns(documents: DataFrame) -> list[Column]:
    """Build the ``_ROW_KEY`` hashes. JSON supports any column type and preserves null positions."""
    non_text_cols = [
        F.struct("*")[name].alias(name) for name in documents.columns if name != "text"
    ]
    row_hash = F.xxhash64(F.to_json(F.struct(*non_text_cols)))
    return [row_hash.alias("row_hash"), F.xxhash64(text_or_empty()).alias("text_hash")]


def _join_documents(row_spans: DataFrame, documents: DataFrame) -> DataFrame:
    rows = documents.select(*_row_key_columns(documents), F.struct("*").alias("row"))
    return skew_join(row_spans, deduplicate_by_key(rows, _ROW_KEY), _ROW_KEY)


def _slice_words(words: Column, spans: Column) -> Column:
    def slice_span(span: Column) -> Column:
        return F.slice(words, span.first_word.cast("int") + 1, span.n_words.cast("int"))

    return F.transform(spans, slice_span)


def _with_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The number of words per unit of weight is raised until the uncapped sources cover the remainder.
    """
    source_sizes = doc_sizes.groupBy("stream", "source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_stream_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = checkpoint(
        source_sizes.join(source_weights.filter("weight > 0"), "stream", "left").fillna(
            0
        )
    )
    if total_words is None:
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > cap
        totals = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        )
        capped_words, uncapped_weight = totals.first()
        next_scale = (
            (total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = F.least(F.col("weight") * scale, cap.cast("double"))
            return sources.withColumn("target", target)
        scale = next_scale


def _with_offsets(
    df: DataFrame, group_cols: list[str], bucket: Column, order_by: list, value_col: str
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``value_col`` within each group.

    Rows are ordered by ``bucket``, then ``order_by``. Each window partition holds either one
    bucket's rows or one group's bucket totals, never an entire group.
    """

    def sum_preceding(
        column: str, partition_cols: list[str], sort_cols: list
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    df = df.withColumn("bucket", bucket)
    keys = [*group_cols, "bucket"]
    bucket_totals = df.groupBy(*keys).agg(F.sum(value_col).alias("total"))
    bucket_offsets = bucket_totals.select(
        *keys, sum_preceding("total", group_cols, ["bucket"]).alias("offset")
    )
    offset = F.col("offset") + sum_preceding(value_col, keys, order_by)
    return df.join(bucket_offsets, keys).withColumn("offset", offset).drop("bucket")


def _with_draws(sources: DataFrame, block_words: int) -> DataFrame:
    """Compute each source's word ``quota``, its ``blocks``, and the ``draws`` to fill the quota."""
    draws = (
        f"quota DIV source_size * blocks + ceil(quota % source_size / {block_words})"
    )
    return (
        sources.selectExpr("stream", "source_size", "bigint(round(target)) AS quota")
        .filter("quota > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("draws", F.expr(draws))
    )


def _sample_shard_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the slot count per source and shard by randomly permuting all draws together."""
    n_sources, total_draws = quotas.agg(F.count("*"), F.sum("draws")).first()
    bucket = F.pmod(F.xxhash64("stream"), F.lit(math.isqrt(n_sources) + 1))
    draw_offsets = _with_offsets(quotas, [], bucket, ["stream"], "draws")
    draw_ranges = draw_offsets.selectExpr(
        "stream",
        "offset + draws - 1 AS last",
        f"explode(sequence(offset, offset + draws - 1, {_DRAWS_PER_ROW})) AS first",
    ).repartition("first")
    draw_id = F.explode(
        F.sequence("first", F.least(F.col("first") + _DRAWS_PER_ROW - 1, "last"))
    )
    position = permute(F.col("ticket"), F.lit(total_draws or 1), F.lit(seed))
    shard = F.call_function("div", position, F.lit(shard_blocks))
    assignments = draw_ranges.select("stream", draw_id.alias("ticket")).select(
        "stream", shard.alias("shard")
    )
    return checkpoint(assignments.groupBy("stream", "shard").count())


def _assign_blocks_to_slots(
    shard_counts: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Number each source's draws across the shards, and map each number to a block."""
    draw_offsets = _with_offsets(
        shard_counts, ["stream"], F.shiftright("shard", 10), ["shard"], "count"
    )
    slot_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "stream", "draw")
    )
    # Run the expensive permutation after the window, whose shuffle spreads the slots across tasks.
    draws = (
        draw_offsets.join(quotas, "stream")
        .withColumn("draw", F.expr("explode(sequence(offset, offset + count - 1))"))
        .withColumn("slot", F.row_number().over(slot_window) - 1)
        .withColumns(
            {"epoch": F.expr("draw DIV blocks"), "turn": F.expr("draw % blocks")}
        )
    )
    # A partial final block stays last in its epoch, so the word count before each draw is known.
    draw_idx = F.col("turn")
    full_blocks = F.expr(f"source_size DIV {block_words}")
    permuted_idx = permute(
        draw_idx, full_blocks, F.xxhash64(F.lit(seed), "stream", "epoch")
    )
    epoch_words = F.least("source_size", F.expr("quota - epoch * source_size"))
    return draws.select(
        "shard",
        "slot",
        "stream",
        "epoch",
        F.when(draw_idx < full_blocks, permuted_idx).otherwise(draw_idx).alias("block"),
        F.least(epoch_words - draw_idx * block_words, F.lit(block_words)).alias(
            "words"
        ),
    )
