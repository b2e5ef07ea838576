"""Mix sources to target weights in fixed-length blocks, using only built-in functions.

1. Each source gets a target: its weighted share of the token budget, capped by the epoch limit.
2. Its documents are shuffled and concatenated into a stream, which is split into blocks.
3. Each output shard samples its block count per source from a multinomial distribution.
4. A source's draws are indexed across shards. A per-epoch permutation maps each index to a block,
   so blocks are sampled without replacement within an epoch.
5. The slots are joined to the blocks by source and index.

Unconstrained sampling would exceed the epoch limit and miss the targets of small sources, so draws
beyond a source's target are discarded, and a final shard makes up any shortfall.
Only counts are shuffled until the text is requested. The sources table is distributed like any
other, so each host in a crawl can be its own source.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockstrata.llm import corpus
from stockstrata.llm.corpus import DOCUMENT_KEY
from stockstrata.llm.shuffling import (
    permute_index,
    get_shuffle_partitions,
    with_position,
)
from stockstrata.operators.lookup import lookup
from stockstrata.operators.running import with_running_total
from stockstrata.storage.staging import materialize, staged

DEFAULT_WEIGHTS = (5, 2, 1)

_WORD_WITH_WHITESPACE_PATTERN = corpus.WORD_PATTERN + r"[\x20\x09-\x0D]*"
_TICKETS_PER_CELL = 64


@dataclass(frozen=True)
class MixSettings:
    """Token budget and output layout of a mix. Each word counts as one token.

    Attributes:
        budget: The size of the mix, as a multiple of the corpus size.
        max_epochs: The maximum number of passes over a source, and so over each of its documents.
        block_tokens: Tokens per block. A source's last block and last draw may be shorter.
        shard_blocks: The number of blocks sampled per shard.
        seed: Random seed for the document order, the sampling and the permutations.
    """

    budget: float = 1.5
    max_epochs: int = 2
    block_tokens: int = 2048
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"the budget is negative, or a count isn't positive: {self}"
            )


@dataclass(frozen=True)
class Mix:
    """A planned mix of ``docs``, with a method for each output format; see ``plan_mix``.

    Attributes:
        docs: The input documents.
        sources: Each ``source`` with its ``weight``, ``source_size`` and ``target``.
        placed: Each row's ``size``, and its ``position`` in its source's stream.
        spans: The token range from ``start`` to ``end`` (exclusive) that a ``doc_id`` contributes,
            in a given ``epoch``, to the block at a ``shard`` and ``slot``.
    """

    docs: DataFrame
    sources: DataFrame
    placed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's size, its source's size and target, and its sampled tokens (``taken``)."""
        join_keys = ["stream", "position", "size"]
        token_counts = self.spans.groupBy(*join_keys).agg(
            F.sum(F.col("end") - F.col("start")).alias("taken")
        )
        doc_usage = lookup(self.placed, token_counts, join_keys).fillna(0, "taken")
        targets = self.sources.select("stream", "source_size", "target")
        columns = "doc_id", "size", "source_size", "target", "taken", "source"
        return lookup(doc_usage, targets, ["stream"]).select(*columns)

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, with the sampled text.

        This is the full text, unless only some of the document's blocks were sampled.
        """
        rows = self._with_documents("position", "epoch")
        n_sampled = F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        tokens = F.flatten(_with_tokens(_WORD_WITH_WHITESPACE_PATTERN)["tokens"])
        text = F.when(n_sampled == F.col("size"), F.col("row.text")).otherwise(
            F.array_join(tokens, "")
        )
        return corpus.unpack_with_text(
            rows.select("row", text.alias("text")), F.col("text")
        )

    def blocks(self) -> DataFrame:
        """Return the ``source`` and the ``tokens`` of the block at each ``shard`` and ``slot``."""
        span_tokens = self._with_documents().select(
            "row.source", F.inline(_with_tokens(corpus.WORD_PATTERN))
        )
        sorted_spans = F.array_sort(F.collect_list(F.struct("span.position", "tokens")))
        by_slot = span_tokens.groupBy("span.shard", "span.slot", "source")
        return by_slot.agg(F.flatten(sorted_spans["tokens"]).alias("tokens"))

    def _with_documents(self, *extra_keys: str) -> DataFrame:
        """Return each document as a ``row`` struct, with its ``size`` and its array of ``spans``."""
        source_hash = F.xxhash64("source").alias("origin")
        spans = F.sort_array(
            F.collect_list(F.struct("start", "end", "shard", "slot", "position"))
        )
        doc_spans = self.spans.groupBy(
            *DOCUMENT_KEY, source_hash, "size", *extra_keys
        ).agg(spans.alias("spans"))
        rows = corpus.pack_with_key(self.docs).withColumn(
            "origin", F.xxhash64("row.source")
        )
        return corpus.deduplicate_by_key(rows, "origin").join(
            doc_spans, [*DOCUMENT_KEY, "origin"]
        )


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Return weights for ``plan_mix`` by source name; the key None matches the null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(weights: tuple[float, ...] = DEFAULT_WEIGHTS) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with null last."""
    index = (F.col("stream") - 1) % len(weights)
    return F.lit([float(weight) for weight in weights])[index.cast("int")]


def plan_mix(
    docs: DataFrame, weights: Column, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a mix in which each source meets its target, rounded to the nearest token.

    The budget is split across sources by weight. Each source is capped at ``max_epochs`` times its
    size, and the excess is redistributed; if all are capped, the mix is smaller than the budget.

    A null source is treated like any other. Null or empty texts have size 0 and are never sampled,
    nor are sources with a null or non-positive weight. A long text spans multiple blocks. Duplicate
    rows and rows without an id count as separate documents. The mix is deterministic for a seed.

    Args:
        docs: Rows with ``doc_id``, ``text`` and ``source``.
        weights: An expression over each ``source`` and its ``source_size``, such as the result of
            ``weights_by_name`` or ``round_robin_weights``, or ``F.sqrt("source_size")``.
        settings: The token budget and output layout.
    """
    size = (
        F.regexp_count(corpus.or_empty("text"), F.lit(corpus.WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    with_size = docs.select(*corpus.key_columns(), "doc_id", "source", size)
    with ExitStack() as stack:
        doc_sizes = stack.enter_context(staged(with_size))
        weighted = _summarize_sources(doc_sizes, stack).withColumn(
            "weight", F.greatest(weights, F.lit(0.0))
        )
        targets = _with_targets(stack.enter_context(staged(weighted)), settings)
        sources = materialize(_with_allocations(targets, settings))
        streams = lookup(
            doc_sizes, sources.select("source", "stream"), ["source"], null_matches=True
        )
        shuffle_keys = [F.lit(settings.seed), *DOCUMENT_KEY]
        doc_positions = materialize(
            with_position(streams, ["stream"], shuffle_keys, F.col("size"))
        )
    slots = _assign_blocks_to_slots(
        _sample_shard_counts(sources, settings), sources, settings
    )
    return Mix(
        docs,
        sources,
        doc_positions,
        _compute_spans(slots, doc_positions, settings.block_tokens),
    )


def mix_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mix the documents with the default weights, and report how many words each contributes."""
    return plan_mix(
        corpus.read_table(spark, corpus_dir, "documents"), round_robin_weights()
    ).usage()


def _summarize_sources(doc_sizes: DataFrame, stack: ExitStack) -> DataFrame:
    """Return each source's size and ``stream``, its one-based index when sorted by name."""
    by_name = F.col("source").asc_nulls_last()
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Range boundaries come from sampling, so stage the result before relying on the partition ids.
    partitioned = totals.repartitionByRange(by_name).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = stack.enter_context(staged(partitioned))
    return with_running_total(
        partitioned,
        "stream",
        group=[],
        order=by_name,
        value=F.lit(1),
        bucket=F.col("range"),
    ).drop("range")


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the budget by weight, up to each source's cap.

    Each iteration redistributes the remaining budget among the uncapped sources, until no more
    reach their cap. This is Newton's method on the tokens per unit of weight, so it converges in
    few iterations, each of which collects one row to the driver.
    """
    cap = F.col("source_size") * settings.max_epochs
    weight = F.col("weight")
    tokens_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = cap <= tokens_per_weight * weight
        stats = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (F.sum("source_size") * settings.budget).alias("budget"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("spent"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if stats.n_full <= n_capped or not stats.open_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), tokens_per_weight * weight)
            )
        tokens_per_weight = (stats.budget - stats.spent) / stats.open_weight
        n_capped = stats.n_full


def _with_allocations(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's integer token quota, block count and cumulative block offset."""
    size = F.greatest("source_size", F.lit(1))
    quota = F.round("target").cast("long")
    epoch_blocks, extra_blocks = (
        _tokens_to_blocks(n_tokens, settings) for n_tokens in (size, quota % size)
    )
    allocations = sources.withColumns(
        {"quota": quota, "n_draws": _div(quota, size) * epoch_blocks + extra_blocks}
    )
    stream = F.col("stream")
    n_draws = F.col("n_draws")
    allocations = with_running_total(
        allocations,
        "first_ticket",
        group=[],
        order=stream,
        value=n_draws,
        bucket=F.shiftright(stream, 14),
    )
    return allocations.withColumn("first_ticket", F.col("first_ticket") - n_draws)


def _sample_shard_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample each shard's block ``count`` per source, and add a final shard for any shortfall.

    Each source owns a range of indices (tickets), one per allocated block, and every slot samples
    one index uniformly at random.
    """
    allocations = sources.where(F.col("n_draws") > 0)
    n_slots = allocations.agg(F.sum("n_draws")).first()[0] or 0
    first_ticket = F.col("first_ticket")
    last_ticket = F.col("first_ticket") + F.col("n_draws") - 1
    cells = F.sequence(
        _div(first_ticket, _TICKETS_PER_CELL), _div(last_ticket, _TICKETS_PER_CELL)
    )
    ticket = F.pmod(F.xxhash64(F.lit(settings.seed), "id"), F.lit(n_slots))
    samples = sources.sparkSession.range(n_slots).select(
        _div(F.col("id"), settings.shard_blocks).alias("shard"),
        ticket.alias("ticket"),
        _div(ticket, _TICKETS_PER_CELL).alias("cell"),
    )
    source_ranges = allocations.select(
        "stream", "first_ticket", "n_draws", F.explode(cells).alias("cell")
    )
    matched = _shuffle_join(samples, source_ranges, "cell").where(
        F.col("ticket").between(first_ticket, last_ticket)
    )
    final_shard = F.lit(-(-n_slots // settings.shard_blocks)).alias("shard")
    final_counts = allocations.select(
        final_shard, "stream", F.col("n_draws").alias("count")
    )
    return matched.groupBy("shard", "stream").count().unionByName(final_counts)


def _assign_blocks_to_slots(
    counts: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return the ``block`` assigned to each shard slot, and the ``length`` in tokens to use."""
    shard = F.col("shard")
    count = F.col("count")
    seed = F.lit(settings.seed)
    counts = with_running_total(
        counts,
        "drawn",
        group=["stream"],
        order=shard,
        value=count,
        bucket=F.shiftright(shard, 10),
    )
    first_draw = F.col("drawn") - count
    last_draw = F.least("drawn", "n_draws") - 1
    draws = (
        lookup(
            counts,
            sources.select("stream", "source_size", "quota", "n_draws"),
            ["stream"],
        )
        .where(first_draw <= last_draw)
        .repartition(get_shuffle_partitions(sources), "shard")
        .withColumn("draw", F.explode(F.sequence(first_draw, last_draw)))
    )
    size = F.col("source_size")
    block_tokens = settings.block_tokens
    n_blocks = _tokens_to_blocks(size, settings)
    n_full_blocks = _div(size, block_tokens)
    epoch = _div(F.col("draw"), n_blocks)
    index_in_epoch = F.col("draw") % n_blocks
    permuted_index = permute_index(
        index_in_epoch, n_full_blocks, F.xxhash64(seed, "stream", epoch)
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(seed, "stream", "draw")
    )
    return draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "stream",
        epoch.alias("epoch"),
        # A stream's trailing partial block comes last in each epoch, so all earlier ones are full.
        F.when(index_in_epoch < n_full_blocks, permuted_index)
        .otherwise(index_in_epoch)
        .alias("block"),
        F.least(
            F.lit(block_tokens),
            F.col("quota") - epoch * size - index_in_epoch * block_tokens,
        ).alias("length"),
    )


def _compute_spans(
    slots: DataFrame, doc_positions: DataFrame, block_tokens: int
) -> DataFrame:
    position, size = F.col("position"), F.col("size")
    block_indices = F.sequence(
        _div(position, block_tokens), _div(position + size - 1, block_tokens)
    )
    doc_blocks = doc_positions.where(size > 0).withColumn(
        "block", F.explode(block_indices)
    )
    block_start = F.col("block") * block_tokens - position
    bounds = {
        "start": F.greatest(block_start, F.lit(0)),
        "end": F.least(block_start + F.col("length"), size),
    }
    spans = (
        _shuffle_join(doc_blocks, slots, "stream", "block")
        .withColumns(bounds)
        .drop("length")
    )
    return spans.where(F.col("start") < F.col("end"))


def _shuffle_join(rows: DataFrame, exploded: DataFrame, *join_keys: str) -> DataFrame:
    """Force a sort-merge join. Spark sizes exploded rows by their input and would broadcast them."""
    return rows.join(exploded.hint("merge"), list(join_keys))


def _with_tokens(pattern: str) -> Column:
    """Pair each ``span`` in the ``spans`` column with its ``tokens``, tokenizing the text once."""

    def slice_spans(tokens: Column) -> Column:
        def slice_span(span: Column) -> Column:
            start = span["start"] + 1
            length = span["end"] - span["start"]
            span_tokens = F.slice(tokens, start.cast("int"), length.cast("int"))
            return F.struct(span.alias("span"), span_tokens.alias("tokens"))

        return F.transform("spans", slice_span)

    return corpus.evaluate_once(
        F.regexp_extract_all("row.text", F.lit(pattern), 0), slice_spans
    )


def _tokens_to_blocks(n_tokens: Column, settings: MixSettings) -> Column:
    return _div(n_tokens + settings.block_tokens - 1, settings.block_tokens)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
