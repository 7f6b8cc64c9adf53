"""Mix sources to target weights by sampling blocks of words, using only DataFrame operations.

1. Each source's documents are concatenated and split into blocks of a fixed number of words.
2. Every slot of every output shard draws a source. Per-shard counts are multinomial, conditioned
   on each source's total matching its quota, so sampling noise never moves a source off target.
3. A source's n-th draw takes the block at position n of a pseudorandom permutation. Each epoch
   uses a new permutation, so blocks are sampled without replacement within an epoch.
4. Slots are joined to blocks on source and block index.

All randomness comes from hashing the seed, so reruns and task retries are deterministic. Planning
shuffles only sizes and ids; the texts are reread when the mix is written.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import materialize
from credlens.execution.sizing import get_shuffle_partitions
from credlens.llm.running_totals import with_exclusive_running_totals

WORDS_PER_BLOCK = 1024
BLOCKS_PER_SHARD = 1024
MAX_REPEATS = 3

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE = _WORD + r"[\x20\x09-\x0D]*"
_SHUFFLE_ROUNDS = 24
_MIN_TICKET_BUCKETS = 4096


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mixed corpus.

    ``spans`` has one row per contiguous span of words sampled from a document: its output position
    (``shard``, ``slot``, ``offset``), the pass over its source (``epoch``), and ``doc_id``,
    ``first_word`` and ``n_words``.
    """

    sizes: DataFrame
    targets: DataFrame
    spans: DataFrame

    def taken_words(self) -> DataFrame:
        """Return each input row's ``size`` and words ``taken``, plus its source size and target."""
        sampled_counts = self.spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
        targets = self.targets.select(
            _source_key().alias("stream"), "source_size", "target"
        )
        return (
            skew_aware_join(self.sizes, targets, "stream", "left")
            .join(sampled_counts, "row", "left")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per planned document per epoch that samples it.

        A fully sampled text is unchanged. Otherwise only the sampled words are kept, each with its
        trailing whitespace. Rows with the same id, source and text all take their other columns
        from an arbitrary one of those rows.
        """
        epoch_spans = self.spans.groupBy("row", "epoch", "identity", "size").agg(
            array_sort(collect_list(struct("first_word", "n_words"))).alias("spans"),
            (F.sum("n_words") == col("size")).alias("whole"),
        )
        keyed_documents = documents.select(
            _document_key().alias("identity"), struct("*").alias("original")
        )
        text = col("original.text")
        words = when(~col("whole"), regexp_extract_all(text, lit(_WORD_AND_SPACE), 0))
        joined = keyed_documents.dropDuplicates(["identity"]).join(
            epoch_spans, "identity"
        )
        sampled_words = transform(
            "spans", lambda span: F.slice("words", span.first_word + 1, span.n_words)
        )
        sampled_text = when(col("words").isNull(), text).otherwise(
            array_join(flatten(sampled_words), "")
        )
        return (
            joined.withColumn("words", words)
            .select(col("original").withField("text", sampled_text).alias("mixed"))
            .select("mixed.*")
        )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize each row's ``size`` in words, split on ASCII whitespace (0 for null text).

    A null ``source`` is treated as a distinct source, and duplicate rows are counted separately.
    """
    sizes = documents.select(
        "doc_id",
        "source",
        _source_key().alias("stream"),
        _document_key().alias("identity"),
        coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long").alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    return materialize(sizes, "document-sizes")


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, null last."""
    sources = materialize(sizes.select("source", "stream").distinct(), "sources")
    ranked = with_exclusive_running_totals(sources, [], ["stream"], {"rank": lit(1)})
    weights = lit([float(weight) for weight in pattern])
    return ranked.select("source", weights[col("rank") % len(pattern)].alias("weight"))


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Allocate ``budget`` times the total word count across sources by weight.

    Returns ``source``, ``source_size`` and ``target``. Each target is capped at ``max_repeats``
    times its source's size, and the excess is redistributed until no target exceeds its cap. A
    source without a positive weight gets a target of 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    source_weights = weights.groupBy(_source_key().alias("stream")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        sizes.groupBy("source", "stream")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "stream", "left")
        .withColumns({"weight": weight, "most": col("source_size") * max_repeats})
        .withColumn("fills_at", try_divide("most", "weight")),
        "source-sizes",
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    # Water-filling: removing sources in the order they hit their caps raises the words per unit of
    # weight for the rest, up to the first uncapped source. The maximum level is thus the solution.
    cumulative = with_exclusive_running_totals(
        sources.filter(col("weight") > 0),
        [],
        ["fills_at", "stream"],
        {"words_before": col("most"), "weight_before": col("weight")},
    )
    remaining_words = budget * (total_words or 0) - col("words_before")
    level = try_divide(remaining_words, (total_weight or 0) - col("weight_before"))
    max_level = cumulative.agg(F.max(level)).first()[0] or 0.0
    target = least(col("most").cast("double"), col("weight") * max_level)
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(
    sizes: DataFrame,
    targets: DataFrame,
    block_words: int = WORDS_PER_BLOCK,
    shard_blocks: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix in which each source contributes its target, rounded to whole words.

    Every slot holds ``block_words`` words, except for a source's last block and its last draw.
    Documents without words are never sampled, and long documents can span multiple blocks.
    """
    if block_words < 1 or shard_blocks < 1:
        raise ValueError("block_words and shard_blocks must be positive")
    slot_counts = _count_shard_slots(
        _compute_quotas(targets, block_words), shard_blocks, seed
    )
    slots = _assign_blocks_to_slots(slot_counts, block_words, seed)

    document_offsets = with_exclusive_running_totals(
        sizes.filter(col("size") > 0),
        ["stream"],
        ["identity", "row"],
        {"begin": col("size")},
    )
    doc_start = col("begin")
    doc_end = col("begin") + col("size")
    overlapping_blocks = sequence(
        _div(doc_start, block_words), _div(doc_end - 1, block_words)
    )
    blocks = document_offsets.withColumn("block", explode(overlapping_blocks))

    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    # Force a sort-merge join: Spark underestimates exploded rows and might broadcast either side.
    spans = blocks.join(slots.hint("merge"), ["stream", "block"]).withColumns(
        {
            "offset": span_start - block_start,
            "first_word": (span_start - doc_start).cast("int"),
            "n_words": (
                least(doc_end, block_start + col("slot_words")) - span_start
            ).cast("int"),
        }
    )
    return MixPlan(
        sizes, targets, spans.filter(col("n_words") > 0).drop("begin", "slot_words")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the permutation of 0 to ``size`` - 1 selected by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size and
    needs no sort: each round pairs up the indices, and a hash decides whether to swap each pair.
    """

    def swap_or_not(position: Column, round_: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_), size) - position, size)
        pair_hash = xxhash64(key, round_, greatest(position, partner))
        return when(pair_hash < 0, partner).otherwise(position)

    return aggregate(lit(list(range(_SHUFFLE_ROUNDS))), index.cast("long"), swap_or_not)


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts by code point, null source last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _document_key() -> Column:
    """Return a content-based row key that also sorts documents in pseudorandom order."""
    return struct(
        xxhash64("doc_id", _source_key(), "text").alias("digest"), col("doc_id")
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Compute the word quota and number of draws for each source that contributes words."""
    size = col("source_size")
    target_words = F.round("target").cast("long")
    n_blocks = _div(size + block_words - 1, block_words)
    n_draws = _div(target_words, size) * n_blocks + _div(
        target_words % size + block_words - 1, block_words
    )
    return targets.filter((target_words > 0) & (size > 0)).select(
        _source_key().alias("stream"),
        "source_size",
        target_words.alias("wanted"),
        n_blocks.alias("n_blocks"),
        n_draws.alias("n_draws"),
    )


def _count_shard_slots(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Return the assigned ``slots`` and their ``count`` per shard and source.

    Each source gets a contiguous range of ``ticket`` numbers, one per draw, and a pseudorandom
    permutation maps slots to those numbers.
    """
    total_draws, n_sources = quotas.agg(
        coalesce(F.sum("n_draws"), lit(0)), count("*")
    ).first()
    bucket_width = max(1, total_draws // max(_MIN_TICKET_BUCKETS, n_sources))
    first_ticket = col("first_ticket")
    last_ticket = col("first_ticket") + col("n_draws") - 1
    source_ranges = with_exclusive_running_totals(
        quotas, [], ["stream"], {"first_ticket": col("n_draws")}
    )
    buckets = explode(
        sequence(_div(first_ticket, bucket_width), _div(last_ticket, bucket_width))
    )
    source_ranges = materialize(
        source_ranges.withColumn("bucket", buckets), "ticket-owners"
    )

    position = col("id")
    tickets = quotas.sparkSession.range(total_draws).select(
        _div(position, shard_blocks).alias("shard"),
        (position % shard_blocks).alias("slot"),
        permute_index(position, lit(total_draws), lit(seed)).alias("ticket"),
    )
    slot_counts = (
        tickets.withColumn("bucket", _div(col("ticket"), bucket_width))
        .join(source_ranges, "bucket")
        .filter(col("ticket").between(first_ticket, last_ticket))
        .groupBy("shard", *quotas.columns)
        .agg(count("*").alias("count"), sort_array(collect_list("slot")).alias("slots"))
    )
    return materialize(slot_counts, "shard-counts")


def _assign_blocks_to_slots(
    slot_counts: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each slot a ``block`` from its source and the number of words to take from it."""
    draw_offsets = with_exclusive_running_totals(
        slot_counts, ["stream"], ["shard"], {"first_draw": col("count")}
    )
    # Each small row explodes into many slots, so the partition count must not depend on input size.
    draw_offsets = draw_offsets.repartition(
        get_shuffle_partitions(slot_counts.sparkSession), "shard", "stream"
    )
    draw_index = col("first_draw") + col("rank")
    size = col("source_size")
    draws = draw_offsets.select(
        "*", posexplode("slots").alias("rank", "slot")
    ).withColumns(
        {
            "epoch": _div(draw_index, col("n_blocks")),
            "place": draw_index % col("n_blocks"),
        }
    )
    # Keep any partial block last in each epoch, so the word count before any draw is known.
    draws = draws.withColumns(
        {
            "n_full": _div(size, block_words),
            "key": xxhash64(lit(seed), "stream", "epoch"),
        }
    )
    position = col("place")
    n_full_blocks = col("n_full")
    permuted_block = permute_index(position, n_full_blocks, col("key"))
    remaining_words = col("wanted") - col("epoch") * size - position * block_words
    return draws.select(
        "shard",
        "slot",
        "stream",
        "epoch",
        when(position < n_full_blocks, permuted_block)
        .otherwise(position)
        .alias("block"),
        least(lit(block_words), remaining_words).alias("slot_words"),
    )
