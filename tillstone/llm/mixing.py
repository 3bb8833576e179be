"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each document gets an
exponential random key divided by its quality weight, and documents are sampled in ascending key order until the
target is met. Documents that would overshoot it are skipped. Prefix sums are computed over range partitions, so a
single source can make up any fraction of the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.llm import documents
from tillstone.operators.frames import union_all
from tillstone.operators.ordered import with_row_number, with_running_total
from tillstone.sources.scratch import materialize


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    quality: Column | None = None,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``share`` times the corpus word count.

    ``weights`` has ``source`` and ``weight`` columns; unlisted sources get zero weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the others by weight. ``quality`` is an
    expression over ``docs``; documents where it is null or not positive are sampled last. Documents are never split.
    A source deviates from its target by at most half a document, and by at most ``tolerance`` times the target as
    long as it has short enough documents left.

    Returns ``doc_id``, ``text_hash``, ``source``, ``size`` (words; 0 for null text), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words) for each row. Null is treated as its own source, and duplicate rows each count.
    """
    if tolerance < 0:
        raise ValueError("tolerance must not be negative")
    quality = F.nanvl(
        F.lit(1.0) if quality is None else quality.cast("double"), F.lit(0.0)
    ).alias("quality")
    word_count = documents.count_matches(documents.WORD_PATTERN).alias("size")
    doc_stats = materialize(
        docs.select(
            documents.doc_id(),
            documents.text_hash(),
            _source_join_key(),
            word_count,
            quality,
        )
    )

    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = (
        doc_stats.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    targets = _with_targets(sources, share, max_epochs)

    sample_key = F.when(
        F.col("quality") > 0,
        -F.log(documents.uniform("mixing", seed)) / F.col("quality"),
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    slack = F.col("target") * tolerance
    candidates = doc_stats.join(targets, "origin").withColumns(
        {"key": sample_key, "gap": remainder, "slack": slack}
    )

    plan = _sample_to_targets(candidates.drop("quality", "weight")).withColumn(
        "copies", epochs + F.col("drawn").cast("long")
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "text_hash",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words,
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources of ``docs``, in code point order with null last."""
    sources = materialize(docs.select(F.col("source").cast("string")).distinct())
    weight = F.lit([float(value) for value in pattern])[
        ((F.col("place") - 1) % len(pattern)).cast("int")
    ]
    return with_row_number(sources, "place", [F.asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def plain_text_quality() -> Column:
    """Return a quality weight for unscored corpora: 1 for plain prose and 0.5 at one markup symbol per 100 bytes."""
    return 1 / (
        1
        + 100
        * documents.count_matches(documents.SYMBOL_PATTERN)
        / (F.octet_length(documents.text()) + 1)
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sample_to_targets(candidates: DataFrame) -> DataFrame:
    """Flag rows as ``drawn`` in ascending ``key`` order until they fill their source's ``gap`` to within ``slack``.

    Each pass stops at the first document that would overshoot. Only underfilled sources get another pass, with
    oversized documents sorted last. One pass is enough for any source whose slack exceeds its longest document.
    """
    size, running_total, is_sampled, remaining = map(
        F.col, ["size", "so_far", "drawn", "left"]
    )
    max_total = F.col("gap") + F.col("slack")
    sort_order = [
        F.asc_nulls_first("excess"),
        F.asc_nulls_last("key"),
        "doc_id",
        "text_hash",
    ]
    # The first row is oversized only if all are. It is then the shortest and may still bring the total closer.
    should_sample = (running_total - size / 2 < F.col("gap")) & (
        (running_total <= max_total) | (running_total == size)
    )
    results = []
    while True:
        with_excess = candidates.withColumn(
            "excess", F.when(size > max_total, size - max_total)
        )
        with_totals = with_running_total(
            with_excess, "so_far", size, sort_order, ["origin"]
        )
        flagged = with_totals.select(*candidates.columns, should_sample.alias("drawn"))
        source_stats = flagged.groupBy("origin").agg(
            (F.max("gap") - F.sum(size * is_sampled.cast("long"))).alias("left"),
            F.max("slack").alias("slack"),
            F.min(F.when(~is_sampled & (size > 0), size)).alias("shortest"),
        )
        underfilled = materialize(
            source_stats.filter(
                (remaining > F.col("slack")) & (2 * remaining > F.col("shortest"))
            )
        )
        if underfilled.isEmpty():
            return union_all([*results, flagged])
        flagged = flagged.join(underfilled.select("origin", "left"), "origin", "left")
        needs_retry = ~is_sampled & remaining.isNotNull()
        results.append(flagged.filter(~needs_retry).drop("left"))
        candidates = (
            flagged.filter(needs_retry)
            .withColumn("gap", remaining)
            .drop("left", "drawn")
        )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no further source reaches its cap."""
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        remaining = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = next_level
