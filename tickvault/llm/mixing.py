"""Mix document sources to target weights, repeating scarce sources a few times.

Every source is due its weight's share of all words, but no more than
``max_epochs`` times its own size; what a capped source can't supply is shared
out again by weight among the others.  A source then gives each document whole
repetitions, and a seeded random part of its documents one repetition more.

All steps are DataFrame expressions.  Texts are never shuffled: the random part
is described by one cut in the order of the documents' hashes for each source,
found from sums over ranges of hashes and then within a single range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.session import checkpoint_root

#: Hash ranges for each source: the top bits of a document's hash.
RANGE_BITS = 12
#: Sources are broadcast up to this number; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, as ASCII white space separates them; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(totals: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: the weights in turn to the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def source_targets(totals: DataFrame, max_epochs: float = 3) -> DataFrame:
    """Add ``target`` to ``totals(source, source_size, weight)``, one row per source.

    Capped water-filling: sources in ascending order of cap over weight are
    clamped while the level, the words left per unit of weight left, is above
    their own cap.  The level of the first source that holds it is the final one.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / left
    leveled = totals.withColumn("level", F.when(level <= cap / F.col("weight"), level))
    share = F.coalesce(F.max("level").over(everything) * F.col("weight"), cap)
    return leveled.withColumn("target", F.least(cap, share)).drop("level")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: float = 3,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per input row: ``(row, size, source_size, target, copies, part, taken)``.

    ``row`` holds the input's columns.  ``copies`` counts whole repetitions;
    ``part`` is how many of the document's first words are taken once more, and
    is over 0 only for the document at its source's cut, so that ``taken =
    copies * size + part`` adds up to the source's target, rounded.  Null and
    empty texts have size 0.  Null is a source like any other.  Equal rows hash
    alike and share a cut between them, each rounded down.  The same rows and
    seed give the same mix, however they are partitioned.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(F.lit(seed), F.col(id_col), text)
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.col(source_col).alias("source"),
        word_count(text).alias("size"),
        key.alias("key"),
        F.shiftrightunsigned(key, 64 - RANGE_BITS).alias("range"),
    )
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words")).checkpoint()
    totals = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(cycled_weights(totals, weights), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    targets = targets.withColumn("whole", F.coalesce(epochs, F.lit(0)).cast("long")).withColumn(
        "extra", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    )

    def cut(parts: DataFrame, order: str, need: str, names: tuple[str, str, str]) -> DataFrame:
        """For each source the part in which its running sum of words reaches ``need``."""
        end = F.sum("words").over(Window.partitionBy("source").orderBy(order))
        reached = parts.withColumn("end", end).where(f"{need} > end - words AND {need} <= end")
        at, rest, words = names
        return reached.select(
            F.col("source").alias("cut_source"), F.col(order).alias(at),
            (F.col(need) - F.col("end") + F.col("words")).alias(rest), F.col("words").alias(words),
        )

    def with_sources(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = right.withColumnRenamed("source", "cut_source")
        return left.join(right, F.col("source").eqNullSafe(F.col("cut_source")), how).drop("cut_source")

    cut_ranges = cut(
        with_sources(ranges, targets.select("source", "extra")), "range", "extra",
        ("cut_range", "range_rest", "range_words"),
    ).checkpoint()
    few = cut_ranges.count() <= BROADCAST_SOURCES
    small = F.broadcast if few else (lambda df: df)
    inside = with_sources(rows.select("source", "range", "key", "size"), small(cut_ranges))
    units = inside.where("range = cut_range").groupBy("source", "key").agg(
        F.sum("size").alias("words"), F.first("range_rest").alias("range_rest")
    )
    cut_keys = cut(units, "key", "range_rest", ("cut_key", "cut_rest", "cut_words"))
    plan = with_sources(targets, cut_ranges.select("cut_source", "cut_range"), "left")
    plan = with_sources(plan, cut_keys, "left").drop("weight", "extra").checkpoint()
    at_cut = (F.col("range") == F.col("cut_range")) & (F.col("key") == F.col("cut_key"))
    inner = (F.col("range") == F.col("cut_range")) & (F.col("key") < F.col("cut_key"))
    more = F.when((F.col("range") < F.col("cut_range")) | inner, 1).otherwise(0)
    part = F.when(at_cut, F.expr("size * cut_rest div cut_words")).otherwise(0)
    whole_part = (part == F.col("size")) & at_cut
    mixed = with_sources(rows, small(plan)).select(
        "row", "size", "source_size", "target",
        (F.col("whole") + more + F.when(whole_part, 1).otherwise(0)).alias("copies"),
        F.when(whole_part, 0).otherwise(part).alias("part"),
    )
    return mixed.withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word, white space kept."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")


def repeated(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix as documents: each row of ``mix`` as often as it is taken.

    A partly taken document appears once more with its first ``part`` words.
    """
    total = F.col("copies") + F.when(F.col("part") > 0, 1).otherwise(0)
    rows = mixed.where(total > 0).select(
        "row", "part", "copies", F.explode(F.sequence(F.lit(1), total.cast("int"))).alias("copy")
    )
    text = F.col(f"row.`{text_col}`")
    taken = F.when(F.col("copy") > F.col("copies"), first_words(text, F.col("part"))).otherwise(text)
    return rows.select(F.col("row").withField(f"`{text_col}`", taken).alias("row")).select("row.*")
