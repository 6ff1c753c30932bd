"""Mixes sources to target weights, with a limit on how often a document repeats.

Every source gets a share of the words by its weight. Sources too small for
their share stop at ``MAX_EPOCHS`` times their size, and what they can't take
goes to the others by weight, until none is above its limit. A document is then
taken as often as its source needs, in whole repetitions; a seeded choice of
documents is taken once more, the last of them in part, which meets the
target to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm import texts
from tickframe.session import checkpoint_root, work_dir

MAX_EPOCHS = 3
SEED = 17
#: Hash ranges by which a source's documents are counted before single ones are ordered.
RANGES = 4096


def n_words(text: str | Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def numbered(sources: DataFrame, by: str) -> DataFrame:
    """Adds ``place``, the row's number from 0 in the order of ``by``, nulls last, without one task for all rows."""
    ordered = sources.orderBy(F.col(by).asc_nulls_last()).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return ordered.withColumn("_part", part).join(F.broadcast(starts), "_part") \
        .withColumn("place", F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_part", "_start", "_id")


def targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target``: each source's share of all words by ``weight``, filled up to ``max_epochs`` times its size.

    Each round gives the words that full sources leave to the others by
    weight. More words per unit of weight never empty a full source, so the
    level rises until a round fills no further source.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, n_full = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        state = sources.agg(F.count(F.when(full, 1)).alias("n_full"),
                            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("filled"),
                            F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if state.n_full == n_full or not state.open:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * F.lit(level)))
        level, n_full = (total - state.filled) / state.open, state.n_full


def mix(spark: SparkSession, docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
        weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = MAX_EPOCHS, seed: int = SEED,
        keep: list[str] | None = None) -> DataFrame:
    """Documents with ``size``, ``source_size``, ``target`` and ``taken``, the words the mix takes of each.

    ``weights`` go to the sources in order of name, null last, and repeat.
    ``taken`` is a multiple of ``size`` but for one document of a source, and
    at most ``max_epochs`` times ``size``, rounded up to a whole repetition.
    A source's ``taken`` add up to its target, rounded. Null and empty texts
    have no words and are taken 0 times; the seed and the document's key and
    size decide who is taken once more, so reruns agree. Null keys and
    repeated rows are documents like others. Input columns named like a
    result give way to it; ``keep`` limits the rest.
    """
    kept = [name for name in (docs.columns if keep is None else keep)
            if name not in ("size", "source_size", "target", "taken")]
    draw = F.xxhash64(F.lit(seed), F.col("key"), F.col("size"))
    checkpoint_root(spark)
    rows = docs.select(F.struct(*[docs[name] for name in kept]).alias("kept"), docs[source].cast("string").alias("source"),
                       docs[key].alias("key"), n_words(docs[text]).alias("size")) \
        .select("kept", "source", "size", draw.alias("draw"), F.pmod(draw, F.lit(RANGES)).alias("range"))
    if keep is not None and text not in kept:
        folder = work_dir(spark, "mix")
        rows.write.parquet(folder)
        rows = spark.read.schema(rows.schema).parquet(folder)
    by_range = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size")).checkpoint()
    sources = numbered(by_range.groupBy("source").agg(F.sum("range_size").alias("source_size")), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    plan = targets(sources.withColumn("weight", weight).checkpoint(), max_epochs) \
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size") + F.lit(1e-12)), F.lit(0))) \
        .withColumn("extra", F.greatest(F.round("target").cast("bigint") - F.col("whole") * F.col("source_size"), F.lit(0)))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    own = plan.select(F.col("source").alias("own"), "source_size", "target", "whole", "extra")
    same_source = F.col("source").eqNullSafe(F.col("own"))
    left = F.col("extra") - F.coalesce(F.sum("range_size").over(earlier), F.lit(0))
    last = by_range.join(own, same_source).withColumn("left", left) \
        .groupBy("own", "source_size", "target", "whole") \
        .agg(F.max(F.when(F.col("left") > 0, F.struct("range", "left"))).alias("last")).checkpoint()
    # One small row per source goes to the documents, so that texts stay where they are.
    planned = rows.join(F.broadcast(last), same_source)
    order = F.col("range") - F.coalesce(F.col("last.range"), F.lit(-1))
    sure = planned.where(order != 0).withColumn("more", F.when(order < 0, F.col("size")).otherwise(F.lit(0)))
    before = Window.partitionBy("source").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("last.left") - F.coalesce(F.sum("size").over(before), F.lit(0))
    cut = planned.where(order == 0).withColumn("more", F.greatest(F.least(room, F.col("size")), F.lit(0)))
    return sure.unionByName(cut).select("kept.*", "size", "source_size", "target",
                                        (F.col("whole") * F.col("size") + F.col("more")).cast("bigint").alias("taken"))


def _first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")


def repeated(spark: SparkSession, docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
             weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mix itself: each document as often as mix() takes it, with the columns of ``docs``.

    Documents taken 0 times are left out. Where a repetition is taken in part,
    its text ends with the last word taken.
    """
    taken = mix(spark, texts.set_apart(docs), f"doc_{text}", f"doc_{source}", f"doc_{key}", weights, max_epochs, seed)
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = taken.where("taken > 0").withColumn("earlier", F.explode(F.sequence(F.lit(0), times - 1)))
    left = F.col("taken") - F.col("earlier") * F.col("size")
    value = F.col(f"doc_{text}")
    return texts.restored(rows.withColumn(f"doc_{text}", F.when(left < F.col("size"), _first_words(value, left)).otherwise(value)), docs.columns)
