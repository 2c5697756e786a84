"""Mix the sources of a corpus so that each supplies a given share of all words.

Every source has a weight. The words of the whole corpus are dealt out by weight, but no
source supplies more than ``MAX_REPEATS`` times its own words; what it can't supply goes to
the others, by weight again.

Within a source, documents stand in a random order that their ids fix. The order is cut
exactly where the source's share is reached: documents before the cut are taken, those after
it are not, and the one at the cut is taken in part. A source that must supply more than it
holds is first taken whole, once or more.

The order is never sorted as a whole. Documents are dealt into ranges of the random key, the
words before each range are summed up, and only the range with the cut is sorted.

A null source is a source of its own. Null sizes count as 0; documents without words and
sources without weight are never taken. An input column with the name of an added one is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.near_duplicates import stored
from voltaic.session import new_run_dir

MAX_REPEATS = 3
RANGE_BITS = 12  # 4,096 ranges per source; one of them is sorted


def share_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (``source_size``, ``weight``); targets add up to all words.

    The target is ``level * weight`` or, if less, the most that the source can supply. Sources
    are taken by the level at which they reach their limit; while they do, the level that is
    left for the others rises, so the highest one is the level sought.
    """
    limit = F.col("source_size") * max_repeats
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_sources = Window.partitionBy()
    weighted = sources.where("weight > 0")
    total = weighted.crossJoin(F.broadcast(sources.agg(F.sum("source_size").alias("_total"))))
    level = (F.col("_total") - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = total.withColumn("_level", level).withColumn("_level", F.max("_level").over(all_sources))
    return levels.withColumn("target", F.least(limit.cast("double"), F.col("_level") * F.col("weight"))).drop("_total", "_level")


def mix_sources(docs: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``source_size``, ``target`` (of the source) and ``taken`` (words) to every row.

    ``docs`` has ``doc_id``, ``source`` and ``size``, the number of words; ``weights`` has one
    ``weight`` for each ``source``.
    """
    folder = new_run_dir(docs.sparkSession, "source-mix")
    key = F.xxhash64("doc_id", F.lit("mix"))
    keyed = docs.drop("source_size", "target", "taken").withColumns({
        "size": F.coalesce(F.col("size").cast("long"), F.lit(0)), "_key": key,
        "_range": F.shiftrightunsigned(key, 64 - RANGE_BITS).cast("int")})
    ranges = stored(keyed.groupBy("source", "_range").agg(F.sum("size").alias("_words")), f"{folder}/ranges")
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    weights = weights.select(F.col("source").alias("_source"), "weight")
    weighted = sizes.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("weight", F.coalesce("weight", F.lit(0)))
    targets = stored(share_targets(weighted, max_repeats).select("source", "target"), f"{folder}/targets")
    plan = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"))
    plan = plan.withColumn("_epochs", F.expr("if(source_size > 0, floor(target) div source_size, 0)")).withColumn(
        "_rest", F.floor("target") - F.col("_epochs") * F.col("source_size"))
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0))).select(
        F.col("source").alias("_source"), F.col("_range").alias("_cut"), "_before", "_words")
    at_cut = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_words"))
    # One row for each source, read from files: Spark sees that it is small, and needn't shuffle the documents.
    plan = stored(plan.join(starts, at_cut, "left").select(
        F.col("source").alias("_source"), "source_size", "target", "_epochs", "_cut", (F.col("_rest") - F.col("_before")).alias("_rest")), f"{folder}/plan")
    planned = keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    earlier = Window.partitionBy("source").orderBy("_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_rest") - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    cut = planned.where("_range = _cut").withColumn("taken", F.greatest(F.lit(0), F.least(left, "size")))
    others = planned.where("_cut is null or _range <> _cut").withColumn("taken", F.when(F.col("_range") < F.col("_cut"), F.col("size")).otherwise(0))
    return (others.unionByName(cut).withColumn("taken", F.col("taken") + F.col("_epochs") * F.col("size"))
            .drop("_key", "_range", "_source", "_epochs", "_cut", "_rest"))


def repeat_texts(mixed: DataFrame) -> DataFrame:
    """One row for each time a document of ``mix_sources`` is taken; one taken in part keeps its first words."""
    copies = mixed.where("taken > 0").withColumn("copy", F.explode(F.expr("sequence(1, cast(ceil(taken / size) as int))")))
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    words = F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda word: word != "")
    return copies.withColumn("text", F.when(left < F.col("size"), F.array_join(F.slice(words, F.lit(1), left), " ")).otherwise(F.col("text")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and share, and the words taken from it.

    Sources, in the order of their names, weigh 1, 2, 3, 1 and so on.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")).alias("size"))
    docs = stored(docs, f"{new_run_dir(spark, 'document-sizes')}/sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))
    return mix_sources(docs, weights).select("doc_id", "size", "source_size", "target", "taken", "source")
