"""Mixing sources to target weights by weighted random sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restate.llm.tables import written
from restate.operators.joins import join_small

WORD = r"[^\x20\x09-\x0D]+"
# Steps that each doubling of a sampling key is divided into.
STEPS = 256


def word_count(text: Column | str) -> Column:
    """The number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def clean_share(text: Column | str) -> Column:
    """A quality weight from 0.05 to 1: one less the runs of symbols for each word."""
    noise = F.regexp_count(text, F.lit(r"[#$%&*|!<>{}\\^~]+"))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - noise / F.greatest(word_count(text), F.lit(1))), F.lit(0.05))


def source_targets(sizes: DataFrame, max_epochs: int, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Share the total size among sources by weight, with at most ``max_epochs`` times each size.

    ``sizes`` has one row ``source, source_size`` for each source. In order of name, null last,
    sources take the weights in turn. What a source can't take is shared again by weight among the
    others, until none is above its limit: all others then get one common amount for each unit of
    weight. Sources are ranked by the amount at which they reach their limit, so running sums
    show which ones do.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    everyone = Window.partitionBy()
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    so_far = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = by_level.rowsBetween(1, Window.unboundedFollowing)
    limit, total = F.col("limit"), F.sum("source_size").over(everyone)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("total", total)
        .withColumn("full", F.sum("limit").over(so_far)
                    + F.col("level") * F.coalesce(F.sum("weight").over(later), F.lit(0.0)) <= F.col("total"))
        .withColumn("common", (F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), limit)).over(everyone), F.lit(0.0)))
                    / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone))
        .select("source", "source_size",
                F.when(F.col("full"), limit).otherwise(F.least(limit, F.col("common") * F.col("weight"))).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", quality: Column | None = None,
                max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """Decide how many words the mix takes from each document.

    Every source gets a target in words (``source_targets``). All its documents are taken as many
    whole times as fit; the rest of the target is filled with documents in order of exponential
    random keys divided by ``quality`` (Efraimidis and Spirakis), so better documents come first.
    Of the last one that fits, the mix takes only as many words as are left, so that each source
    meets its target.

    Returns one row for each input row: id, source, ``size`` in words, ``source_size``, ``target``
    and ``taken``, the words that the mix takes, repeats counted. Keys come from a hash of seed, id and text, so that
    reruns agree. Null texts and texts without words have size 0; a null source is a source.
    Repeated ids are separate documents. Other columns are ignored.

    Keys fall into steps of equal ratio. Step sums show in which step a source's target runs out,
    and only that step's documents, about a thousandth of the source, are put in order.
    """
    quality = clean_share(text_col) if quality is None else quality
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) + 0.5) * F.lit(2.0 ** -53)
    sized = written(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        (-F.log(uniform) / quality).alias("key"),
    ).withColumn("step", F.floor(F.log2("key") * STEPS).cast("int")), "mixing")

    steps = written(sized.groupBy("source", "step").agg(F.sum("size").alias("step_size")), "mixing")
    targets = source_targets(steps.groupBy("source").agg(F.sum("step_size").alias("source_size")), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("epochs", epochs.cast("int"))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
               .withColumnRenamed("source", "of"))
    in_order = Window.partitionBy("source").orderBy("step")
    reached = (
        steps.withColumn("before", F.sum("step_size").over(in_order) - F.col("step_size"))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("step_size") > F.col("rest")))
        .groupBy("of", "source_size", "target", "epochs", "rest")
        .agg(F.min("step").alias("last_step"), F.min("before").alias("before")))
    plan = written(reached.unionByName(
        targets.join(reached.select(F.col("of").alias("known")), F.col("of").eqNullSafe(F.col("known")), "left_anti")
        .select("*", F.lit(None).cast("int").alias("last_step"), F.lit(0).cast("long").alias("before"))), "mixing")

    planned = join_small(sized, plan, F.col("source").eqNullSafe(F.col("of")))
    at_end = F.coalesce(F.col("step") == F.col("last_step"), F.lit(False))
    by_key = Window.partitionBy("source", "step").orderBy("key", "id", "size")
    running = F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.round("rest").cast("long") - F.col("before")
    ordered = planned.where(at_end).withColumn(
        "part", F.least(F.col("size"), F.greatest(F.lit(0), left - running + F.col("size"))))
    whole = planned.where(~at_end).withColumn(
        "part", F.when(F.col("step") < F.col("last_step"), F.col("size")).otherwise(0))
    return ordered.unionByName(whole).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"))
