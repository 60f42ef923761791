"""Mixing sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.tables import source_table, stored

WEIGHTS = (5, 2, 1)


def word_count(text: str) -> F.Column:
    """Words of a text column, as runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in code point order (NULL last) get ``weights`` in turn and divide ``share`` times all
    words by them. No source gives more than ``most`` times its own words; what it can't give goes to
    the others by their weights, until none is above its limit. That end state is one water level: a
    source gets ``weight * level`` or its limit. In order of limit per weight the sources at their
    limit come first, so running sums find the level. There is one row per source here.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    ranked = (per_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
              .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share))))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    open_level = F.when(level * F.col("weight") <= F.col("limit"), level)
    return (ranked.withColumn("open_level", open_level)
            .withColumn("level", F.max("open_level").over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 42) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``, ``copies``.

    A source's repetition rate is its target over its size. Each of its documents is taken
    ``floor(rate)`` times, and once more with a probability equal to the fraction. That last draw is
    seeded by a hash of the source. The draws of a source aren't independent: its documents are laid
    out by size, and the one on which the running sum of probabilities passes the next whole number is
    taken. Every document keeps its probability, while the words taken stay within about one long
    document of the target; with independent draws a few very long documents could miss it widely.

    Places in the size order come from a range partitioning, so a source with most of the rows is
    spread over many tasks. Documents without text have size 0 and can be taken like any other. Equal
    input gives equal output, however Spark partitions it. A NULL source is a source of its own; an
    empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share, most).coalesce(1), "targets")
    place = ["source", "size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    parts = max(1, int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    laid_out = stored(sizes.repartitionByRange(parts, *place).sortWithinPartitions(*place)
                      .withColumn("part", F.spark_partition_id())
                      .withColumn("row", F.monotonically_increasing_id()), "order")
    runs = laid_out.groupBy("source", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(runs.select(F.col("source").alias("s"), F.col("part").alias("p"), "first",
                                F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "starts")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)
    passed = lambda n: F.floor(n * F.col("part_rate") + F.col("offset"))
    return (laid_out.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .drop("s", "p")
            .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .withColumn("place", F.col("before") + F.col("row") - F.col("first"))
            .withColumn("rate", rate).withColumn("part_rate", F.col("rate") - F.floor("rate"))
            .withColumn("offset", offset)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.floor("rate") + passed(F.col("place") + 1) - passed(F.col("place")))
                    .cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it, columns unchanged.

    Rows that share a ``doc_id`` are taken as often as the first of them; a row without one isn't taken.
    """
    copies = (mix_sources(docs, **settings).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
              .select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    taken = stored(copies.select("doc_id"), "copies")  # as many rows as copies
    return docs.join(taken, docs["doc_id"] == taken["doc_id"]).select(*[docs[f"`{c}`"] for c in docs.columns])


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents: words of each document and its source, the source's target, words taken."""
    return (mix_sources(source_table(spark, source_dir, "documents"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"))
