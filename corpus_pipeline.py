"""A corpus from raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before it kept and
``sf_dir`` the folder of the raw tables, and returns a DataFrame. All but the last return the columns
of ``documents``. Each result must be written before the next stage starts: that one first deletes the intermediate
tables of the stage before. So a stage can be run again alone, and only one stage's tables take disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm import bpe, lines, mixing, simhash, toxicity
from civitas.llm.tables import delete_noted, noted_tables, source_table, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left: list[str] = []


def stage(function: Stage) -> Stage:
    """Give a stage the duty to delete what the one before has left."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        delete_noted(spark, _left)
        with noted_tables() as made:
            result = function(spark, docs, sf_dir)
        _left.extend(made)
        return result

    return run_stage


def without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The documents whose id isn't in the one column of ``rejected``; those without an id stay."""
    gone = stored(rejected.toDF("id"), name)
    return docs.join(gone, docs["doc_id"] == gone["id"], "left_anti")


@stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject."""
    scored = toxicity.score_toxicity(docs, source_table(spark, sf_dir, "labels"))
    return without(docs, scored.where("predicted = 1").select("doc_id"), "toxic")


@stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier one, and their new lengths."""
    return lines.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    return without(docs, groups.where("doc_id <> component_id").select("doc_id"), "copies")


@stage
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixing.mixed_documents(docs)


@stage
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document of the mix."""
    return bpe.encode_documents(docs, bpe.read_tokenizer()).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = source_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stored(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
