"""Quality rules with thresholds that adapt to each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.tables import source_table, stored

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
#: Shares that junk drives up.
MEASURES = {"word_length": "word_chars / n_words", "symbol_share": "n_symbols / word_chars",
            "dup_line_share": "n_dup_lines / n_lines", "repeat_share": "n_repeat_words / n_words"}
#: How far above the median a threshold is at least; for word lengths, as a share of the median. Symbols hardly
#: occur in prose, while one repeated line is much in a text of four.
LEAST_GAPS = {"word_length": 0.2, "symbol_share": 0.02, "dup_line_share": 0.25, "repeat_share": 0.15}


def repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """Per text, its words that lie in a three-word window found twice or more in the text."""
    sizes = np.array([len(t) for t in texts])
    doc = np.repeat(np.arange(len(texts)), sizes)
    if len(doc) < 3:
        return np.zeros(len(texts), np.int64)
    flat = np.empty(len(doc), dtype=object)
    flat[:] = [w for t in texts for w in t]
    word = pd.factorize(flat)[0].astype(np.int64)
    base = len(doc) + 1
    pair = pd.factorize(word[:-1] * base + word[1:])[0].astype(np.int64)
    window = pd.factorize(pair[:-1] * base + word[2:])[0].astype(np.int64)
    inside = doc[:-2] == doc[2:]
    code = pd.factorize(window * len(texts) + doc[:-2])[0]
    often = inside & (np.bincount(code[inside], minlength=code.max() + 1)[code] > 1)
    covered = np.zeros(len(doc), dtype=bool)
    for shift in range(3):
        covered[shift:shift + len(often)] |= often
    return np.bincount(doc, weights=covered, minlength=len(texts)).astype(np.int64)


def text_counts(texts: list[str]) -> list[np.ndarray]:
    """The COUNTS of some texts."""
    words = [t.encode().split() for t in texts]
    lines = [[x for x in t.split("\n") if x.strip(SPACES)] for t in texts]
    return [np.array([len(w) for w in words], np.int64),
            np.array([len(t) - sum(map(t.count, SPACES)) for t in texts], np.int64),
            np.array([sum(map(t.count, SYMBOLS)) for t in texts], np.int64),
            np.array([len(x) - len(set(x)) for x in lines], np.int64),
            repeated_words(words), np.array([len(x) for x in lines], np.int64)]


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the COUNTS of every row; a NULL text has no words."""
    keys = ["doc_id", "lang", "source"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                counts = text_counts([t.as_py() or "" for t in batch["text"]])
                yield pa.RecordBatch.from_arrays([batch[k] for k in keys] + [pa.array(c) for c in counts],
                                                 keys + list(COUNTS))

    types = dict(docs.dtypes)
    schema = ", ".join([f"{k} {types[k]}" for k in keys] + [f"{c} bigint" for c in COUNTS])
    return docs.select(*keys, "text").mapInArrow(run, schema)


def thresholds(measured: DataFrame, spread: float = 2.0, own_rows: int = 200) -> DataFrame:
    """Highest allowed value of each measure: ``lang``, ``source``, ``max_<measure>``.

    Each language and source gets a quantile sketch per measure, built in parts and merged. A threshold is
    the median plus ``spread`` times the distance from there to what nine tenths of the rows stay under, and
    at least the measure's own least gap above the median, so that groups without any spread don't reject the
    slightest change. A group's threshold is then blended with that of its whole language, whose sketches are
    merged from those of its sources: at ``own_rows`` rows both count the same, and with more rows the group's
    own counts more, so that no single row turns the verdicts of a group.
    """
    rows = measured.where("n_words > 0").select("lang", "source", *[F.expr(e).alias(m) for m, e in MEASURES.items()])
    sketches = stored(rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]), "sketches")
    by_language = sketches.groupBy(F.col("lang").alias("l")).agg(
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])

    def own_limit(m: str, sketch: str) -> F.Column:
        middle, upper = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.5, 0.9))
        gap = middle * LEAST_GAPS[m] if m == "word_length" else F.lit(LEAST_GAPS[m])
        return middle + F.greatest((upper - middle) * spread, gap)

    def limit(m: str) -> F.Column:
        share = F.col("n") / (F.col("n") + own_rows)
        return (share * own_limit(m, m) + (1 - share) * own_limit(m, f"all_{m}")).alias(f"max_{m}")

    return (sketches.join(by_language, F.col("lang").eqNullSafe(F.col("l")))
            .select("lang", "source", *[limit(m) for m in MEASURES]))


def filter_quality(docs: DataFrame, **settings) -> DataFrame:
    """The COUNTS of every row, ``base_failed`` and ``kept``.

    Texts under 50 words, or with more than half of their words in repeated windows, fail outright. The
    others are kept if no measure is above the threshold of their language and source; NULL is a language
    or source like any other.
    """
    measured = stored(measure_texts(docs), "measures")
    limits = stored(thresholds(measured), "thresholds")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = " AND ".join(f"{e} <= max_{m}" for m, e in MEASURES.items())
    joined = measured.join(limits.withColumnsRenamed({"lang": "l", "source": "s"}),
                           F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    return joined.select("doc_id", "lang", "source", *COUNTS, failed.alias("base_failed"),
                         F.when(failed, False).otherwise(F.coalesce(F.expr(fine), F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return filter_quality(source_table(spark, source_dir, "documents"))
