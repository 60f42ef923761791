"""Quality of documents by a regularised quadratic discriminant over their statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.quality import text_counts
from civitas.llm.tables import source_table, stored
from civitas.llm.toxicity import held_out

STATISTICS = ("words", "word_length", "line_words", "distinct", "repeats", "repeated_lines", "symbols", "punctuation",
              "capitals", "digits", "spread")
#: Kinds of ASCII bytes, each a row: symbols, other punctuation, capitals, small letters, digits.
KINDS = np.zeros((5, 256))
for kind, members in enumerate((b"#*$%&|<>", b"!\"'()+,-./:;=?@[\\]^_`{}~", bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789")):
    KINDS[kind, list(members)] = 1


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Angle of a share, whose spread hardly depends on the share itself; 0 where there is nothing to share."""
    return np.arcsin(np.sqrt(np.clip(part / np.maximum(whole, 1), 0, 1)))


def text_statistics(texts: list[str]) -> np.ndarray:
    """The transformed STATISTICS of some texts, a row each: counts as logarithms, shares as angles."""
    words, chars, _, repeated_lines, repeats, lines = (c.astype(float) for c in text_counts(texts))
    encoded = [t.encode("utf-8", "replace") for t in texts]
    distinct = np.array([len(set(t.split())) for t in encoded], float)
    bytes_of = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in encoded], float).reshape(-1, 256)
    bytes_of[:, [9, 10, 11, 12, 13, 32]] = 0
    symbols, punctuation, capitals, small, digits = KINDS @ bytes_of.T
    total = bytes_of.sum(1)
    odds = bytes_of / np.maximum(total, 1)[:, None]
    spread = -(odds * np.log(np.where(odds > 0, odds, 1))).sum(1)
    return np.stack([np.log1p(words), np.log1p(chars / np.maximum(words, 1)), np.log1p(words / np.maximum(lines, 1)),
                     share(distinct, words), share(repeats, words), share(repeated_lines, lines), share(symbols, total),
                     share(punctuation, total), share(capitals, capitals + small), share(digits, total), spread], 1)


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the STATISTICS, of every row; a NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                found = text_statistics([t or "" for t in batch["text"].to_pylist()])
                x = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], x], ["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, x array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Two normal distributions over standardised statistics, each with the Cholesky factor of its covariance."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray  # inverses of the Cholesky factors
    offsets: np.ndarray  # log prior less half the log determinant

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log density of the good class less that of the bad one, priors included."""
        z = (x - self.centre) / self.scale
        bad, good = (o - ((z - m) @ f.T) ** 2 @ np.full(z.shape[1], 0.5)
                     for m, f, o in zip(self.means, self.factors, self.offsets, strict=True))
        return good - bad


def class_sums(known: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Rows, sum and sum of products of ``x`` for each ``quality``, added up in every task and then over all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            x = np.array(batch["x"].to_pylist(), float).reshape(batch.num_rows, -1)
            x = np.hstack([np.ones((len(x), 1)), x])
            quality = np.array(batch["quality"])
            for k in set(quality.tolist()):
                sums[k] = sums.get(k, 0) + x[quality == k].T @ x[quality == k]
        for k, s in sums.items():
            n = s.size
            yield pa.RecordBatch.from_arrays([pa.array([k] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(s.ravel())],
                                             ["quality", "at", "value"])

    rows = (known.select(F.col("quality").cast("int").alias("quality"), "x")
            .mapInArrow(run, "quality int, at int, value double").groupBy("quality", "at").agg(F.sum("value").alias("value")))
    size, found = len(STATISTICS) + 1, {}
    for r in rows.collect():  # a number for each class and pair of statistics
        found.setdefault(r.quality, np.zeros(size * size))[r.at] = r.value
    return {k: (m[0, 0], m[0, 1:], m[1:, 1:]) for k, m in ((k, v.reshape(size, size)) for k, v in found.items())}


def fit_discriminant(known: DataFrame, to_pooled: float = 0.1, to_round: float = 0.02) -> Discriminant | None:
    """Fit both classes to ``x`` and ``quality`` (0 or 1); None unless there are rows of both.

    Covariances are shrunk twice: by ``to_pooled`` towards the one of both classes together, and by ``to_round``
    towards equal variances without correlation. So they have an inverse even if a statistic never varies in a class.
    """
    sums = class_sums(known)
    if set(sums) != {0, 1}:
        return None
    n, total, products = (reduce(np.add, parts) for parts in zip(*sums.values(), strict=True))
    centre = total / n
    scale = np.sqrt(np.maximum(np.diag(products) / n - centre**2, 1e-12))
    means = np.stack([sums[k][1] / sums[k][0] for k in (0, 1)])
    own = np.stack([(sums[k][2] / sums[k][0] - np.outer(m, m)) / np.outer(scale, scale) for k, m in enumerate(means)])
    priors = np.array([sums[k][0] / n for k in (0, 1)])
    pooled, size = np.tensordot(priors, own, 1), len(centre)
    own = (1 - to_pooled) * own + to_pooled * pooled
    level = np.maximum(np.trace(own, axis1=1, axis2=2) / size, 1e-6)
    lower = np.linalg.cholesky((1 - to_round) * own + to_round * level[:, None, None] * np.eye(size))
    offsets = np.log(priors) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)
    return Discriminant(centre, scale, (means - centre) / scale, np.linalg.inv(lower), offsets)


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3, **shrinkage: float) -> DataFrame:
    """``doc_id``, ``held_out``, ``log_odds``, ``score`` (0 to 1) and ``predicted`` (1 from ``least`` on) of every row.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) teach the two classes, without the held-out fifth of the documents;
    other labels are ignored. Only sums over the labelled rows reach the driver, of a size that doesn't depend on the
    data. Without rows of both classes every document scores 0.5. NULL texts score like empty ones, repeated
    rows each get a row.
    """
    measured = stored(measure_documents(docs), "statistics")
    known = labels.where("quality IN (0, 1)").select(F.col("doc_id").alias("labelled"), "quality")
    taught = measured.where(~held_out("doc_id")).join(known, F.col("doc_id") == F.col("labelled"))
    model = fit_discriminant(taught, **shrinkage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch["x"].to_pylist(), float).reshape(batch.num_rows, -1)
            odds = model.log_odds(x) if model and len(x) else np.zeros(len(x))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(odds)], ["doc_id", "log_odds"])

    return (measured.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, log_odds double")
            .select("doc_id", held_out("doc_id").alias("held_out"), "log_odds",
                    (1 / (1 + F.exp(-F.col("log_odds")))).alias("score"))
            .withColumn("predicted", (F.col("score") >= least).cast("int")))


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones."""
    return score_quality(source_table(spark, source_dir, "documents"), source_table(spark, source_dir, "labels"))
