"""The quadratic discriminant against densities computed the plain way, and its accuracy on texts made up for the tests."""

import random
import zlib

import numpy as np
import pytest

from civitas.llm import discriminant

SCHEMA = "doc_id bigint, text string, quality string, x int, labelled int"


def made_up_documents():
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 9)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rng.randint(20, 200))]
        bad = i % 4 == 0
        if bad and i % 8:
            words = [f"{w}$$#" for w in words]
        elif bad:
            words = [words[0]] * len(words)
        rows.append((i, " ".join(words) + ".", int(not bad)))
    return rows


def test_good_and_bad_texts_are_told_apart(spark):
    rows = made_up_documents()
    odd = [(1000, None), (1001, ""), (1002, "a"), (1003, "é\n" * 30_000), (1003, "é\n" * 30_000), (None, "text")]
    docs = spark.createDataFrame([(i, t, "?", 1, 2) for i, t, _ in rows] + [(*r, None, None, None) for r in odd], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(1000, None), (1001, 7), (5000, 1)], "doc_id bigint, quality int")
    found = discriminant.score_quality(docs, labels).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    by_id = {r.doc_id: r for r in found}
    held = [(q, by_id[i].predicted) for i, _, q in rows if by_id[i].held_out]
    assert len(held) > 80 and sum(q == p for q, p in held) >= 0.97 * len(held)
    assert by_id[1000].score == by_id[1001].score


def test_labels_of_the_held_out_part_do_not_matter(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    turned = [(i, 1 - q if zlib.crc32(str(i).encode()) % 5 == 0 else q) for i, _, q in rows]
    plain, other = ({r.doc_id: r.score for r in discriminant.score_quality(
        docs, spark.createDataFrame(known, "doc_id bigint, quality int")).collect()} for known in ([(i, q) for i, _, q in rows], turned))
    assert plain == pytest.approx(other)


def test_one_class_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id bigint, quality int")
    assert {r.score for r in discriminant.score_quality(docs, labels).collect()} == {0.5}
    assert discriminant.score_quality(docs.limit(0), labels).count() == 0
    assert discriminant.score_quality(docs, labels.limit(0)).count() == 2


def test_log_odds_are_those_of_two_normal_distributions(spark):
    rng = np.random.default_rng(1)
    size = len(discriminant.STATISTICS)
    x = {k: rng.normal(size=(400, size)) @ rng.normal(size=(size, size)) + k for k in (0, 1)}
    rows = [(k, v.tolist()) for k, values in x.items() for v in values]
    model = discriminant.fit_discriminant(spark.createDataFrame(rows, "quality int, x array<double>"), to_pooled=0.0, to_round=0.0)

    def log_density(v, values):
        spread, off = np.cov(values.T, bias=True), v - values.mean(0)
        return -0.5 * off @ np.linalg.solve(spread, off) - 0.5 * np.linalg.slogdet(spread)[1]

    some = rng.normal(size=(20, size))
    expected = [log_density(v, x[1]) - log_density(v, x[0]) for v in some]
    assert model.log_odds(some) == pytest.approx(expected)
