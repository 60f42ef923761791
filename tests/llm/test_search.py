"""Ranked search against a plain version that scores every document for every item, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from civitas.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(SMALL)))


def plain_ranking(docs, items, most=20):
    held = [(i, terms(t)) for i, t in docs if i is not None]
    held = [(i, c, c.total()) for i, c in held if c]
    everything = sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    found = set()
    queries = {}
    for item, text in set(items):  # texts that share an id form one query
        queries[item] = f"{queries.get(item, '')}\n{text or ''}"
    for item, text in queries.items():
        scores = []
        for doc, c, n in held:
            m = 100 - 25 + 25 * n * len(held) // max(everything, 1)
            score = sum(k * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, k in terms(text).items() if t in c)
            scores += [(-score, doc)] if score else []
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)}
    return found


def made_up_tables():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("ka", "Ö", "été", "x1", "RO", "日本") for b in ("", "ti", "NO", "9", "ß")] + ["der"] * 40
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", "'", "\x7f"]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 30, 60]))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(30)]  # ties
    docs += [(300, None), (301, ""), (302, " ,.\n"), (303, "Ka " * 50_000), (304, "der"), (None, "ka"), docs[5], docs[5]]
    items = [(i, text(12)) for i in range(20)] + [(30, None), (31, ""), (32, "unheard of"), (33, "der der DER ka"), docs[3], docs[3]]
    return docs, items


@pytest.mark.parametrize(("block", "bundle", "owners"), [(5000, 256, 3), (40, 5, 2), (7, 256, 1)])
def test_ranking_equals_the_plain_one(spark, monkeypatch, block, bundle, owners):
    monkeypatch.setattr(search, "BUNDLE", bundle)
    docs, items = made_up_tables()
    tables = (spark.createDataFrame([(*r, "x", 1) for r in rows], f"{key} bigint, text string, term string, block int").repartition(2)
              for key, rows in (("doc_id", docs), ("item_id", items)))
    found = [tuple(r) for r in search.ranked_documents(*tables, owners=owners, block_docs=block).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_ranking(docs, items)


def test_empty_tables_have_no_ranking(spark):
    some = spark.createDataFrame([(1, "ka ti")], "doc_id bigint, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert search.ranked_documents(some.limit(0), items).count() == 0
    assert search.ranked_documents(some, items.limit(0)).count() == 0
    assert search.ranked_documents(some, items).count() == 1
