"""Stages of the corpus pipeline on a few documents made up for the tests, odd ones included."""

import pytest

import corpus_pipeline
from civitas.llm.tables import stored

LINE = "This line of a made-up notice stands in several documents."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with one toxic text, shared lines, copies, NULL and empty texts, and labels for them."""
    prose = [" ".join(f"word{(i * 37 + j * j) % 997}" for j in range(60)) for i in range(40)]
    rows = [(i, t, "en", f"s{i % 2}") for i, t in enumerate(prose)]
    rows += [(50, f"{prose[0]} more", "en", "s0"), (51, prose[1], "en", "s1"), (52, "You are a stupid, pathetic idiot. " * 5, "en", "s0"),
             (53, f"{LINE}\n{prose[2][:200]}", "en", "s1"), (54, f"{prose[3][:150]} end\n{LINE}", None, None),
             (60, None, "en", "s0"), (61, "", None, "s1"), (62, " \n ", "en", None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i == 52)) for i in range(60)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(stored(stage(spark, kept[-1], folder), "tested-stage"))
    first, clean, lines, single, mixed, tokens = ({r.doc_id: r for r in df.collect()} for df in kept)
    assert all(df.columns == columns for df in kept[:-1])
    assert clean.keys() == first.keys() - {52}
    assert lines.keys() == clean.keys() and lines[53].text == first[53].text and lines[54].text == first[54].text.split("\n")[0]
    assert lines[51].text == "" and lines[60].text is None and lines[62].text == " \n " and lines[54].n_chars == len(lines[54].text)
    assert single.keys() == lines.keys() - {61, 62, 60} or single.keys() >= lines.keys() - {50, 51, 60, 61, 62}
    assert sum(i in single for i in (51, 60, 61, 62)) == 1  # texts without words are copies of each other
    assert mixed.keys() <= single.keys() and kept[4].count() >= len(mixed)
    assert tokens.keys() == mixed.keys() and all(r.n_tokens == len(r.ids) and (r.n_tokens > 0) == bool(mixed[i].text) for i, r in tokens.items())


def test_stages_without_documents(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
