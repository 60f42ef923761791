"""Corpus operators against plain versions, on rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from civitas.llm import bpe, katz, lattice, licenses, lines, mixing, quality, simhash, substrings, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, h string, w string, root int"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 8))) for _ in range(150)]
    prose = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 40, 80]))) for _ in range(40)]
    changed = [t[:30] + "x" + t[31:] for t in prose[:8]]
    passage = " ".join(rng.choice(words) for _ in range(60))
    shared = [f"{a}\n{passage}\n{b}" for a, b in zip(prose[10:16], prose[20:26], strict=True)]
    odd = [None, "", " \t\n", "é" * 300, "ab " * 3000, "You are a stupid idiot.", "Nobody said you are an idiot.",
           "Released under the MIT License.", "it's <|endoftext|> we'll\r\n\r\n 12 $$ ##", prose[0], prose[0]]
    return prose + changed + shared + odd


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", 1, "h", "w", 2)
            for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_mix_reaches_targets(docs, texts, nothing):
    found = by_id(mixing.mix_sources(docs))
    size = {i: len((t or "").encode().split()) for i, t in texts.items()}
    assert {i: r["size"] for i, r in found.items()} == size
    sources = {r.source: r for r in found.values()}
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    limit = {s: 2 * sources[s].source_size for s in order}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:  # share out again what the full ones can't take
        left = 1.5 * sum(size.values()) - sum(limit[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: limit[s] if s in full else left * weight[s] / open_weight for s in order}
        over = {s for s in order if target[s] > limit[s] + 1e-9}
        if not over:
            break
        full |= over
    for s in order:
        own = [r for r in found.values() if r.source == s]
        assert sources[s].target == pytest.approx(target[s])
        assert abs(sum(r["size"] * r.copies for r in own) - target[s]) <= 2 * max(r["size"] for r in own)
        assert all(0 <= r.copies <= 2 for r in own)
    assert by_id(mixing.mix_sources(docs.repartition(7))) == found
    mixed = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert mixed == Counter({i: r.copies for i, r in found.items() if r.copies})
    assert mixing.mixed_documents(nothing).count() == 0


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_simhash_groups(docs, texts, nothing):
    found = by_id(simhash.near_duplicates(docs))
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    assert {i: r.fp % 2**64 for i, r in found.items()} == prints
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in found.items()} == components(prints, near)
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_fingerprints_links_dense_groups(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    prints = {c ^ 1 << rng.randrange(64) ^ rng.choice([0, 1 << rng.randrange(64)]) for c in centres for _ in range(15)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp bigint")).collect()
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 2 for r in links)
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 2]
    assert components(signed, [(r.a, r.b) for r in links]) == components(signed, near)


def test_tokens_equal_the_tokenizer_library(spark, docs, texts, nothing):
    spec = bpe.read_tokenizer()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    found = by_id(bpe.decode_ids(bpe.encode_documents(docs, spec), spec))
    for i, text in texts.items():
        assert found[i].ids == plain.encode(text or "", add_special_tokens=False).ids
        assert found[i].text == (text or "")
    assert bpe.encode_documents(nothing, spec).count() == 0


def test_toxicity_grammar(spark, docs, nothing):
    weight = toxicity.clause_weight
    assert weight("you idiot") > weight("idiot") > weight("not an idiot") > 0
    assert weight("he said you are an idiot") < weight("you are an idiot")
    assert weight("i will kill you") > 0 == weight("kill the lights") == weight("you and they")
    labels = spark.createDataFrame([(i, int(i == 59)) for i in range(60)], "doc_id bigint, toxic int")
    found = by_id(toxicity.score_toxicity(docs, labels))
    insulting = [i for i, r in found.items() if r.evidence > 0]
    assert sorted(insulting) == [59, 60] and all(0 <= r.score <= 1 for r in found.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert toxicity.score_toxicity(nothing, labels.limit(0)).count() == 0


def test_further_columns_do_not_matter(spark, docs, texts):
    """Columns named like those that the operators use themselves."""
    names = ["toxic", "rate", "l", "labelled", "_id", "_gone", "_copies", "_mixed_id", "_copy", "_rejected", "numbers", "copies", "d", "n",
             "line_no", "at", "x", "a.b"]
    wide = spark.createDataFrame([(*r, *range(len(names))) for r in docs.collect()], f"{SCHEMA}, " + ", ".join(f"`{n}` int" for n in names))
    labels = spark.createDataFrame([(i, int(i == 59)) for i in range(60)], "doc_id bigint, toxic int")
    for run in (lambda t: toxicity.score_toxicity(t, labels), lines.without_repeated_lines, mixing.mixed_documents, simhash.near_duplicates,
                quality.filter_quality):
        plain, other = run(docs), run(wide)
        if "n" in other.columns:
            assert all(tuple(r)[-len(names):] == tuple(range(len(names))) for r in other.collect())
            other = other.select(*docs.columns)
        assert Counter(plain.collect()) == Counter(other.collect())


def test_toxicity_learns_signs(spark):
    # Words made up for the test: "grumsel..." insults, "zwack" threatens only if a target follows.
    rng = random.Random(2)
    rows, toxic = [], []
    for i in range(400):
        words = ["".join(rng.choice("aeiolmnrst") for _ in range(6)) for _ in range(20)]
        kind = i % 8
        extra = {0: f"grumsel{rng.choice('abcde')}", 1: "zwack dich", 2: "zwack", 3: "dich"}.get(kind, "")
        rows.append((i, " ".join([*words[:10], extra, *words[10:]]), "de" if i % 3 else None))
        toxic.append((i, int(kind < 2)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = by_id(toxicity.score_toxicity(docs, spark.createDataFrame(toxic, "doc_id bigint, toxic int")))
    assert all(found[i].predicted == y for i, y in toxic)
    assert sum(found[i].held_out and y for i, y in toxic) > 10


def test_license_lines(docs, nothing):
    assert [(r.license, r.likeness) for r in licenses.scan_licenses(docs).collect()] == [("MIT", 1.0)]
    assert licenses.scan_licenses(nothing).count() == 0


def test_license_passages(spark):
    # Texts made up for the test around licences' real wording.
    whole = "\n".join(" ".join(licenses.MIT.split()[i:i + 9]) for i in range(0, len(licenses.MIT.split()), 9))
    bsd = f"{licenses.BSD}\n{licenses.WARRANTY}"
    rows = [(1, f"Copyright 2020 Someone\n\n{whole}\n\nint main;"), (2, f"Intro.\n{bsd}"),
            (3, "# Licensed under the Apache\n# License, Version 2.0.\ncode"),
            (4, "We wrote this text last year. Licensed under CC BY 4.0. It was read by many people since then."),
            (5, "\n".join(f"// {x}" for x in licenses.gnu_header("GNU General Public License", 3).split("\n"))),
            (6, "A license to use the software is not given here."), (7, None)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.line_no, r.license) for r in found) == [
        (1, 2, "MIT"), (2, 1, "BSD-2-Clause"), (3, 0, "Apache-2.0"), (4, 0, "CC-BY-4.0"), (5, 0, "GPL-3.0")]


def plain_passages(text, likeness=0.8):
    """Line, licence and likeness of the best runs of sentences that don't overlap, from comparing all runs with all templates."""
    units = [(no, words) for no, line in enumerate(text.split("\n")) for part in re.split(r"(?<=[.!?;:])\s+", line)
             if (words := re.findall(r"[^\W_]+", part.lower()))]
    found = []
    for order, (name, grams) in enumerate(licenses.template_table()):
        for first in range(len(units)):
            words = []
            for last in range(first, len(units)):
                words += units[last][1]
                own = set(zip(words, words[1:], strict=False))
                same = len(own & set(grams))
                dice = 2 * same / (len(own) + len(grams))
                if dice >= likeness:
                    found.append(((len(own) + len(grams)) / 2 - 2 * same, order, first, last, name, dice))
    kept = []
    for run in sorted(found):
        if all(run[3] < k[2] or k[3] < run[2] for k in kept):
            kept.append(run)
    return sorted((units[k[2]][0], k[4], round(k[5], 9)) for k in kept)


def test_license_passages_against_all_runs(spark):
    # Texts made up for the test: changed licence wording between sentences of its own words.
    rng = random.Random(5)
    wording = [text for _, text in licenses.TEMPLATES]
    common = sorted({w for text in wording for w in text.lower().split()})
    texts = {}
    for i in range(40):
        parts = []
        for _ in range(rng.randint(1, 6)):
            parts.append(" ".join(rng.choices(common, k=rng.randint(1, 9))) + rng.choice([".", "\n", ";"]))
            words = rng.choice(wording).split(" ")
            parts.append(" ".join(w for w in words if rng.random() > rng.choice([0, 0.03, 0.1])))
        texts[i] = rng.choice(["\n", " "]).join(parts)
    rows = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    expected = {i: plain_passages(text) for i, text in texts.items()}
    assert sum(map(len, expected.values())) > 60
    for i in texts:
        assert sorted((r.line_no, r.license, round(r.likeness, 9)) for r in rows if r.doc_id == i) == expected[i]


def test_license_in_a_very_long_text(spark):
    # 20,000 sentences made up for the test; all share words with the licences.
    parts = [f"You may use this software and number {i} of the copies." for i in range(20_000)]
    parts[12_345] = "Released under the MIT License."
    found = licenses.scan_licenses(spark.createDataFrame([(1, " ".join(parts))], "doc_id bigint, text string")).collect()
    assert [(r.license, r.likeness) for r in found] == [("MIT", 1.0)]


def test_language_model(spark, docs, texts, nothing):
    held = toxicity.held_out("doc_id", fold=1)
    found = by_id(katz.score_documents(docs, held))
    assert set(found) == set(texts)
    tokens = {i: [*(t or "").encode().lower().split(), katz.END] for i, t in texts.items()}
    count = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    total = sum(count.values())
    for i, t in tokens.items():
        base = sum(np.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in t)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known) == (len(t), sum(w in count for w in t))
    assert katz.score_documents(nothing, held).count() == 0


def plain_katz(lines, held):
    """Probability of each word after each context, from the training lines, and the log scores of all lines."""
    pairs = {i: list(zip([katz.START, *t], t, strict=False)) for i, t in lines.items()}
    both = Counter(p for i, t in pairs.items() if not held(i) for p in t)
    words = Counter(w for i, t in lines.items() if not held(i) for w in t)
    size = Counter(h for i, t in pairs.items() if not held(i) for h, _ in t)

    def less(counts):
        keep = katz.discounts([sum(c == r for c in counts.values()) for r in range(1, katz.MOST_DISCOUNTED + 2)])
        return {k: c * keep[c - 1] if c <= katz.MOST_DISCOUNTED else c - katz.MOST_DISCOUNTED * (1 - keep[-1])
                for k, c in counts.items()}

    single = {w: d / sum(words.values()) for w, d in less(words).items()}
    unknown = 1 - sum(single.values())
    shares, after = less(both), {}
    for (h, w), d in shares.items():
        after.setdefault(h, {})[w] = d / size[h]
    weight = {h: (1 - sum(f.values())) / (1 - sum(single[w] for w in f)) for h, f in after.items()}

    def p(h, w):
        return after.get(h, {}).get(w) or weight.get(h, 1.0) * single.get(w, unknown)

    for h in after:
        assert sum(p(h, w) for w in single) + p(h, b" ?") == pytest.approx(1)
    return {i: sum(np.log10(p(h, w)) for h, w in t) for i, t in pairs.items()}


@pytest.mark.parametrize("tokens", [5_000_000, 400])
def test_language_model_backs_off(docs, texts, tokens, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_TOKENS", tokens)
    monkeypatch.setattr(katz, "BUCKET_TOKENS", tokens)
    found = by_id(katz.score_documents(docs, toxicity.held_out("doc_id", fold=1)))
    lines = {i: [*(t or "").encode().lower().split(), katz.END] for i, t in texts.items()}
    for i, score in plain_katz(lines, lambda i: zlib.crc32(str(i).encode()) % 5 == 1).items():
        assert found[i].score == pytest.approx(score)


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    vectors = [c + rng.normal(size=24) * s for c in centres for s in (0.05, 0.2, 0.3)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0, 2.0]), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = by_id(lattice.near_vectors(table), "vec_id")
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert sum(found[i].n_links for i in range(len(rows))) >= 0.9 * (linked.sum() - len(rows))
    assert all(found[i].n_links <= linked[i].sum() - 1 for i in range(len(rows)))
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _ in odd)
    assert lattice.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(2))
def test_dense_groups_with_few_links_between_them(spark, seed):
    # Made up for the test: two dense groups of which hardly any members are close to each other.
    rng = np.random.default_rng(seed)
    u, w = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    vectors = np.concatenate([c + 0.2 / np.sqrt(32) * rng.normal(size=(500, 32)) for c in (u, 0.85 * u + np.sqrt(1 - 0.85**2) * w)]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert 0 < linked[:500, 500:].sum() < 2000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    found = by_id(lattice.near_vectors(table), "vec_id")
    label = components(range(1000), [(int(a), int(b)) for a, b in np.argwhere(np.triu(linked, 1))])
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {i: (linked[i].sum() - 1, label[i]) for i in range(1000)}


def test_no_link_is_left_out(spark, monkeypatch):
    # Made up for the test: chains whose successive vectors are barely close enough, so that cells often part them.
    rng = np.random.default_rng(7)
    vectors = []
    for _ in range(300):
        v = rng.normal(size=64)
        for _ in range(4):
            vectors.append(v)
            side = rng.normal(size=64)
            side -= side @ v / (v @ v) * v
            v = v / np.linalg.norm(v) * 0.905 + side / np.linalg.norm(side) * np.sqrt(1 - 0.905**2)
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    label = components(range(1200), [(int(a), int(b)) for a, b in np.argwhere(np.triu(linked, 1))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    for numbers, tile in ((1_000_000, 2000), (20_000, 100)):  # in one block, then in several
        monkeypatch.setattr(lattice, "SMALL_BLOCK", numbers)
        monkeypatch.setattr(lattice, "TILE", tile)
        found = by_id(lattice.near_vectors(table), "vec_id")
        assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {i: (linked[i].sum() - 1, label[i]) for i in range(1200)}


def test_quality_counts(docs, texts, nothing):
    found = by_id(quality.filter_quality(docs))
    for i, text in texts.items():
        words = (text or "").encode().split()
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in (k, k + 1, k + 2)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(again))
        filled = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
        assert found[i].word_chars == sum(len(w.decode()) for w in words)
        assert found[i].n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert found[i].n_dup_lines == sum(x in filled[:k] for k, x in enumerate(filled))
        assert found[i].base_failed == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (found[i].base_failed and found[i].kept)
    assert quality.filter_quality(nothing).count() == 0


def test_quality_rejects_symbols_far_outside_the_group(spark):
    # Made up for the test: prose without symbols, a few texts with one in ten characters a symbol, and a group
    # where every text has as many.
    rng = random.Random(6)
    prose = [" ".join("".join(rng.choice("aeioustrn") for _ in range(5)) for _ in range(60)) for _ in range(500)]
    littered = [" ".join(w[:4] + "#" if j % 2 else w for j, w in enumerate(t.split())) for t in prose]
    rows = [(i, littered[i] if i % 50 == 0 else t, "en", "web") for i, t in enumerate(prose)]
    rows += [(1000 + i, t, "en", "code") for i, t in enumerate(littered)]
    found = by_id(quality.filter_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")))
    assert {i for i, r in found.items() if not r.kept} == set(range(0, 500, 50))


def test_quality_thresholds_move_gradually(spark):
    # Counts made up for the test: one source has longer words than the rest of its language.
    def limit(n):
        rows = [("en", "small", 100, 800, 0, 0, 0, 10)] * n + [("en", "large", 100, 500, 0, 0, 0, 10)] * 20_000
        table = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{c} bigint" for c in quality.COUNTS))
        return {r.source: r.max_word_length for r in quality.thresholds(table).collect()}["small"]

    few, before, after, many = map(limit, (5, 199, 200, 900))
    assert few < before < after < many
    assert after - before < 0.02


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_within_edits():
    rng = random.Random(8)
    for _ in range(3000):
        a = "".join(rng.choice("ab") for _ in range(rng.randint(0, 9)))
        b = "".join(rng.choice("ab") for _ in range(rng.randint(0, 9)))
        assert all(lines.within_edits(a, b, k) == (distance(a, b) <= k) for k in (1, 2, 3))


def test_repeated_lines(docs, texts, nothing):
    place = [(i, n, x) for i, t in texts.items() for n, x in enumerate((t or "").split("\n")) if x.strip()]
    gone = {(i, n) for k, (i, n, x) in enumerate(place)
            if any(x == y or (abs(len(x) - len(y)) <= 2 and 30 <= min(len(x), len(y)) and len(x) < 900 and distance(x, y) <= 2)
                   for _, _, y in place[:k])}
    assert {(r.doc_id, r.line_no) for r in lines.repeated_lines(docs).collect()} == gone
    left = by_id(lines.without_repeated_lines(docs))
    assert all(left[i].text == (t and "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in gone))
               for i, t in texts.items())
    assert lines.without_repeated_lines(nothing).count() == 0


def test_many_similar_lines_make_few_pairs(spark, monkeypatch):
    # Made up for the test: lines that differ in a number, which all share keys.
    text = "Page {} of the yearly report on roads and bridges"
    docs = spark.createDataFrame([(i, text.format(7 * i)) for i in range(1500)], "doc_id bigint, text string")
    compared = []
    verify = lines.verified_late
    monkeypatch.setattr(lines, "verified_late", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    found = {r.doc_id for r in lines.repeated_lines(docs).collect()}
    places = [str(7 * i) for i in range(1500)]
    assert found == {i for i, x in enumerate(places) if any(distance(x, y) <= 2 for y in places[:i])}
    assert sum(compared) < 1500 * 1500 / 20


@pytest.mark.parametrize("nearest", [1, 3])
def test_lines_far_behind_their_like_are_found(spark, nearest):
    # Made up for the test: lines with a third in common, and at the end near copies of the first ones.
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(24))
    rows = [f"{'same start of a line ':24}{word()}{word()}" for _ in range(60)]
    rows += [f"{r[:40]}x{r[41:]}" for r in rows[:5]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").repartition(3)
    assert {r.doc_id for r in lines.repeated_lines(docs, nearest=nearest).collect()} == set(range(60, 65))


def test_short_lines_go_if_equal(spark):
    rows = [(1, "All rights reserved.\n\nx\n \nAll rights reserved!"), (2, "x\n\n \nAll rights reserved."), (3, "\n"), (4, None)]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.line_no, r.exact) for r in found) == [(2, 0, True), (2, 3, True)]


@pytest.mark.parametrize("size", [32_000_000, 3000])
def test_repeated_substrings(docs, texts, nothing, size, monkeypatch):
    for limit in ("BLOCK_BYTES", "PIECE_BYTES", "BUCKET_BYTES"):
        monkeypatch.setattr(substrings, limit, size)
    found, seen = by_id(substrings.remove_repeats(docs)), set()
    for i, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = True
            seen.add(data[s:s + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert hashlib.sha256(found[i].kept).digest() == hashlib.sha256(kept).digest()
        assert sum(x.end - x.start for x in found[i].spans) == gone.sum()
    assert substrings.remove_repeats(nothing).count() == 0
