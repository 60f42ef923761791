"""Toxicity of documents by a weighted finite-state grammar over clauses."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.tables import source_table, stored

#: Words that insult a person, by language (English, German, French, Spanish). Labelled documents add others.
INSULTS = """
idiot idiots moron morons loser losers clown clowns scum trash garbage vermin stupid pathetic worthless disgusting
imbecile dumbass fool fools filth coward creep freak jerk ugly useless despicable
idiotin dummkopf trottel abschaum versager widerlich erbärmlich wertlos
imbécile stupide minable ordure crétin dégoûtant méprisable
idiota estúpido estúpida imbécil basura escoria patético patética asqueroso asquerosa
""".split()
#: Words that threaten, if aimed at someone.
THREATS = "kill hurt destroy beat burn attack stab shoot strangle crush töten umbringen tuer frapper matar golpear".split()
#: Whom a clause can be aimed at.
TARGETS = """
you your you're he she they him her them his their everyone people du dich dir ihr euch sie tu toi te vous ils elles tú ti
usted ustedes ellos ellas
""".split()
NEGATIONS = "not never no isn't aren't wasn't don't doesn't nicht nie kein keine ne pas jamais nunca jamás".split()
REPORTS = "said says called calls wrote quoted claimed alleged reportedly sagte schrieb dit écrit dijo escribió".split()

TAGS = {w: tag for tag, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words}
#: Signs are beginnings of words with a space behind them, so one that ends in a space is a whole word. Each has
#: the tag and the weight of the words that start with it.
SHORTEST_SIGN, LONGEST_SIGN = 3, 12
LISTED = {f"{w} ": (tag, 1.0) for tag, words in (("threat", THREATS), ("insult", INSULTS)) for w in words}
#: Twice the log likelihood ratio from which a beginning is a sign. Chance alone hardly reaches it among millions.
LEAST_GAIN = 30.0
#: Signs are learned from so many labelled documents at most, the ones with the smallest hashes of their ids.
SAMPLE = 20_000
#: Log odds of a learned sign that weighs as much as a listed word: twenty to one.
LISTED_ODDS = math.log(20)
EVERY_TAG = ("other", "target", "negation", "report", "threat", "insult")

#: Transducers: (state, tag) -> (next state, factor). What isn't listed keeps the state with factor 1; each
#: starts in its first state. A word counts with the product of the factors that all of them give it.
OFFENCE = {("calm", "insult"): ("calm", 1.0), ("calm", "threat"): ("raised", 0.0), ("raised", "target"): ("calm", 2.0),
           ("raised", "insult"): ("raised", 1.0)} | {
    (s, t): (s, 0.0) for s in ("calm", "raised") for t in ("other", "negation", "report")} | {
    ("calm", "target"): ("calm", 0.0), ("raised", "threat"): ("raised", 0.0)}
TARGET = {("open", "target"): ("aimed", 1.0), ("aimed", "insult"): ("aimed", 1.5)}
NEGATION = {("plain", "negation"): ("negated", 1.0), ("negated", "other"): ("fading", 1.0),
            ("fading", "other"): ("plain", 1.0)} | {
    (s, t): ("plain", 0.3) for s in ("negated", "fading") for t in ("insult", "target")}
REPORT = {("own", "report"): ("reported", 1.0)} | {("reported", t): ("reported", 0.6) for t in ("insult", "target")}


def compose(*machines: dict) -> tuple[tuple, dict]:
    """One transducer that runs all machines side by side: its first state, and its moves."""
    states = [list(dict.fromkeys([s for s, _ in m] + [s for s, _ in m.values()])) for m in machines]
    moves = {}
    for state in product(*states):
        for tag in EVERY_TAG:
            steps = [m.get((s, tag), (s, 1.0)) for m, s in zip(machines, state, strict=True)]
            moves[state, tag] = tuple(s for s, _ in steps), math.prod(f for _, f in steps)
    return tuple(s[0] for s in states), moves


START, GRAMMAR = compose(OFFENCE, TARGET, NEGATION, REPORT)
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_END = re.compile(r"[.!?;:\n]")


def tagged(word: str, signs: dict[str, tuple[str, float]]) -> tuple[str, float]:
    """Tag and weight of a lower-case word; the longest sign it starts with decides."""
    if word in TAGS:
        return TAGS[word], 1.0
    marked = f"{word} "
    for n in range(min(len(marked), LONGEST_SIGN), SHORTEST_SIGN - 1, -1):
        if marked[:n] in signs:
            return signs[marked[:n]]
    return "other", 1.0


def clause_weight(clause: str, signs: dict[str, tuple[str, float]] = LISTED) -> float:
    """Weight of the offences in one lower-case clause. A threat's own weight counts where it meets its target."""
    state, total, threat = START, 0.0, 1.0
    for word in _WORD.findall(clause):
        tag, own = tagged(word, signs)
        if tag == "threat":
            threat = own
        state, factor = GRAMMAR[state, tag]
        total += factor * (threat if tag == "target" else own)
    return total


def offence_finder(signs: dict[str, tuple[str, float]] = LISTED) -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for sign in signs:
        finder.add_word(sign.strip(), len(sign))
    finder.make_automaton()
    return finder


def evidence(text: str, finder: ahocorasick.Automaton, signs: dict[str, tuple[str, float]] = LISTED) -> float:
    """Sum of the clauses' weights. Only clauses with an insult or a threat can weigh, so only they are read."""
    text, total, done = text.lower(), 0.0, 0
    for last, _ in finder.iter(text):
        if last < done:
            continue
        end = _END.search(text, last)
        end = end.start() if end else len(text)
        start = max(text.rfind(c, done, last) for c in ".!?;:\n") + 1
        total += clause_weight(text[max(start, done):end], signs)
        done = end + 1
    return total


def offences(docs: DataFrame, signs: dict[str, tuple[str, float]] = LISTED) -> DataFrame:
    """``doc_id`` and ``evidence`` of every row; NULL and empty texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = offence_finder(signs)
        for batch in batches:
            found = [evidence(t.as_py() or "", finder, signs) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.float64())], ["doc_id", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, evidence double")


def held_out(doc_id: str, folds: int = 5, fold: int = 0) -> F.Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def beginnings(words: set[str]) -> set[str]:
    """All that could be signs in some lower-case words."""
    return {f"{w} "[:n] for w in words if w not in TAGS for n in range(SHORTEST_SIGN, min(len(w) + 1, LONGEST_SIGN) + 1)}


def words_and_aimed(text: str) -> tuple[set[str], set[str]]:
    """The words of a text, and those with a target after them in their clause."""
    every, aimed = set(), set()
    for clause in _END.split(text.lower()):
        words = _WORD.findall(clause)
        every.update(words)
        last = next((i for i in range(len(words) - 1, -1, -1) if TAGS.get(words[i]) == "target"), 0)
        aimed.update(words[:last])
    return every, aimed


def count_beginnings(taught: DataFrame) -> DataFrame:
    """``sign``, ``aimed``, ``n``, ``y`` and ``e`` of every beginning in ``text``: its documents, the toxic ones
    of them, and how many would be toxic at the ``rate`` of their languages. With ``aimed`` only documents count
    where a target follows it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (aimed, toxic, rate), found in counts.items():
                n = np.fromiter(found.values(), float, len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array(np.full(len(n), aimed)), pa.array(n),
                     pa.array(n * toxic), pa.array(n * rate)], ["sign", "aimed", "n", "y", "e"])
            counts.clear()

        for batch in batches:
            for text, toxic, rate in zip(*(batch[c] for c in ("text", "toxic", "rate")), strict=True):
                for aimed, words in enumerate(words_and_aimed(text.as_py() or "")):
                    counts[bool(aimed), toxic.as_py(), rate.as_py()].update(beginnings(words))
                if sum(map(len, counts.values())) > 1_000_000:
                    yield from rows()
        yield from rows()

    return (taught.select("text", "toxic", "rate").mapInArrow(run, "sign string, aimed boolean, n double, y double, e double")
            .groupBy("sign", "aimed").agg(*[F.sum(c).alias(c) for c in "nye"]))


def learn_signs(docs: DataFrame, known: DataFrame) -> dict[str, tuple[str, float]]:
    """The listed words and the beginnings that mark toxic documents among the labelled ones.

    A beginning is a sign if toxic documents have it far more often than their languages' shares explain. It
    is a threat if that shows more clearly where a target follows, and an insult otherwise. Of signs that
    start with each other, the clearest stays. ``known`` has ``labelled`` (the document's id) and ``toxic``. At most
    SAMPLE of its rows are used, so neither the texts read here nor the number of signs grows with the data.
    """
    sample = known.where(~held_out("labelled")).orderBy(F.xxhash64("labelled"), "labelled").limit(SAMPLE)
    taught = stored(docs.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")), "taught")
    rates = stored(taught.groupBy(F.col("lang").alias("l")).agg(F.avg("toxic").alias("rate"))
                   .where("rate > 0 AND rate < 1"), "toxic-rates")
    counts = count_beginnings(taught.join(rates, F.col("lang").eqNullSafe(F.col("l"))))
    gain = F.expr("2 * (y * ln(y / e) + if(n > y, (n - y) * ln((n - y) / (n - e)), 0))")
    best = (counts.where("y > e").withColumn("gain", gain).where(F.col("gain") >= LEAST_GAIN)
            .orderBy(F.desc("gain"), F.desc(F.length("sign")), "sign", "aimed").collect())
    learned, starts = {}, set()
    for r in best:
        own = [r.sign[:n] for n in range(SHORTEST_SIGN, len(r.sign) + 1)]
        if r.sign not in starts and not any(s in learned for s in own):
            odds = math.log((r.y + 0.5) / (r.n - r.y + 0.5) * (r.n - r.e) / r.e)
            learned[r.sign] = ("threat" if r.aimed else "insult", odds / LISTED_ODDS)
            starts.update(own)
    return {s: v for s, v in LISTED.items() if not any(s[:n] in learned for n in range(SHORTEST_SIGN, len(s)))} | learned


def fit_scale(rows: list[tuple[float, int, int]], ridge: float = 1.0) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on (x, rows, toxic rows), by Newton steps."""
    if not rows or not 0 < sum(r[2] for r in rows) < sum(r[1] for r in rows):
        return -3.0, 6.0
    x, n, y = (np.array(c, dtype=float) for c in zip(*rows, strict=True))
    design, beta, pull = np.stack([np.ones_like(x), x], 1), np.array([-3.0, 6.0]), np.diag([1e-6, 1e-3 * ridge])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - n * p) - pull @ beta
        step = np.linalg.solve((design * (n * p * (1 - p) + 1e-9)[:, None]).T @ design + pull, slope)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``evidence``, ``score`` (0 to 1) and ``predicted`` (0 or 1) of every row.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) teach the grammar which words insult and threaten, and set the
    scale from evidence to probability, both without the held-out fifth of the documents. For the scale, evidence is counted
    in classes of a tenth on a log scale, of which there are at most a few hundred however large the data.
    NULL labels are ignored; without labels of both kinds a standard scale is used.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), "toxic").where("toxic IN (0, 1)")
    docs = docs.select("doc_id", "text", "lang")
    found = stored(offences(docs, learn_signs(docs, known)), "offences")
    x = F.log1p("evidence")
    classes = (found.where(~held_out("doc_id")).join(known, F.col("doc_id") == F.col("labelled"))
               .groupBy(F.round(x, 1).alias("x")).agg(F.count("*").alias("n"), F.sum("toxic").alias("y")).collect())
    base, slope = fit_scale([(r.x, r.n, r.y) for r in classes])
    score = 1 / (1 + F.exp(-(F.lit(base) + F.lit(slope) * x)))
    return (found.select("doc_id", held_out("doc_id").alias("held_out"), "evidence", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, with signs and scale learned from the labelled ones."""
    return score_toxicity(source_table(spark, source_dir, "documents"), source_table(spark, source_dir, "labels"))
