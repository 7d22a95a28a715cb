"""Toxicity scores from fuzzy lexicon matches and their context.

The lexicon holds word stems that labelled toxic documents share and clean ones
do not have or only quote.  It is kept as a trie.  Words are read by the product of that trie
with a Levenshtein automaton, so misspelled and inflected forms are found in one
pass over their letters, whatever the size of the lexicon.  For each match the
words around it are searched for signs of quotation (quotation marks or verbs of
reporting), and a logistic regression weighs direct and quoted, exact and
misspelled matches.

Null and empty texts have no matches and the score of a text without any.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import crc_remainder, documents, labelled_sample, prepare_workers
from millrace.llm.logistic import fit_logistic
from millrace.runtime import materialize, read_table

WORD = re.compile(r"[^\W\d_]+")
SHORTEST_STEM, LONGEST_STEM = 4, 12
CONTEXT_CHARS = 60
# Opening marks and those that close them, in the usual ways of several languages.
CLOSED_BY = {'"': '"', "'": "'", "“": "”", "„": "“", "«": "»", "‘": "’", "‹": "›", "»": "«"}
MARK = re.compile("[\n" + "".join(set("".join(CLOSED_BY) + "".join(CLOSED_BY.values()))) + "]")
SENTENCE_END = re.compile(r"[.!?;\n]")
# Words of reporting, in the order English, German, French, Spanish.
REPORTING = frozenset("""
said says called wrote quoted word term insult
sagte nannte schrieb zitierte wort
dit appelé écrit cité mot
dijo llamó escribió citó palabra
""".split())


def edits_allowed(stem: str) -> int:
    return 0 if len(stem) < 5 else 1 if len(stem) < 8 else 2


class FuzzyLexicon:
    """Finds words that begin with a stem, give or take a few edits.

    A state is the set of trie nodes reachable for the letters read so far, each
    with the fewest edits spent.  States and their successors are made when first
    met and kept, so a word costs one lookup for each letter.
    """

    def __init__(self, stems: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [0]  # most edits of any stem at or below the node
        self.ends: dict[int, int] = {}  # node -> edits allowed for the stem that ends there
        for stem in stems:
            node, edits = 0, edits_allowed(stem)
            self.allowed[0] = max(self.allowed[0], edits)
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], edits)
            self.ends[node] = edits
        self.states: dict[frozenset, tuple[dict, int]] = {}
        self.start = self._state({0: 0})

    def _state(self, spent: dict[int, int]) -> tuple[dict, int, dict]:
        """The state's successors so far, its fewest edits at the end of a stem (or 9), its nodes."""
        queue = list(spent)
        while queue:  # letters of a stem that the word leaves out
            node = queue.pop()
            for child in self.children[node].values():
                if spent[node] + 1 <= self.allowed[child] and spent[node] + 1 < spent.get(child, 9):
                    spent[child] = spent[node] + 1
                    queue.append(child)
        key = frozenset(spent.items())
        if key not in self.states:
            found = min((e for n, e in spent.items() if n in self.ends and e <= self.ends[n]), default=9)
            self.states[key] = ({}, found, spent)
        return self.states[key]

    def _step(self, spent: dict[int, int], letter: str) -> tuple[dict, int, dict]:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.allowed[node] and edits < reached.get(node, 9):
                reached[node] = edits

        for node, edits in spent.items():
            reach(node, edits + 1)  # a letter too many
            for own, child in self.children[node].items():
                reach(child, edits + (own != letter))
        return self._state(reached)

    def edits(self, word: str) -> int:
        """Fewest edits between a stem and the start of ``word``; 9 if there is no match."""
        successors, best, spent = self.start
        for letter in word:
            following = successors.get(letter)
            if following is None:
                following = successors[letter] = self._step(spent, letter)
            successors, found, spent = following
            if found < best:
                best = found
            if not spent or not best:
                break
        return best


@lru_cache(maxsize=1)
def lexicon_of(stems: tuple[str, ...]) -> FuzzyLexicon:
    """The lexicon, kept from batch to batch along with the states it has met."""
    return FuzzyLexicon(list(stems))


def quotations(text: str) -> list[tuple[int, int]]:
    """Start and end of each quotation: the nearest marks that open and close one.

    A mark opens where a word follows it and none comes before, and closes the other way round, so
    apostrophes and marks left alone count for nothing.  Quotations end with their line.
    """
    found, opened = [], {}
    for match in MARK.finditer(text):
        at, mark = match.start(), match[0]
        if mark == "\n":
            opened.clear()
        elif mark in CLOSED_BY and text[at + 1:at + 2].strip() and not text[max(0, at - 1):at].isalnum():
            opened[CLOSED_BY[mark]] = at
        elif mark in opened and text[at - 1].strip() and not text[at + 1:at + 2].isalnum():
            found.append((opened.pop(mark), at))
    return sorted(found)


def word_uses(text: str, wanted: Container[str] | None = None) -> Iterator[tuple[str, bool]]:
    """Each word of a text in lower case (or each of those ``wanted``), and whether it is quoted or reported speech.

    Speech is reported where a verb of reporting comes before the word in its sentence,
    within ``CONTEXT_CHARS``.
    """
    spans, at, end = quotations(text), 0, -1
    for match in WORD.finditer(text):
        if wanted is not None and match[0] not in wanted:
            continue
        while at < len(spans) and spans[at][0] < match.start():
            end, at = max(end, spans[at][1]), at + 1
        if match.end() <= end:
            yield match[0], True
            continue
        sentence = SENTENCE_END.split(text[max(0, match.start() - CONTEXT_CHARS):match.start()])[-1]
        yield match[0], not REPORTING.isdisjoint(WORD.findall(sentence))


def words_used(text: str | None) -> dict[str, bool]:
    """The words of a text that are long enough for a stem, and whether each is also used unquoted."""
    used: dict[str, bool] = {}
    for word, quoted in word_uses((text or "").lower()):
        if len(word) >= SHORTEST_STEM:
            used[word] = used.get(word, False) or not quoted
    return used


@dataclass
class ToxicityModel:
    stems: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Matches that are exact, misspelled, exact but quoted, misspelled and quoted.

        Each is 0 without a match, else 1 plus the logarithm of their number.
        """
        lexicon = lexicon_of(tuple(self.stems))
        lowered = [(t or "").lower() for t in texts]
        words = [set(WORD.findall(t)) for t in lowered]
        flagged = {w: e for w in set().union(*words) if (e := lexicon.edits(w)) < 9}
        counts = np.zeros((len(texts), 4))
        for row, (text, own) in enumerate(zip(lowered, words)):
            if own.isdisjoint(flagged):
                continue
            for word, quoted in word_uses(text, flagged):
                counts[row, 2 * quoted + (flagged[word] > 0)] += 1
        return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(texts) @ self.weights[1:] + self.weights[0])))


def learn_stems(sample: DataFrame, least_share: float = 0.95, least_documents: int = 5) -> list[str]:
    """Word beginnings whose documents are toxic almost without exception.

    It is enough if that holds for the documents that use them unquoted, so
    clean documents may quote an insult as often as they like.  Of beginnings
    that extend each other, the longest one that still covers nine tenths of the
    documents of the shorter is taken.
    """
    @F.pandas_udf("map<string, boolean>")
    def used(texts: pd.Series) -> pd.Series:
        return pd.Series([words_used(t) for t in texts], dtype=object)

    found = sample.select("label", F.explode(used("text")).alias("word", "direct"))
    direct = F.col("direct").cast("int")
    counted = found.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"),
        F.sum(F.col("label") * direct).alias("toxic_direct"), F.sum(direct).alias("n_direct"))
    counts = ["toxic", "n", "toxic_direct", "n_direct"]
    sizes = F.sequence(F.lit(SHORTEST_STEM), F.least(F.length("word"), F.lit(LONGEST_STEM)))

    def pure(toxic: str, n: str) -> Column:
        return (F.col(toxic) >= least_documents) & (F.col(toxic) >= F.col(n) * least_share)

    stems = (counted.select(*counts, F.explode(F.transform(sizes, lambda k: F.substring(
        F.col("word"), F.lit(1), k))).alias("stem")).groupBy("stem").agg(*[F.sum(c).alias(c) for c in counts])
        .where(pure("toxic", "n") | pure("toxic_direct", "n_direct")))
    support = {r.stem: r.toxic for r in stems.collect()}  # at most the sample's toxic words
    extended = {s[:k] for s in support for k in range(SHORTEST_STEM, len(s)) if support[s] >= 0.9 * support.get(s[:k], 1e9)}
    chosen: list[str] = []
    for stem in sorted(support.keys() - extended):
        if not any(stem.startswith(c) for c in chosen):
            chosen.append(stem)
    return chosen


def scored(text: Column, model: ToxicityModel) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    return score(text)


def train(docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int = 10_000) -> ToxicityModel:
    """Learn stems and weights from about ``max_rows`` labelled documents."""
    prepare_workers(docs.sparkSession)
    sample = materialize(labelled_sample(docs, labels, "toxic", usable, max_rows), "toxicity_sample")
    model = ToxicityModel(learn_stems(sample))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.features(texts.tolist())), dtype=object)

    rows = sample.select("label", features("text").alias("x")).toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, 4)
    model.weights = fit_logistic(x, rows["label"].to_numpy(dtype=float), penalty=1e-3)
    return model


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the ids is never learned from."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(crc_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    model = train(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    rated = docs.select("doc_id", held_out.alias("held_out"), scored(F.col("text"), model).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
