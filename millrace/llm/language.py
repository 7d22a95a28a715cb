"""Language identification with string kernels.

The kernel of two texts counts the character n-grams of one to three letters
that both contain, each once, divided by the geometric mean of their own
counts.  A sample of labelled texts is described by its kernel values with a few
landmark texts (Nyström), and one kernel ridge regression for each language is
fitted on that.  Because the kernel is a dot product of presence vectors,
landmarks and regression weights fold into one matrix, and texts are scored in
blocks by a single matrix product.

A text that is null or has no letter is ``und`` with score 0.  Texts are read
whole; case, digits and punctuation do not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import chosen_share, crc_remainder, documents, prepare_workers, unused

UNDETERMINED = "und"
FEATURES = 1 << 14  # n-grams are hashed into so many places
BLOCK_ROWS = 256
SLICE_CHARS = 1 << 20
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)
LETTERS = np.array([chr(c).isalpha() for c in range(1 << 16)])


def presence(texts: list[str | None]) -> np.ndarray:
    """One row for each text: whether it holds an n-gram of each hash."""
    texts = [(t or "").lower() for t in texts]
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    joined = "".join(texts)
    found = np.zeros((len(texts), FEATURES), dtype=bool)
    for start in range(0, len(joined), SLICE_CHARS):
        end = start + SLICE_CHARS + 2  # n-grams across the border
        code = np.frombuffer(joined[start:end].encode("utf-32-le"), dtype=np.uint32)
        row = rows[start:end]
        letter = (code >= 1 << 16) | LETTERS[np.minimum(code, 0xFFFF)]
        code = np.where(letter, code, 32)
        hashed = np.zeros(len(code), dtype=np.uint32)
        for n, by in enumerate(MULTIPLIERS):
            size = len(code) - n
            hashed = (hashed[:size] ^ code[n:]) * by
            whole = (row[:size] == row[n:]) & letter[:size] if n == 0 else row[:size] == row[n:]
            found[row[:size][whole], (hashed >> 18)[whole]] = True
    return found


def scaled(found: np.ndarray) -> np.ndarray:
    """Presence vectors of length 1, whose dot products are the kernel."""
    return found / np.maximum(np.sqrt(found.sum(axis=1, keepdims=True)), 1).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features x languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        names, scores = [], []
        for start in range(0, len(texts), BLOCK_ROWS):
            block = texts[start:start + BLOCK_ROWS]
            raw = scaled(presence(block)) @ self.weights
            likely = np.exp(4 * (raw - raw.max(axis=1, keepdims=True)))
            likely /= likely.sum(axis=1, keepdims=True)
            readable = [t is not None and any(map(str.isalpha, t)) for t in block]
            names += [self.languages[k] if r else UNDETERMINED for k, r in zip(raw.argmax(axis=1), readable)]
            scores += [float(s) if r else 0.0 for s, r in zip(likely.max(axis=1), readable)]
        return names, scores


def packed_presence(text: Column) -> Column:
    """The presence vector of a text in 2 KB, however long the text is."""
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        return pd.Series([bits.tobytes() for at in range(0, len(rows), BLOCK_ROWS)
                          for bits in np.packbits(presence(rows[at:at + BLOCK_ROWS]), axis=1)], dtype=object)

    return packed(text)


def fit(packed: list[bytes], languages: list[str], landmarks: int = 160, ridge: float = 1e-2) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström features.

    ``packed`` are the presence vectors of the texts.  The landmarks are spread
    evenly over the languages.
    """
    def vectors_of(rows: list[bytes]) -> np.ndarray:
        return scaled(np.unpackbits(np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1), axis=1))

    names = sorted(set(languages))
    y = np.array([names.index(v) for v in languages])
    share = -(-landmarks // len(names))
    marks = vectors_of([packed[i] for k in range(len(names)) for i in np.flatnonzero(y == k)[:share]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = np.concatenate([vectors_of(packed[at:at + BLOCK_ROWS]) @ marks.T
                             for at in range(0, len(packed), BLOCK_ROWS)]) @ root
    target = np.where(y[:, None] == np.arange(len(names)), 1.0, -1.0)
    balance = (len(y) / (len(names) * np.bincount(y, minlength=len(names))))[y][:, None]
    gram = mapped.T @ (mapped * balance) + ridge * np.eye(mapped.shape[1])
    solved = np.linalg.solve(gram, mapped.T @ (target * balance))
    return LanguageModel(names, (marks.T @ (root @ solved)).astype(np.float32))


def train(docs: DataFrame, usable: Column, max_rows: int = 3000) -> LanguageModel:
    """Fit on about ``max_rows`` documents of known language, chosen by a hash of their id.

    Each language contributes at most an equal part.  ``usable`` says which rows may be learned from.
    Only presence vectors of the texts reach the driver.
    """
    prepare_workers(docs.sparkSession)
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
                       & F.col("text").rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not counts:  # every text stays undetermined
        return LanguageModel([], np.zeros((FEATURES, 0), dtype=np.float32))
    share = F.lit(0.0)
    for lang, n in counts.items():
        part = min(1.0, max_rows / len(counts) / n)
        share = F.when(F.col("lang") == lang, F.lit(part)).otherwise(share)
    sample = (known.where(chosen_share(F.col("doc_id"), share))
              .select("doc_id", "lang", packed_presence(F.col("text")).alias("held")).toPandas()
              .sort_values(["doc_id", "held"]))
    return fit(sample["held"].tolist(), sample["lang"].tolist())


def identify(text: Column, model: LanguageModel) -> Column:
    """``lang, score`` of a text: its likeliest language and how likely that is."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        lang, score = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang": lang, "score": score})

    return predicted(text)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told, whatever their length, with all their columns."""
    prepare_workers(docs.sparkSession)
    found = unused(docs, "language")
    return docs.withColumn(found, identify(F.col("text"), model)["lang"]).where(
        F.col(found) != UNDETERMINED).select(*docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of the ids is never learned from."""
    prepare_workers(spark)
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(crc_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        identify(F.col("text"), train(docs, ~held_out)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))
