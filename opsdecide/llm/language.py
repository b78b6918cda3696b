"""Language identification: known words first, character n-grams for the rest."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTERS = r"[^\W\d_]+"
CACHED_WORDS = 500_000


@dataclass
class LanguageModel:
    """Log frequencies per language: ``words`` for whole words, ``grams`` for their n-grams."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    unseen: np.ndarray


def _log_frequencies(counts: dict[str, np.ndarray], total: np.ndarray) -> dict[str, np.ndarray]:
    floor = np.log(total + len(counts) + 1.0)
    return {key: (np.log(n + 0.1) - floor).astype(np.float32) for key, n in counts.items()}


def fit_languages(docs: DataFrame, max_docs: int = 20_000, max_words: int = 30_000, longest: int = 4,
                  text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Learn word frequencies from labelled documents.

    At most about ``max_docs`` documents of each language are read, chosen by a hash of their id, so that a rare
    language keeps all it has.  Each language keeps its ``max_words`` most frequent words, which bounds the model; rarer words are left to the n-grams, of one
    to ``longest`` characters with word ends marked.  Rows without text or label are skipped.  No labelled
    row gives a model without languages.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(max_docs) / F.col("size") * 1_000_000
    words = labelled.join(F.broadcast(sizes), "lang").where(part).select(
        "lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word"))
    counts = words.where("word <> ''").groupBy("lang", "word").count()
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    table = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_words).collect()
    languages = sorted({r["lang"] for r in table})
    place = {lang: i for i, lang in enumerate(languages)}
    known, grams = defaultdict(lambda: np.zeros(len(languages))), defaultdict(lambda: np.zeros(len(languages)))
    for r in table:
        at, n = place[r["lang"]], r["count"]
        known[r["word"]][at] += n
        for gram in _grams(r["word"], range(1, longest + 1)):
            grams[gram][at] += n
    total = np.sum(list(known.values()), axis=0) if known else np.zeros(0)
    grams_total = np.sum(list(grams.values()), axis=0) if grams else total
    return LanguageModel(languages, _log_frequencies(known, total), _log_frequencies(grams, grams_total),
                         np.zeros(len(languages), np.float32))


def _grams(word: str, sizes) -> list[str]:
    marked = f"^{word}$"
    return [marked[i:i + n] for n in sizes for i in range(len(marked) - n + 1)]


class _Scores(dict):
    """Row numbers of words in a growing score matrix; backed-off words are added as they come."""

    def __init__(self, model: LanguageModel, longest: int):
        self.model, self.longest, self.fixed = model, longest, len(model.words)
        super().__init__(zip(model.words, range(self.fixed)))
        self.matrix = np.zeros((2 * self.fixed + 1024, len(model.languages)), np.float32)
        if self.fixed:
            self.matrix[:self.fixed] = list(model.words.values())

    def __missing__(self, word):
        found = [self.model.unseen]
        for size in range(self.longest, 0, -1):
            known = [g for g in map(self.model.grams.get, _grams(word, (size,))) if g is not None]
            if known:
                found = known
                break
        at = self[word] = len(self)
        if at >= len(self.matrix):
            self.matrix = np.concatenate([self.matrix, np.zeros_like(self.matrix)])
        self.matrix[at] = np.mean(found, axis=0)
        return at

    def forget(self):
        """Back to the model's own words once the table is full."""
        if len(self) > self.fixed + CACHED_WORDS:
            self.clear()
            self.update(zip(self.model.words, range(self.fixed)))


def identify_languages(docs: DataFrame, model: LanguageModel, longest: int = 4, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for the whole text of every document.

    A word that the model knows counts with its log frequency in each language; an unseen one with the mean
    log frequency of its longest known n-grams.  ``score`` is the winner's share of the likelihood.
    NULL texts, texts without letters and models without languages give ``und`` with score 0; a tie goes to
    the first language by name.  Other columns are ignored.
    """

    def predict(batches):
        find, scores = re.compile(LETTERS).findall, _Scores(model, longest)
        for batch in batches:
            names, shares = [], []
            for text in batch.column(1):
                words = find((text.as_py() or "").lower()) if model.languages else ()
                if not any(char.isalpha() for word in words for char in word):   # signs such as ² are no letters
                    names.append("und")
                    shares.append(0.0)
                    continue
                rows = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
                total = scores.matrix[rows].sum(axis=0, dtype=np.float64)
                best = int(total.argmax())
                names.append(model.languages[best])
                shares.append(float(1 / np.exp(total - total[best]).sum()))
                scores.forget()
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
