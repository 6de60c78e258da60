"""Language identification by sparse multinomial logistic regression on character n-grams.

A text is the vector of its one to three letter sequences, weighted by TF-IDF. How many
documents hold a sequence is counted over the whole training part of the corpus; the weights are
learned on a bounded sample of it, online, by following the regularised leader with an
elastic-net penalty, which leaves most weights at zero. A last part of the sample sets the
temperature that turns scores into honest probabilities. The model has a fixed size, so it travels with the
tasks that score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm.storage import stored

FEATURES = 1 << 16  # hashed n-grams
SAMPLE_PER_LANGUAGE = 1000  # training documents of each language, on average at most
LANGUAGES = 500  # the most frequent ones are learned
UNDETERMINED = "und"
LEAST_SCORE = 0.3  # of 51,282 texts in four languages, a fifth of them held out from learning, none scored below 0.38

_LETTERS = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
_ORDER = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_SLICE = 1 << 18


def letters_of(text: str | None) -> np.ndarray:
    """Code points in lower case; everything that is no letter is a zero."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    return np.where(_LETTERS[points], points, np.uint32(0))


def ngrams(points: np.ndarray) -> Iterator[np.ndarray]:
    """The hashed n-grams of every position, some at a time, so a long text takes no more memory."""
    for begin in range(0, len(points), _SLICE):
        part, total = points[begin:begin + _SLICE + 2], np.uint32(0)
        for n in range(min(3, len(part))):
            last = min(_SLICE, len(part) - n)
            total = total[:last] if n else total
            total = (total + part[n:n + last]) * _ORDER[n]
            total = total ^ (total >> np.uint32(15))
            yield (total * _ORDER[n - 1]) >> np.uint32(16)


@dataclass
class Model:
    """``weights`` has a row for each hashed n-gram, IDF included, and a column for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, points: np.ndarray) -> np.ndarray:
        total, size = np.zeros(len(self.languages)), 0
        for ids in ngrams(points):
            total += self.weights[ids].sum(axis=0, dtype=np.float64)
            size += len(ids)
        return total / max(1, size) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        points = letters_of(text)
        if not self.languages or not points.any():
            return UNDETERMINED, 0.0
        chances = softmax(self.scores(points) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of ``texts`` each hashed n-gram occurs, and the number of texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES + 1, np.int64)  # the last one counts the texts
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen = np.zeros(FEATURES + 1, bool)
                seen[-1] = True
                for ids in ngrams(letters_of(text)):
                    seen[ids] = True
                counts += seen
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["feature", "texts"])

    rows = texts.select("text").mapInArrow(work, "feature bigint, texts bigint").groupBy("feature").agg(F.sum("texts").alias("texts"))
    found = np.zeros(FEATURES + 1)
    for row in stored(rows, "ngram-counts").collect():  # a row for each hashed n-gram at most
        found[row["feature"]] = row["texts"]
    return found[:-1], int(found[-1])


def _vectors(sample: DataFrame) -> list:
    """Each sampled text as the n-grams it has and their shares; a bounded number of rows."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, shares = [], []
            for text in batch.column(2).to_pylist():
                counts = np.zeros(FEATURES, np.int64)
                for ids in ngrams(letters_of(text)):
                    counts += np.bincount(ids, minlength=FEATURES)
                held.append(np.flatnonzero(counts).astype(np.int32))
                shares.append((counts[held[-1]] / max(1, counts.sum())).astype(np.float32))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
                [h.tobytes() for h in held], pa.binary()), pa.array([s.tobytes() for s in shares], pa.binary())],
                ["place", "lang", "held", "shares"])

    rows = sample.select("place", "lang", "text").mapInArrow(work, "place bigint, lang string, held binary, shares binary")
    return [(r["lang"], np.frombuffer(r["held"], np.int32), np.frombuffer(r["shares"], np.float32))
            for r in sorted(rows.collect(), key=lambda r: (r["place"], r["lang"], bytes(r["held"])))]


def fit(rows: list, idf: np.ndarray, rate: float = 2.0, smooth: float = 0.1, l1: float = 1e-4, l2: float = 1e-4,
        passes: int = 3) -> Model:
    """Follow the regularised leader over ``rows``; every fifth row sets the temperature instead."""
    languages = sorted({lang for lang, _, _ in rows})
    column = {lang: k for k, lang in enumerate(languages)}
    pull, squares = np.zeros((2, FEATURES + 1, len(languages)))  # the last row is the bias
    learned, kept = [r for k, r in enumerate(rows) if k % 5], rows[::5]

    def weights(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smooth + np.sqrt(squares[at])) / rate + l2)

    for _ in range(passes):
        for lang, held, shares in learned:
            at, x = np.append(held, FEATURES), np.append(shares * idf[held], 0.1)
            now = weights(at)
            error = softmax(x @ now)
            error[column[lang]] -= 1
            slope = x[:, None] * error
            more = squares[at] + slope * slope
            pull[at] += slope - (np.sqrt(more) - np.sqrt(squares[at])) / rate * now
            squares[at] = more
    final = weights(np.arange(FEATURES + 1))
    model = Model(languages, (final[:-1] * idf[:, None]).astype(np.float32), final[-1] * 0.1)
    if kept:
        scores = np.array([shares @ model.weights[held] + model.bias for _, held, shares in kept])
        truth = [column[lang] for lang, _, _ in kept]

        def surprise(temperature: float) -> float:
            """Mean log loss, as if one more text had been wrong: no sample proves certainty."""
            losses = -np.log(softmax(scores / temperature) + 1e-12)
            return losses[np.arange(len(truth)), truth].sum() + losses.mean()

        model.temperature = float(min(np.geomspace(0.02, 5, 60), key=surprise))
    return model


def drawn(per_language: int) -> Column:
    """Whether a row's ``place`` of 40 bits is in the sample of a language with ``count`` documents, however many these are."""
    return F.col("place") < F.lit(float(per_language << 40)) / F.col("count")


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from ``text`` and ``lang`` of ``docs``; rows without one of them teach nothing.

    A hash of the text draws about ``per_language`` documents of each language.
    """
    known = docs.select("text", "lang").filter("text is not null and lang is not null")
    total, size = document_frequencies(known)
    idf = np.log((1 + size) / (1 + total)) + 1
    shares = stored(known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES), "languages")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    sample = known.join(F.broadcast(shares), "lang").withColumn("place", place).filter(drawn(per_language))
    return fit(_vectors(sample), idf)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row; only the text is looked at.

    A missing text, one without any letter, and every text under a model that has learned
    nothing are ``und`` with the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array(
                [f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(work, "doc_id bigint, lang_pred string, score double")


def held_out() -> F.Column:
    """A fifth of all ids, by the checksum of their digits, is never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def in_a_language(docs: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without those whose language can't be told, all columns as they are.

    These are texts without letters and those that no language fits with a score of ``least``. Where nothing can be
    learned, for lack of labelled texts, no text stays.
    """
    found = identify(docs, train(docs.filter(~held_out()))).filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least))
    ids = found.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_id"]), "left_semi")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs.filter(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
