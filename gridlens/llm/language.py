"""Language identification from averaged hashed subword embeddings.

A text is the mean of the embeddings of its hashed byte n-grams; a linear
softmax layer turns the mean into language probabilities.  Embeddings and layer
are trained together by stochastic gradient descent on a bounded sample of
labelled texts.  A held-back part of the sample calibrates the scores (one
temperature) and the rejection threshold.

A null text, or one without a letter, is ``und`` with score 0 and not accepted.
Rows with equal texts get equal results.  Training rows with a null text or
label are left out; without any labelled text every row is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.workers import prepare_workers

UNDETERMINED = "und"
BUCKET_BITS = 16
#: ASCII capitals fold to small letters, digits to 0 and white space to a blank.
_FOLD = np.array([ord("0") if 48 <= b <= 57 else 32 if b < 33 else b + 32 if 65 <= b <= 90 else b
                  for b in range(256)], np.uint32)


@dataclass(frozen=True)
class Training:
    """Settings of the classifier's training.

    per_language: labelled texts drawn per language, by hash of their id.
    longest: characters above which a text is not drawn for training.
    clean_loss: share of correctly labelled texts that rejection may cost.
    """

    per_language: int = 1500
    longest: int = 20_000
    dimensions: int = 16
    epochs: int = 4
    rate: float = 0.5
    held_back: float = 0.25
    clean_loss: float = 0.001
    seed: int = 7


def subwords(text: np.ndarray) -> np.ndarray:
    """Buckets of the 2-, 3- and 4-grams of a text's bytes, which are put between blanks."""
    v = np.empty(len(text) + 2, np.uint32)
    v[0] = v[-1] = 32
    v[1:-1] = _FOLD[text]
    two = v[:-1] * np.uint32(257) + v[1:]
    three = two[:-1] * np.uint32(257) + v[2:]
    four = three[:-1] * np.uint32(257) + v[3:]
    grams = np.concatenate((two, three, four)) * np.uint32(2654435761)
    return grams >> np.uint32(32 - BUCKET_BITS)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel:
    """The trained classifier: for each language, every bucket's share of the logit."""

    def __init__(self, languages: list[str], logits: np.ndarray, temperature: float, threshold: float):
        self.languages, self.logits, self.temperature, self.threshold = languages, logits, temperature, threshold

    def scores(self, text: np.ndarray) -> np.ndarray:
        """Calibrated probability of each language for the bytes of a text."""
        found = subwords(text)
        return _softmax(np.array([x[found].mean() for x in self.logits]) / self.temperature)


def fit(texts: list[bytes], labels: list[str], settings: Training = Training()) -> LanguageModel:
    """Train and calibrate on texts in random order."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((1, 1 << BUCKET_BITS)), 1.0, 1.0)
    wanted = np.array([languages.index(x) for x in labels])
    random = np.random.default_rng(settings.seed)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, settings.dimensions))
    layer = np.zeros((settings.dimensions, len(languages)))
    held = max(1, int(len(texts) * settings.held_back)) if len(texts) > 1 else 0
    grams = [np.unique(subwords(np.frombuffer(x, np.uint8)), return_counts=True) for x in texts[held:]]
    steps, step = settings.epochs * len(grams), 0
    for _ in range(settings.epochs):
        for i in random.permutation(len(grams)):
            found, times = grams[i]
            share = times / times.sum()
            mean = share @ vectors[found]
            error = _softmax(mean @ layer)
            error[wanted[held + i]] -= 1
            rate = settings.rate * (1 - step / steps)
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            vectors[found] -= rate * np.outer(share * min(len(found), 200), back)
            step += 1
    model = LanguageModel(languages, np.ascontiguousarray((vectors @ layer).T), 1.0, 0.0)
    if held:
        _calibrate(model, [np.frombuffer(x, np.uint8) for x in texts[:held]], wanted[:held], settings)
    return model


def _calibrate(model: LanguageModel, texts: list[np.ndarray], wanted: np.ndarray, settings: Training) -> None:
    raw = np.array([[x[found].mean() for x in model.logits] for found in map(subwords, texts)])
    loss = lambda t: -np.log(_softmax(raw / t)[np.arange(len(wanted)), wanted] + 1e-12).mean()
    model.temperature = min(np.geomspace(0.02, 20, 61), key=loss)
    scores = _softmax(raw / model.temperature)
    right = scores.max(axis=1)[scores.argmax(axis=1) == wanted]
    # A score that a uniform guess would reach says nothing, so the threshold never asks for less.
    floor = 1 / len(model.languages)
    model.threshold = float(min(0.5, max(floor, np.quantile(right, settings.clean_loss)))) if len(right) else floor


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
          settings: Training = Training()) -> LanguageModel:
    """Fit a model to a sample of ``labelled`` that has a fixed size for each language."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    rows = rows.where("text is not null and label is not null")
    counts = {x["label"]: x["count"] for x in rows.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1 << 30)) / (1 << 30)
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("label") == label, settings.per_language / n).otherwise(share)
    sample = rows.where((draw < share) & (F.length("text") <= settings.longest)).select("text", "label", draw.alias("draw"))
    drawn = sorted(sample.collect(), key=lambda x: (x["draw"], x["text"]))
    random = np.random.default_rng(settings.seed).permutation(len(drawn))
    return fit([drawn[i]["text"].encode() for i in random], [drawn[i]["label"] for i in random], settings)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang``, ``score`` and whether the score is ``accepted``."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model, names, best = shared.value, [], []
        for text in texts.cast(pa.large_binary()):
            scores = model.scores(np.frombuffer(text.as_buffer() or b"", np.uint8))
            k = int(scores.argmax())
            names.append(model.languages[k])
            best.append(float(scores[k]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best, pa.float64())], ["lang", "score"])

    # Declared so that Spark doesn't predict again for every use of the result.
    predict = F.arrow_udf(predict, "lang string, score double").asNondeterministic()
    found = predict(F.coalesce(F.col(text_col), F.lit("")))
    return docs.withColumn(into, found).withColumn(into, _verdict(F.col(into), F.col(text_col), model.threshold))


def _verdict(found: Column, text: Column, threshold: float) -> Column:
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & (found["lang"] != UNDETERMINED)
    return F.struct(
        F.when(known, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
        F.when(known, found["score"]).otherwise(0.0).alias("score"),
        (known & (found["score"] >= threshold)).alias("accepted"),
    )
