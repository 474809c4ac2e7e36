"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log-probabilities, languages by n-gram buckets, whose size is fixed by the
parameters. It is broadcast, and each batch of texts is scored by looking up its n-grams in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Training texts taken per language, on average; the sample is chosen by a hash of ``doc_id``.
SAMPLE_PER_LANGUAGE = 4000
UNDETERMINED = "und"
_MIX = np.uint32(2654435761)
_SCORED_CHARS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray  # buckets x languages


def ngram_buckets(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket numbers of all character n-grams of a lower-cased text between two blanks."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    code, out = chars * _MIX, []
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    for n in ORDERS:
        if n > 1:
            code = (code[:-1] ^ (code[:-1] >> np.uint32(15))) * _MIX + chars[n - 1 :]
        out.append(((code ^ (code >> np.uint32(13))) * _MIX) >> shift)
    return np.concatenate(out)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, buckets: int = BUCKETS) -> LanguageModel:
    """Fits the model on ``text`` and ``lang`` of rows whose language is known.

    Each language gives about ``per_language`` texts, or all it has. Only counts of fixed size reach
    the driver: one vector per language.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.empty(0), np.empty((buckets, 0)))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.filter(draw < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                found = np.bincount(ngram_buckets(text.as_py(), buckets), minlength=buckets)
                totals[lang] = totals[lang] + found if lang in totals else found
        for lang, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used.astype(np.int32)), pa.array(found[used])],
                names=["lang", "bucket", "n"],
            )

    counts = np.zeros((buckets, len(languages)))
    at = {k: i for i, k in enumerate(languages)}
    summed = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # Buckets x languages rows at most.
    table = summed.toArrow()
    column = np.array([at[k] for k in table.column("lang").to_pylist()], np.int64)
    counts[table.column("bucket").to_numpy(), column] = table.column("n").to_numpy()
    log_prob = np.log(counts + 0.5) - np.log(counts.sum(axis=0) + 0.5 * buckets)
    prior = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()), log_prob)


def classify(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The most likely language and its posterior probability; ``und`` and 0 for a text without letters."""
    if not text or not model.languages or not has_letter(text):
        return UNDETERMINED, 0.0
    score = model.log_prior.copy()
    for start in range(0, len(text), _SCORED_CHARS):
        grams = ngram_buckets(text[start : start + _SCORED_CHARS], len(model.log_prob))
        score += model.log_prob.take(grams, axis=0).sum(axis=0)
    best = int(score.argmax())
    return model.languages[best], float(1 / np.exp(score - score[best]).sum())


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to ``doc_id``, from the whole text alone.

    Texts that are null, empty or without any letter give ``und`` with score 0. Every input row gives one
    row; ties go to the first language in alphabetical order.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classify(held.value, text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([p for _, p in found], pa.float64()),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    slim = docs.select(F.col("doc_id").cast("long"), "text")
    return slim.mapInArrow(score, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    docs = read(spark, data_dir, "documents")
    model = train(docs.filter(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
