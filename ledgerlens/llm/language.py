"""Identify languages by mean-pooling the per-byte predictions of a bidirectional GRU."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerlens.llm.arrays import (
    to_struct_array,
    parent_indices,
    concat_ranges,
    get_utf8_buffers,
)
from ledgerlens.llm.gru import PADDING, Network, train
from ledgerlens.llm.sampling import SampleLimit, stratified_sample
from ledgerlens.llm.workers import map_texts

UNDETERMINED = "und"
_LETTER = r"\p{L}"

# A GRU runs sequentially, so texts are split into chunks that can be batched. Each chunk is read
# with context on both sides, and every byte is scored in exactly one chunk.
_STRETCH_BYTES = 512
_CONTEXT_BYTES = 16
_STRETCHES_AT_ONCE = 512
_TRAINING_BYTES, _TRAINING_BATCH = 48, 96


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Empty if there was no usable training data."""

    languages: tuple[str, ...] = ()
    network: Network | None = None

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its bytes."""
        data, offsets = get_utf8_buffers(texts)
        sizes = np.diff(offsets)
        chunk_counts = -(-sizes // _STRETCH_BYTES)
        text_idx = parent_indices(chunk_counts)
        start = offsets[text_idx] + _STRETCH_BYTES * concat_ranges(0, chunk_counts)
        end = np.minimum(start + _STRETCH_BYTES, offsets[text_idx + 1])
        context_start = np.maximum(start - _CONTEXT_BYTES, offsets[text_idx])
        context_end = np.minimum(end + _CONTEXT_BYTES, offsets[text_idx + 1])

        totals = np.zeros((len(texts), len(self.languages)))
        length_order = np.argsort(context_end - context_start, kind="stable")
        for batch_start in range(0, len(length_order), _STRETCHES_AT_ONCE):
            batch = length_order[batch_start : batch_start + _STRETCHES_AT_ONCE]
            steps = context_end[batch[-1]] - context_start[batch[-1]]
            sequences = _pad_sequences(
                data, context_start[batch], context_end[batch], steps
            )
            positions = context_start[batch] + np.arange(steps)[:, None]
            in_chunk = (positions >= start[batch]) & (positions < end[batch])
            probabilities = self.network.probabilities(sequences)
            probabilities *= in_chunk[:, None, :]
            np.add.at(totals, text_idx[batch], probabilities.sum(axis=0).T)
        return totals / np.maximum(sizes, 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probabilities = self.pooled(texts.filter(has_letter))
            labels[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1).clip(0, 1)
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def fit_language_model(
    documents: DataFrame,
    sample_limit: SampleLimit = SampleLimit(rows=4000, text_bytes=2**24),
    hidden_size: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a bidirectional GRU on the ``text`` and ``lang`` of a bounded sample of documents.

    Rows with a null id, a null language or no letters are ignored. Training batches sample each
    language with equal probability.

    Args:
        sample_limit: the maximum size of the training sample collected to the driver.
        hidden_size: the hidden state size per direction. Increase it for more than a few languages.
        steps: the number of gradient steps.
    """
    labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
    examples = stratified_sample(documents, labels, sample_limit)
    examples = examples.filter(pc.match_substring_regex(examples["text"], _LETTER))
    if not examples.num_rows:
        return LanguageModel()
    languages, label_ids = np.unique(examples["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = Network.random(hidden_size, len(languages), rng)
    batches = _training_batches(examples["text"].combine_chunks(), label_ids, rng)
    train(network, batches, np.linspace(0.03, 0.002, steps).tolist())
    return LanguageModel(tuple(languages), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred`` and pooled ``score``.

    Predictions use the full ``text`` and no other column. The result is ``und`` with score 0 if
    the text is null or has no letters, or if the model is empty. Ties go to the language that
    sorts first. Duplicate rows and rows with a null id are scored like any other.
    """
    predictions = documents.select(
        "doc_id", _prediction_column(documents, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows predicted to be in one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's. An empty model only drops texts with no letters.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(_LETTER))
    prediction = _prediction_column(documents, model)
    allowed = list(model.languages if languages is None else languages)
    return documents.filter(
        prediction.lang_pred.isin(allowed) & (prediction.score >= min_score)
    )


def _prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    return map_texts(
        documents.sparkSession, model.predict, "lang_pred string, score double"
    )


def _pad_sequences(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int
) -> np.ndarray:
    """Stack byte ranges as the columns of an array, padded or truncated to ``steps`` rows."""
    positions = starts + np.arange(steps)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )


def _training_batches(
    texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of short, randomly positioned chunks with per-byte labels, indefinitely.

    About half switch to another text partway through, so the model learns to track such changes.
    """
    data, offsets = get_utf8_buffers(texts)
    weights = 1 / np.bincount(labels)[labels]

    def sample_chunks() -> tuple[np.ndarray, np.ndarray]:
        text_idx = rng.choice(len(labels), _TRAINING_BATCH, p=weights / weights.sum())
        begin = offsets[text_idx]
        end = offsets[text_idx + 1]
        starts = rng.integers(
            begin, np.maximum(end - _TRAINING_BYTES, begin), endpoint=True
        )
        return _pad_sequences(data, starts, end, _TRAINING_BYTES), labels[text_idx]

    positions = np.arange(_TRAINING_BYTES)[:, None]
    while True:
        before_switch = positions < rng.integers(
            2 * _TRAINING_BYTES, size=_TRAINING_BATCH
        )
        yield tuple(
            np.where(before_switch, *pair)
            for pair in zip(sample_chunks(), sample_chunks())
        )
