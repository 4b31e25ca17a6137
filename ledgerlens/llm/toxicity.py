"""Score toxicity by compression distance.

One Zstandard dictionary is trained on non-toxic text and another on the passages that distinguish
toxic text. Each window of a text is compressed with both, and its gain is the number of bytes saved
by the toxic dictionary. Windows that reach a calibrated threshold are flagged. The score comes from
the passage with the highest flagged gain, so surrounding non-toxic text cannot dilute it.

Toxic content is often a few short words among thousands. Two design choices make it detectable in
the compressed size:

* Words are encoded as 8-byte hashes. This makes even a four-letter word long enough for a match and
  prevents substring matches inside harmless words.
* Toxic text is mostly ordinary language, so the toxic compressor also includes the non-toxic
  dictionary. Ordinary language then costs the same with both compressors and cancels out.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlens.llm.arrays import (
    to_struct_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from ledgerlens.llm.sampling import SampleLimit, stratified_sample
from ledgerlens.llm.words import NOT_ALPHANUMERIC, Hashes, hash_ngrams, hash_words
from ledgerlens.llm.workers import map_texts, text_slices

_CODE_BYTES = 8
# Zstandard does not search for matches in the last bytes of its input, so windows are padded to
# keep words out of that region. Both dictionaries end with the same padding so its cost cancels.
_FILLER = bytes(range(128, 160))
_PASSAGE_WINDOWS = 32
_NUM_FOLDS = 4
_THRESHOLDS = range(1, 13)
# Minimum frequency ratio (toxic to non-toxic) and log-likelihood ratio for a toxic marker word.
_MIN_LIFT, _MIN_EVIDENCE = 8, 9.0
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "window_log": 18,
    "hash_log": 18,
    "chain_log": 18,
    "search_log": 4,
}


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, a per-window gain threshold and logistic regression weights."""

    ordinary: bytes = b""
    toxic: bytes = b""
    window_words: int = 32
    threshold: int = 1
    weights: tuple[float, ...] = (-10.0, 0.0, 0.0, 0.0)

    def gains(self, word_hashes: Hashes) -> tuple[np.ndarray, np.ndarray]:
        """Return the compression gain of each window and the number of windows per text."""
        counts = -(-word_hashes.counts // self.window_words)
        text_ids = parent_indices(counts)
        starts = word_hashes.offsets[text_ids] + self.window_words * concat_ranges(
            0, counts
        )
        ends = np.minimum(starts + self.window_words, word_hashes.offsets[text_ids + 1])
        encoded = word_hashes.values.tobytes()
        bounds = zip(
            (starts * _CODE_BYTES).tolist(), (ends * _CODE_BYTES).tolist(), strict=True
        )
        windows = [encoded[start:end] + _FILLER for start, end in bounds]
        baseline_sizes = _compressed_sizes(windows, self.ordinary)
        return (
            baseline_sizes - _compressed_sizes(windows, self.toxic + self.ordinary),
            counts,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        gains, n_windows = self.gains(_hash_lowercase_words(texts))
        n_flagged = np.bincount(
            parent_indices(n_windows)[gains >= self.threshold], minlength=len(texts)
        )
        score = _sigmoid(
            _build_features(gains, n_windows, self.threshold) @ self.weights
        )
        return to_struct_array(
            score=score * (n_windows > 0), n_windows=n_windows, n_flagged=n_flagged
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(rows=8000, text_bytes=24 * 2**20),
    dictionary_bytes: int = 2**15,
    window_words: int = 32,
) -> ToxicityModel:
    """Train and calibrate a model on a bounded sample of the labeled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are ignored. The threshold and
    weights are fitted on out-of-fold gains, using texts held out from the toxic dictionary. If
    either class is missing, the model scores every text near 0.

    Args:
        sample_limit: Maximum amount of data collected for training.
        dictionary_bytes: Size of each dictionary.
    """
    labels = labels.select("doc_id", (col("toxic").cast("int") != 0).alias("label"))
    examples = stratified_sample(documents, labels, sample_limit)
    raw_texts = examples["text"].combine_chunks()
    texts = [
        text
        for rows in text_slices(raw_texts)
        for text in _hash_lowercase_words(raw_texts[rows]).per_text()
    ]
    unique_rows = _deduplicate_texts(texts)
    texts, is_toxic = [texts[row] for row in unique_rows], examples["label"].to_numpy()[
        unique_rows
    ]
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(window_words=window_words)

    nontoxic_texts = [
        text for text, label in zip(texts, is_toxic, strict=True) if not label
    ]
    model = ToxicityModel(
        _train_dictionary(nontoxic_texts, dictionary_bytes), window_words=window_words
    )
    vocabularies = [np.unique(text, return_counts=True)[0] for text in texts]

    def fit_on_rows(rows: np.ndarray) -> ToxicityModel:
        toxic_rows = rows[is_toxic[rows]]
        nontoxic_rows = rows[~is_toxic[rows]]
        markers = _find_toxic_markers(
            _concat_hashes(vocabularies, toxic_rows),
            _concat_hashes(vocabularies, nontoxic_rows),
        )
        words = _concat_hashes(texts, toxic_rows)
        positions = np.flatnonzero(np.isin(words.values, markers))
        passages = Hashes(
            words.values[positions], np.searchsorted(positions, words.offsets)
        )
        return replace(
            model, toxic=_train_dictionary(passages.per_text(), dictionary_bytes)
        )

    folds = [np.arange(fold, len(texts), _NUM_FOLDS) for fold in range(_NUM_FOLDS)]
    rows = np.concatenate(folds)
    fold_results = [
        fit_on_rows(np.setdiff1d(rows, fold)).gains(_concat_hashes(texts, fold))
        for fold in folds
    ]
    gains, n_windows = map(np.concatenate, zip(*fold_results, strict=True))
    # The sample is class-balanced, so reweight it to match the population's class distribution.
    sample_weights = (
        examples["population"].to_numpy()[unique_rows]
        / np.bincount(is_toxic)[is_toxic.astype(int)]
    )
    threshold, weights = _calibrate(
        gains, n_windows, is_toxic[rows], sample_weights[rows] / sample_weights.mean()
    )
    return replace(fit_on_rows(rows), threshold=threshold, weights=weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_windows`` and ``n_flagged`` for each row.

    The score depends only on ``text``, and every window is evaluated. Null texts and texts with no
    words score 0. Duplicate rows and null ids are scored like other rows.
    """
    result_type = "score double, n_windows long, n_flagged long"
    prediction = map_texts(documents.sparkSession, model.predict, result_type)
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _hash_lowercase_words(texts: pa.Array) -> Hashes:
    return hash_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def _concat_hashes(texts: list[np.ndarray], rows: np.ndarray) -> Hashes:
    selected = [texts[row] for row in rows]
    values = np.concatenate([np.empty(0, np.uint64), *selected])
    return Hashes(values, counts_to_offsets([len(text) for text in selected]))


def _deduplicate_texts(texts: list[np.ndarray]) -> np.ndarray:
    """Return the indices of non-empty texts that are not near-duplicates of earlier texts.

    Duplicates would inflate word counts and turn all of their words into markers.
    """
    seen, unique_rows = set(), []
    for row, text in enumerate(texts):
        signature = set(np.sort(hash_ngrams(text, min(len(text), 5)))[:8].tolist())
        if len(text) and 2 * len(signature & seen) <= len(signature):
            unique_rows.append(row)
        seen |= signature
    return np.array(unique_rows, np.int64)


def _find_toxic_markers(toxic: Hashes, nontoxic: Hashes) -> np.ndarray:
    """Return words significantly overrepresented in toxic texts, given each text's unique words."""
    words, n_toxic = np.unique(toxic.values, return_counts=True)
    sorted_nontoxic = np.sort(nontoxic.values)
    n_nontoxic = np.searchsorted(sorted_nontoxic, words, "right") - np.searchsorted(
        sorted_nontoxic, words
    )
    prior = (len(toxic.values) + 1) / (len(toxic.values) + len(sorted_nontoxic) + 2)
    total = n_toxic + n_nontoxic
    llr = n_toxic * np.log(n_toxic / (total * prior))
    llr += n_nontoxic * np.log(np.maximum(n_nontoxic, 1) / (total * (1 - prior)))
    has_min_lift = n_toxic / prior >= _MIN_LIFT * n_nontoxic / (1 - prior)
    return words[has_min_lift & (llr >= _MIN_EVIDENCE)]


def _train_dictionary(texts: list[np.ndarray], size: int) -> bytes:
    """Train a Zstandard dictionary, or return the raw input if it fits in ``size`` bytes."""
    encoded = b"".join(text.tobytes() for text in texts)
    if len(encoded) <= size:
        return encoded
    step = min(1024, size // 8)
    samples = [encoded[start : start + step] for start in range(0, len(encoded), step)]
    return zstandard.train_dictionary(
        size, samples, k=64, d=_CODE_BYTES, accel=4
    ).as_bytes()


def _compressed_sizes(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    # Load as raw content so that dictionaries differ only in matches, not in entropy tables.
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + _FILLER, zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMETERS)
    zstd_dict.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _build_features(
    gains: np.ndarray, windows: np.ndarray, threshold: int
) -> np.ndarray:
    """Build the feature matrix, with one row per text.

    The columns are an intercept, an indicator for any flagged window, and the logs of the most
    toxic passage's normalized gain and length. Texts with no flags have only the intercept set.
    """
    text_ids = parent_indices(windows)
    prefix_sums = counts_to_offsets(gains * (gains >= threshold))
    ends = np.minimum(
        np.arange(len(gains)) + _PASSAGE_WINDOWS,
        counts_to_offsets(windows)[text_ids + 1],
    )
    max_gain = np.zeros(len(windows), np.int64)
    np.maximum.at(max_gain, text_ids, prefix_sums[ends] - prefix_sums[:-1])
    stats = np.maximum(max_gain / threshold, 1), windows.clip(1, _PASSAGE_WINDOWS)
    return np.column_stack(
        [np.ones(len(windows)), max_gain > 0, *((max_gain > 0) * np.log(stats))]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(
    gains: np.ndarray,
    windows: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[int, tuple[float, ...]]:
    """Return the gain threshold with the lowest loss and its fitted regression weights."""
    fits = []
    for threshold in _THRESHOLDS:
        loss, weights = _fit_logistic_regression(
            _build_features(gains, windows, threshold), is_toxic, sample_weights
        )
        fits.append((loss, threshold, tuple(weights.tolist())))
    return min(fits)[1:]


def _fit_logistic_regression(
    features: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 0.1,
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularized logistic regression and return its loss and weights.

    Uses Newton's method with a line search.
    """

    def loss(weights: np.ndarray) -> float:
        margins = np.where(is_toxic, 1, -1) * (features @ weights)
        return (
            sample_weights @ np.logaddexp(0, -margins)
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(20):
        scores = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (scores - is_toxic)) + l2_penalty * weights
        )
        hessian = (features.T * sample_weights * scores * (1 - scores)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights = min(
            (weights - step_size * step for step_size in (1, 0.3, 0.1, 0.01)), key=loss
        )
    return loss(weights), weights
