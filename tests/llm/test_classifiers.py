"""Test the language and toxicity classifiers on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.llm import language, toxicity
from ledgerlens.llm.gru import PADDING, Network
from ledgerlens.llm.sampling import SampleLimit, stratified_sample
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
)

# Synthetic placeholders for toxic words.
INSULTS = ["zork", "blargh", "frobnitz"]


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(7)
    rows = [
        (n, " ".join(generate_words(rng, 30, lang)), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [(100, None, "none"), (101, "123", "digits"), (102, "unlabelled", None)]
    train_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    )
    return language.fit_language_model(with_clashing_columns(train_df), steps=80)


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng, examples = random.Random(seed), []
    for i in range(count):
        words = generate_words(rng, rng.randrange(20, 300), rng.choice([*SYLLABLES]))
        is_toxic = int(i % 5 == 0)
        words += rng.choices(INSULTS, k=is_toxic * (2 + len(words) // 100)) + [
            "unzorkable"
        ]
        examples.append((" ".join(rng.sample(words, len(words))), is_toxic))
    return examples


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts, labels = zip(*make_labelled_texts(8, 400))
    labels_df = create_small_dataframe(
        spark, [*enumerate(labels), (1, None), (None, 1)], "doc_id long, toxic int"
    )
    train_df = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    return toxicity.fit_toxicity_model(train_df, with_clashing_columns(labels_df))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(weight.astype(float) for weight in Network.random(3, 2, rng)))
    sequences = rng.integers(0, 3, (6, 4))
    labels = rng.integers(0, 2, (6, 4))
    sequences[4:, 1] = PADDING

    def compute_loss() -> float:
        label_probs = network.probabilities(sequences)[
            np.arange(6)[:, None], labels, np.arange(4)
        ]
        return -np.log(label_probs[sequences != PADDING]).mean()

    for weight, gradient in zip(
        network, network.gradients(sequences, labels), strict=True
    ):
        base_loss = compute_loss()
        direction = rng.normal(size=weight.shape)
        weight += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_padding_does_not_affect_predictions():
    network = Network.random(4, 3, np.random.default_rng(0))
    padded = np.array([[5], [9], [200], [PADDING], [PADDING]])
    assert np.allclose(
        network.probabilities(padded)[:3], network.probabilities(padded[:3])
    )


def test_identifies_language_of_held_out_texts(spark, language_model):
    rng = random.Random(9)
    expected = list(enumerate([*SYLLABLES] * 30))
    df = documents(
        spark, [(n, " ".join(generate_words(rng, 5 + n, lang))) for n, lang in expected]
    )
    predictions_df = language.identify_languages(df, language_model)
    assert language_model.languages == ("east", "north", "south")
    assert (
        collect_sorted_rows(
            predictions_df.filter("score BETWEEN 0.8 AND 1"), "doc_id", "lang_pred"
        )
        == expected
    )


def test_pooling_covers_all_bytes_of_long_text(language_model):
    rng = random.Random(10)
    north_text = " ".join(generate_words(rng, 20_000, "north"))
    south_text = " ".join(generate_words(rng, 60_000, "south"))
    (pooled_probs,) = language_model.pooled(pa.array([north_text + south_text]))
    north_fraction = len(north_text.encode()) / len((north_text + south_text).encode())
    assert pooled_probs == pytest.approx(
        [0, north_fraction, 1 - north_fraction], abs=0.02
    )
    assert pooled_probs.sum() == pytest.approx(1, abs=1e-5)


def test_texts_without_letters_have_undetermined_language(spark, language_model):
    df = documents(spark, make_edge_case_rows())
    predictions_df = language.identify_languages(df, language_model)
    assert predictions_df.count() == len(make_edge_case_rows())
    assert collect_sorted_rows(predictions_df.filter("lang_pred = 'und'")) == [
        (n, "und", 0) for n in range(1000, 1004)
    ]
    rows_with_letters = sort_rows(make_edge_case_rows()[4:])
    for model in (language_model, language.LanguageModel()):
        filtered_df = language.filter_by_language(df, model, min_score=0)
        assert (
            filtered_df.dtypes,
            collect_sorted_rows(filtered_df, "doc_id", "text"),
        ) == (df.dtypes, rows_with_letters)


def test_filter_drops_other_languages_and_low_confidence_texts(spark, language_model):
    north_text, south_text = (
        " ".join(generate_words(random.Random(11), 40, lang))
        for lang in ("north", "south")
    )
    df = documents(
        spark,
        [
            (1, north_text),
            (2, south_text),
            (3, f"{north_text} {south_text} {south_text}"),
        ],
    )
    filtered_df = language.filter_by_language(
        df, language_model, min_score=0.8, languages=["south"]
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(2,)]


def test_classifies_toxicity_of_held_out_texts(spark, toxicity_model):
    texts, labels = zip(*make_labelled_texts(12, 200))
    scores_df = toxicity.score_toxicity(
        documents(spark, enumerate(texts)), toxicity_model
    )
    assert toxicity_model.ordinary and toxicity_model.toxic
    assert [
        int(score >= 0.5)
        for _, score in collect_sorted_rows(scores_df, "doc_id", "score")
    ] == list(labels)


def test_flags_toxicity_at_end_of_long_text(toxicity_model):
    clean_text = " ".join(generate_words(random.Random(13), 100_000))
    predictions = toxicity_model.predict(
        pa.array([clean_text, f"{clean_text} ZORK, blargh frobnitz!"])
    )
    assert predictions.field("n_flagged").to_pylist() == [0, 1]
    assert predictions.field("score").to_numpy().round().tolist() == [0, 1]


def test_edge_case_rows_have_low_toxicity_scores(spark, toxicity_model):
    scores_df = toxicity.score_toxicity(
        documents(spark, make_edge_case_rows()), toxicity_model
    )
    assert scores_df.filter("score >= 0 AND score < 0.5").count() == len(
        make_edge_case_rows()
    )
    assert collect_sorted_rows(scores_df.filter("score = 0"), "doc_id") == [
        (1000,),
        (1001,),
        (1002,),
    ]


def test_models_handle_empty_or_single_class_training_data(spark):
    empty_df = create_small_dataframe(
        spark, [], "doc_id long, text string, lang string, toxic int"
    )
    single_class_df = create_small_dataframe(
        spark, [(1, "zork", 1)], "doc_id long, text string, toxic int"
    )
    model = language.fit_language_model(empty_df)
    assert collect_sorted_rows(language.identify_languages(single_class_df, model)) == [
        (1, "und", 0)
    ]
    assert collect_sorted_rows(language.identify_languages(empty_df, model)) == []
    for df in (empty_df, single_class_df):
        scores_df = toxicity.score_toxicity(df, toxicity.fit_toxicity_model(df, df))
        assert scores_df.filter("score < 0.01").count() == df.count()


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('x', 10 + id % 7) AS text", "id % 30 = 0 AS label"
    )
    sample = stratified_sample(df, df, SampleLimit(rows=100, text_bytes=10**6))
    assert sample.num_rows == 100 and 35 < sum(sample["label"].to_pylist()) < 65
    byte_limited_sample = stratified_sample(
        df.repartition(3), df, SampleLimit(rows=100, text_bytes=400)
    )
    assert 380 < sum(map(len, byte_limited_sample["text"].to_pylist())) <= 400
    assert byte_limited_sample[:20].equals(sample[:20])
