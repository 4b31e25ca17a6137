"""Tests for model accuracy on held-out data and the absence of data leakage."""

from datetime import date, datetime, timedelta
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import expr

from ledgerlens import schemas
from ledgerlens.cli import get_public_functions
from ledgerlens.jobs import learning
from ledgerlens.models.anomalies import transaction_anomaly_scores
from ledgerlens.models.forecast import daily_volume_forecast
from ledgerlens.models.fraud import FEATURES, FraudModel
from ledgerlens.models.inactivity import inactivity_prediction
from ledgerlens.models.limits import card_limit_estimates
from ledgerlens.sources.dataset import Dataset
from tests import banks
from tests.comparison import (
    assert_scalable_plan,
    collect_sorted_rows,
    run_sql,
    get_shuffle_write_bytes,
)


@pytest.fixture(scope="module")
def data(spark, medium_bank):
    return Dataset(spark, medium_bank)


def to_indexed_pandas(df) -> pd.DataFrame:
    assert_scalable_plan(df)
    pdf = df.toArrow().to_pandas().set_index(df.columns[0], verify_integrity=True)
    return pdf.sort_index()


def query_ground_truth(query: str, data: Dataset) -> pd.Series:
    pdf = run_sql(query, data.folder).to_pandas()
    return pdf.set_index(pdf.columns[0]).iloc[:, 0].sort_index()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = scores[labels].to_numpy()[:, None]
    negatives = scores[~labels].to_numpy()
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def test_fraud_scores(spark, data, tmp_path):
    cutoff = datetime(2025, 4, 1)
    model_dir = str(tmp_path / "model")
    scores = to_indexed_pandas(
        learning.fraud_model_scores(spark, data.folder, model_dir)
    ).fraud_score
    first_seen_sql = (
        "SELECT id, min(created_at) FROM bank_transactions WHERE id NOTNULL GROUP BY id"
    )
    assert list(scores.index) == list(
        query_ground_truth(first_seen_sql, data).loc[lambda t: t >= cutoff].index
    )

    labels_sql = """
        SELECT transaction_id, last(is_fraud ORDER BY reviewed_at, is_fraud) FROM fraud_reviews
        WHERE is_fraud IS NOT NULL GROUP BY ALL"""
    labelled_scores, is_fraud = scores.align(
        query_ground_truth(labels_sql, data), join="inner"
    )
    assert roc_auc(labelled_scores, is_fraud) > 0.79
    assert labelled_scores.mean() == pytest.approx(is_fraud.mean(), abs=0.04)

    flipped_after_cutoff = expr(
        "is_fraud <> (reviewed_at >= TIMESTAMP_NTZ '2025-04-01 00:00:00')"
    )
    reviews = data.read("fraud_reviews").withColumn("is_fraud", flipped_after_cutoff)
    retrained = FraudModel.train(data.transactions, data.cards, reviews, cutoff)
    for model in (FraudModel.load(spark, model_dir), retrained):
        recomputed = to_indexed_pandas(
            model.score(data.transactions, data.cards, cutoff)
        ).fraud_score
        assert np.allclose(recomputed, scores, rtol=0, atol=1e-9)


def test_fraud_scoring_aggregates_transactions_before_skewed_card_join(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    # Transaction 0 has two senders, 1 has an unknown sender, and 3 first appears before the cutoff.
    transactions = spark.range(0, 100_000, 1, 2).selectExpr(
        "id % 4 AS id",
        "CASE WHEN id = 0 THEN 2 WHEN id % 4 = 1 THEN 99 WHEN id <> 2 THEN 1 END AS from_card_id",
        "5L AS to_card_id",
        "id AS amount",
        "'success' AS status",
        "'transfer' AS transaction_type",
        "make_timestamp_ntz(if(id = 3, 2024, 2025), 5, 1, 12, 0, 0) AS created_at",
    )
    cards = spark.range(0, 100_000, 1, 1).selectExpr(
        "id % 3 AS id", "if(id % 3 = 2, 10, 1000000) AS limit_amount"
    )
    weights = Vectors.dense(
        [feature == "amount > limit_amount" for feature in FEATURES]
    )
    receivers = spark.sql(
        "SELECT 5L AS to_card_id, 0 AS receiver_frauds, 0 AS receiver_cleared"
    )
    model = FraudModel(SimpleNamespace(coefficients=weights, intercept=0.0), receivers)
    bytes_before = get_shuffle_write_bytes(spark)
    scores = collect_sorted_rows(model.score(transactions, cards, datetime(2025, 4, 1)))
    assert scores == [(0, pytest.approx(1 / (1 + np.exp(-1)))), (1, 0.5), (2, 0.5)]
    assert get_shuffle_write_bytes(spark) - bytes_before < 20_000


def test_inactivity_scores(spark, data):
    cutoff = datetime(2025, 4, 1, 12)
    scores = to_indexed_pandas(
        learning.inactivity_prediction(spark, data.folder)
    ).inactive_score
    labels_sql = f"""
        SELECT user_id, max(t.created_at) < '{cutoff}'
        FROM bank_transactions t JOIN bank_cards c ON c.id = from_card_id
        WHERE user_id IN (SELECT id FROM bank_users)
          AND t.created_at >= '{cutoff - timedelta(days=90)}' AND t.created_at < '{banks.NOW}'
        GROUP BY user_id HAVING min(t.created_at) < '{cutoff}'"""
    is_inactive = query_ground_truth(labels_sql, data)
    assert list(scores.index) == list(is_inactive.index)
    assert roc_auc(scores, is_inactive) > 0.75
    assert scores.mean() == pytest.approx(is_inactive.mean(), abs=0.05)

    history = data.transactions.where(f"created_at < TIMESTAMP_NTZ '{cutoff}'")
    recomputed = to_indexed_pandas(
        inactivity_prediction(data.users, data.cards, history, cutoff)
    ).inactive_score
    assert np.allclose(recomputed, scores, rtol=0, atol=1e-9)


def test_user_segments_converge_to_compact_clusters(spark, data):
    users = to_indexed_pandas(learning.user_segments(spark, data.folder))
    volumes_sql = """
        SELECT u.id, ln(1 + greatest(sum(amount), 0)::DOUBLE / 1e6)
        FROM (SELECT DISTINCT id FROM bank_users WHERE id IS NOT NULL) u
        LEFT JOIN (SELECT DISTINCT id, user_id FROM bank_cards) c ON user_id = u.id
        LEFT JOIN bank_transactions ON from_card_id = c.id GROUP BY ALL"""
    assert np.allclose(users.volume_level, query_ground_truth(volumes_sql, data))

    features = users.drop(columns="segment")
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(users.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == users.segment).mean() > 0.98
    assert (
        np.choose(users.segment, distances.T).sum() < 0.3 * (scaled**2).to_numpy().sum()
    )


def test_forecast_outperforms_flat_baseline(spark, data):
    forecast = to_indexed_pandas(learning.daily_volume_forecast(spark, data.folder))
    daily_counts_sql = """
        SELECT created_at::DATE, count(*) FROM bank_transactions
        WHERE created_at IS NOT NULL GROUP BY ALL"""
    counts = query_ground_truth(daily_counts_sql, data)
    assert list(forecast.index) == [
        date(2025, 6, 2) + timedelta(days=n) for n in range(28)
    ]
    last_four_weeks = counts[date(2025, 5, 5) : date(2025, 6, 1)]
    assert np.allclose(forecast.baseline_count, last_four_weeks.sum() / 28)
    errors = forecast.sub(counts[forecast.index], axis=0).abs().sum()
    assert errors.predicted_count < 0.5 * errors.baseline_count

    history = data.transactions.where("date(created_at) <= DATE '2025-06-01'")
    assert to_indexed_pandas(daily_volume_forecast(history, date(2025, 6, 1))).equals(
        forecast
    )


def test_rows_older_than_one_year_affect_predictions(spark, data):
    backdated = data.transactions.withColumn(
        "created_at", expr("created_at - INTERVAL 2 YEARS")
    )
    for predict in (
        lambda df: daily_volume_forecast(df, date(2025, 6, 1)),
        lambda df: inactivity_prediction(
            data.users, data.cards, df, datetime(2025, 4, 1, 12)
        ),
    ):
        baseline = predict(data.transactions)
        extended = predict(data.transactions.union(backdated))
        assert not np.allclose(to_indexed_pandas(baseline), to_indexed_pandas(extended))


def test_limit_estimates(spark, data):
    cards = to_indexed_pandas(learning.card_limit_estimates(spark, data.folder))
    held_out = cards[cards.held_out].dropna()
    baseline = cards[~cards.held_out].known_limit.median()

    def log_mae(estimate) -> float:
        return np.log(estimate / held_out.known_limit).abs().mean()

    assert log_mae(held_out.estimated_limit) < 0.3 * log_mae(baseline)

    masked_limit = expr(f"if(id IN {tuple(held_out.index.tolist())}, 7, limit_amount)")
    masked_cards = data.cards.withColumn("limit_amount", masked_limit)
    recomputed = to_indexed_pandas(
        card_limit_estimates(masked_cards, data.users, datetime(2025, 1, 1))
    )
    assert np.allclose(recomputed.estimated_limit, cards.estimated_limit, rtol=1e-9)


def test_unseen_card_type_gets_geometric_mean_limit(spark):
    rows = [
        {"id": 1, "card_type": "basic", "limit_amount": 1_000_000},
        {"id": 2, "card_type": "gold", "limit_amount": 100_000_000},
        {"id": 3, "card_type": "titanium"},
    ]
    cards = banks.make_df(spark, schemas.CARDS, *rows)
    users = banks.make_df(spark, schemas.USERS)
    estimates = to_indexed_pandas(
        card_limit_estimates(cards, users, banks.NOW)
    ).estimated_limit
    assert list(estimates) == pytest.approx([1e6, 1e8, 1e7], rel=0.01)


def test_detects_each_anomaly_type(spark):
    def make_payment(txn_id, **overrides):
        defaults = {
            "from_card_id": 1 + txn_id % 2,
            "to_card_id": 9,
            "amount": 100 + txn_id % 7,
        }
        return (
            defaults
            | {"id": txn_id, "created_at": banks.NOW - timedelta(days=txn_id)}
            | overrides
        )

    anomalies = {
        "amount_surprise": make_payment(100, amount=90_000),
        "hour_surprise": make_payment(102, created_at=datetime(2025, 6, 1, 3)),
        "receiver_surprise": make_payment(104, to_card_id=66),
    }
    rows = [
        *map(make_payment, range(80)),
        *anomalies.values(),
        *anomalies.values(),
        {"id": 200},
    ]
    transactions = banks.make_df(spark, schemas.TRANSACTIONS, *rows)
    scores = to_indexed_pandas(
        transaction_anomaly_scores(transactions, banks.make_df(spark, schemas.CARDS))
    )
    assert set(scores.anomaly_score.nlargest(3).index) == {100, 102, 104}
    assert all(
        scores[metric].idxmax() == row["id"] for metric, row in anomalies.items()
    )
    assert len(scores) == 84 and not scores.rule_flagged.any()


def test_anomaly_scores_match_row_by_row_reference(spark, crowded_bank):
    scores = to_indexed_pandas(learning.transaction_anomaly_scores(spark, crowded_bank))
    features_sql = """
        SELECT id, min(from_card_id) AS card, min(to_card_id) AS receiver,
               ln(nullif(max(abs(amount)), 0)) AS level, hour(min(created_at)) // 3 AS part
        FROM bank_transactions WHERE id IS NOT NULL GROUP BY id"""
    txns = run_sql(features_sql, crowded_bank).to_pandas().set_index("id")
    for row in txns.dropna().itertuples():
        card_txns = txns[txns.card == row.card]
        other_txns = card_txns.drop(row.Index)

        def smoothed_mean(values: pd.Series) -> float:
            card_values = values.reindex(other_txns.index)
            return (card_values.sum() + 5 * values.mean()) / (card_values.count() + 5)

        mean_log_amount = smoothed_mean(txns.level)
        amount_score = (
            (row.level - mean_log_amount) ** 2
            / (smoothed_mean(txns.level**2) - mean_log_amount**2)
            / 2
        )
        hour_prior = ((txns.part == row.part).sum() + 1) / (txns.part.count() + 8)
        hour_prob = ((other_txns.part == row.part).sum() + 5 * hour_prior) / (
            other_txns.part.count() + 5
        )
        receiver_counts = card_txns.receiver.value_counts()
        receiver_prob = (
            (receiver_counts == 1).sum() / receiver_counts.sum()
            if receiver_counts[row.receiver] == 1
            else 1
        )
        expected_score = amount_score - np.log(hour_prob) - np.log(receiver_prob)
        assert scores.anomaly_score[row.Index] == pytest.approx(expected_score)


@pytest.fixture(scope="module")
def lonely_bank(tmp_path_factory):
    """Write a minimal dataset with one user, one card and no useful training data."""
    tables = {
        "bank_users": [{"id": 1}],
        "bank_cards": [{"id": 1, "user_id": 1}],
        "bank_transactions": [
            {"id": 1, "from_card_id": 1, "created_at": datetime(2025, 3, 1)},
            {"id": 2, "from_card_id": 1, "created_at": banks.NOW},
        ],
    }
    return banks.write_tables(tmp_path_factory.mktemp("lonely"), tables)


@pytest.mark.parametrize("job", get_public_functions(learning).values())
@pytest.mark.parametrize("bank", ["crowded_bank", "lonely_bank"])
def test_edge_case_rows_produce_finite_non_negative_outputs(spark, request, bank, job):
    result = to_indexed_pandas(job(spark, request.getfixturevalue(bank)))
    outputs = result.drop(
        columns=["known_limit", "from_card_id"], errors="ignore"
    ).astype(float)
    assert len(outputs) > 0
    assert np.isfinite(outputs).all(axis=None) and (outputs >= 0).all(axis=None)
