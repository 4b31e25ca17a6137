"""Tests for URL filter rules and hierarchical shrinkage of host reputations. All hosts are fake."""

from collections import Counter

import numpy as np
import pytest

from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.llm.url_filter import host_reputations, classify_urls
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import with_clashing_columns

# Maps each host to its (bad, good) labelled page counts.
LABEL_COUNTS_BY_HOST = {
    **{f"s{n}.junk.co.uk": (18 + n % 3, 2) for n in range(12)},
    **{f"s{n}.site{n % 8}.co.uk": (n % 3, 18) for n in range(96)},
    "hacked.site1.co.uk": (190, 10),
    "unlucky.site2.co.uk": (1, 0),
    "10.0.0.1": (40, 0),
}


def pages(spark, urls):
    return with_clashing_columns(
        create_small_dataframe(spark, enumerate(urls), "page_id long, url string")
    )


def compute_reputations(spark, label_counts):
    rows = [
        (f"https://{host}/page", is_bad)
        for host, (bad_count, good_count) in label_counts.items()
        for is_bad in [True] * bad_count + [False] * good_count + [None]
    ]
    labels_df = create_small_dataframe(
        spark, [*rows, (None, True), ("junk", True)], "url string, bad boolean"
    )
    return host_reputations(labels_df)


@pytest.fixture(scope="module")
def reputations(spark):
    return compute_reputations(spark, LABEL_COUNTS_BY_HOST)


def test_verdict_uses_host_labels_with_parent_domain_fallback(spark, reputations):
    expected = {
        "me@S1.junk.co.uk.:8080": "block",
        "unseen.junk.co.uk": "block",
        "hacked.site1.co.uk": "block",
        "10.0.0.1": "block",
        "s1.site1.co.uk": "allow",
        "unlucky.site2.co.uk": "allow",
        "unseen.co.uk": "allow",
        "20.0.0.1": "allow",
        "x" * 100_000 + ".org": "allow",
    }
    classified_df = classify_urls(
        pages(spark, [f"https://{host}/" for host in expected]), reputations
    )
    assert [
        verdict
        for _, verdict in collect_sorted_rows(classified_df, "page_id", "verdict")
    ] == [*expected.values()]
    assert "Python" not in get_physical_plan(classified_df)


def test_lower_bound_approximates_beta_quantile(spark, reputations):
    sites = reputations.where("level = 'site' AND pages > 5 AND mean < 0.95").collect()
    classified_df = classify_urls(
        pages(spark, [f"http://{site.name}" for site in sites]), reputations
    )
    sample_beta = np.random.default_rng(0).beta
    for site, (_, lower_bound) in zip(
        sites, collect_sorted_rows(classified_df, "page_id", "lower_bound"), strict=True
    ):
        samples = sample_beta(
            site.mean * site.strength, (1 - site.mean) * site.strength, 50_000
        )
        assert lower_bound == pytest.approx(np.quantile(samples, 0.05), abs=0.02)


def test_prior_strength_is_recovered_and_shrinkage_reduces_mse(spark):
    rng = np.random.default_rng(1)
    true_rates = rng.beta(0.3 * 12, 0.7 * 12, 1500)
    bad_counts = rng.binomial(10, true_rates)
    label_counts = {
        f"{n:04d}.one.org": (int(count), 10 - int(count))
        for n, count in enumerate(bad_counts)
    }
    sites = (
        compute_reputations(spark, label_counts)
        .where("level = 'site'")
        .orderBy("name")
        .toPandas()
    )
    assert (sites.strength - sites.pages).to_numpy() == pytest.approx(12, rel=0.25)
    assert ((sites["mean"] - true_rates) ** 2).mean() < 0.6 * (
        (bad_counts / 10 - true_rates) ** 2
    ).mean()


def test_classification_uses_single_join_and_splits_skewed_host(
    spark, reputations, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    host_expr = "if(id % 2 = 0, 's1.junk', concat('s', id % 96, '.site', id % 8))"
    pages_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS page_id",
        f"concat('http://', {host_expr}, '.co.uk/', md5(string(id))) AS url",
    )
    verdicts_df = classify_urls(pages_df, reputations).select("path", "verdict")
    assert Counter(row.verdict for row in verdicts_df.collect()) == {
        "allow": 30_000,
        "block": 30_000,
    }
    plan = get_physical_plan(verdicts_df).partition("== Initial Plan ==")[0]
    assert plan.count("Join") == 1 and "skew=true" in plan
