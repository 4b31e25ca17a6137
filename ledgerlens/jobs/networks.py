"""Graph analysis jobs over cards and users."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.graph import circles, communities, components, flow_rank, funds_trace
from ledgerlens.sources.dataset import Dataset


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards connected by flagged transactions, directly or transitively."""
    dataset = Dataset(spark, data_dir)
    return components.fraud_rings(dataset.transactions, dataset.cards)


def duplicate_user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user ids by shared contact details, as blocked users may return under a new id."""
    return components.duplicate_user_clusters(Dataset(spark, data_dir).users)


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-card transfer cycles that return funds to the sender within a day."""
    return circles.circular_transfers(Dataset(spark, data_dir).transactions)


def flagged_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace over-limit transfers forward in time to every card the funds could have reached."""
    dataset = Dataset(spark, data_dir)
    return funds_trace.flagged_funds_trace(dataset.transactions, dataset.cards)


def card_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cards by amount-weighted PageRank to find hubs and collection accounts."""
    return flow_rank.card_flow_rank(Dataset(spark, data_dir).transactions)


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of cards that mostly transfer among themselves."""
    return communities.transfer_communities(Dataset(spark, data_dir).transactions)
