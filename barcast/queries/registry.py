"""Queries for model versions and their artifacts."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import artifacts, registry
from barcast.plans.ingest import load_artifacts
from barcast.queries.market import MarketData


def next_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next version label for each configured or registered ticker."""
    market = MarketData(spark, data_dir)
    return registry.add_next_versions(
        market.tickers(), market.records(), how="full"
    ).drop("last_written_at")


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default serving version for each ticker."""
    return registry.get_latest_versions(MarketData(spark, data_dir).records())


def version_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's test error across consecutive model versions."""
    return registry.compute_version_trend(MarketData(spark, data_dir).records())


def metrics_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the metrics document for each completed version."""
    market = MarketData(spark, data_dir)
    return market.empty_warehouse().documents.upsert(
        registry.build_metrics_documents(market.records())
    )


def artifacts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid models, read them back, and return their shapes and checksums."""
    market = MarketData(spark, data_dir)
    return artifacts.describe_models(
        load_artifacts(market.empty_warehouse(), market.read("model_artifacts"))
    )


def artifact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that cannot be served and orphaned artifacts with no registry record."""
    market = MarketData(spark, data_dir)
    return artifacts.audit_artifacts(market.records(), market.read("model_artifacts"))
