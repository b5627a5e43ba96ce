"""Entry points that fit ML models on a folder of Parquet tables. Test metrics are logged."""

from pyspark.sql import DataFrame, SparkSession

from gradyield.ml import earnings, groups, peers, salaries
from gradyield.sources.dataset import Dataset


def salary_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the salary of every posting."""
    return salaries.impute_salaries(Dataset(spark, folder)["job_listings"]).predictions


def posting_group_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the occupation group of every posting from its text."""
    dataset = Dataset(spark, folder)
    return groups.classify_postings(
        dataset["job_listings"], dataset["lookup_job_categories"]
    ).predictions


def expected_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each institution's ten-year earnings from its attributes."""
    return earnings.predict_earnings(Dataset(spark, folder)["institutions"]).predictions


def institution_peer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster institutions into eight peer groups by price, earnings, debt and completion rate."""
    return peers.cluster_institutions(Dataset(spark, folder)["institutions"])
