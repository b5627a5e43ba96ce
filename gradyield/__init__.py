"""Education ROI and labour-market outlook analytics, built on Spark.

Four feeds (job postings, institutions, occupation projections, layoff notices) are cleaned, merged
into warehouse tables, mapped to common occupation groups and published as marts and reports.
"""

from gradyield.session import build_session
from gradyield.sources.dataset import Dataset
from gradyield.sources.warehouse import Warehouse

__all__ = ["Dataset", "Warehouse", "build_session"]
