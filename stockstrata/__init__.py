"""Supply-chain analytics on Spark: raw ERP and planning extracts to a star schema and its KPIs."""

from stockstrata.lake import Lake
from stockstrata.session import build_session

__all__ = ["Lake", "build_session"]
