"""Distinguish human email engagement from security scanner opens and clicks using Spark."""

from clicksieve.config import Settings, Thresholds
from clicksieve.session import build_session

__all__ = ["Settings", "Thresholds", "build_session"]
