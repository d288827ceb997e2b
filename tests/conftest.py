"""Fixtures of all tests."""

from .session import data_dir, scratch, sf001, spark, tiny

__all__ = ["data_dir", "scratch", "sf001", "spark", "tiny"]
