"""Composed plans: the mart graph over raw inputs and the runnable jobs built on it."""

from tidemark.plans.marts import Marts

__all__ = ["Marts"]
