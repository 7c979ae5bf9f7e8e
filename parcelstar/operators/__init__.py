"""Reusable DataFrame operators."""

from parcelstar.operators.dense_keys import dense_index
from parcelstar.operators.dimensions import attach_key, build_dimension, null_safe_condition
from parcelstar.operators.latest import latest_per_key

__all__ = ["attach_key", "build_dimension", "dense_index", "latest_per_key", "null_safe_condition"]
