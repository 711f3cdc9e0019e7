"""Intermediate tables in the shared folder and groups of linked documents, as the rest of the library makes them."""

from spendlens.functions.groups import components, stored

__all__ = ["components", "stored"]
