"""Validation checks and the packages that bundle them."""
