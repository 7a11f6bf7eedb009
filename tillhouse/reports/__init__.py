"""Analytical reports built on the fact and dimension tables."""
