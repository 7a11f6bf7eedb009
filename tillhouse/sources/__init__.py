"""Access to the raw source tables in the landing zone."""

from tillhouse.sources.landing import Sources, is_live

__all__ = ["Sources", "is_live"]
