"""Retail analytics on Spark: from raw order loads to tested marts, metrics and streams."""
