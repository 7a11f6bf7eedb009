"""Data models: DataFrame transformations defined alongside their table contracts."""
