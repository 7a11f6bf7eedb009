"""DataFrame operators that Spark doesn't provide, designed to handle heavily skewed keys."""
