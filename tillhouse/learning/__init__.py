"""Machine learning models built on the fact tables. Each trains only on data available before its cutoff."""
