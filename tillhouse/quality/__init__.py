"""Data tests, source freshness checks and audits. They report issues and never modify or delete rows."""
