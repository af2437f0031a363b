"""Data quality checks on the raw tables, for issues that would otherwise propagate silently to the master table."""
