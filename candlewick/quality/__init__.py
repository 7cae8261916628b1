"""Data-quality checks: load gates, declarative rules and audits that list the offending rows."""
