"""Data quality: the pre-load quality gate, profiling, constraint checks and source data audits."""
