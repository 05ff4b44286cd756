"""PySpark pipelines that load retail invoice lines from downloaded archives into a validated star schema."""
