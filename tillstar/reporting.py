"""Logging helpers for jobs. Messages go to the `tillstar` logger, which the CLI prints."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstar.operators.rows import is_complete

log = logging.getLogger("tillstar")
log.addHandler(logging.NullHandler())

SAMPLE_ROWS = 5


def log_sample(title: str, rows: DataFrame, num_rows: int = SAMPLE_ROWS) -> None:
    """Log the schema and a few untruncated rows, excluding password hashes."""
    sample_text = "".join(
        f"\n  {row.asDict()}" for row in rows.drop("hashed_password").take(num_rows)
    )
    log.info("%s: %s%s", title, rows.schema.simpleString(), sample_text)


class NullCountObserver:
    """Counts nulls per column before and after incomplete rows are dropped, as part of an existing pass.

    Also counts rows flagged as `malformed` by the reader.
    Use the `rows` attribute in place of the input DataFrame and call `report` after the first action on it. Spark
    double-counts tasks when it recomputes lost shuffle output, so these metrics are for logging only.
    """

    def __init__(self, rows: DataFrame, required: Sequence[str]):
        self._columns = rows.drop("malformed").columns
        self._observation = Observation()
        stage_filters = {"before": F.lit(True), "after": is_complete(required)}
        count_exprs = [
            F.count_if(stage_filter & F.col(name).isNull()).alias(f"{stage}_{name}")
            for stage, stage_filter in stage_filters.items()
            for name in self._columns
        ]
        count_exprs.append(
            F.count_if(
                "malformed" if "malformed" in rows.columns else F.lit(False)
            ).alias("malformed")
        )
        self.rows = rows.observe(self._observation, *count_exprs)
        self._separate_pass = rows.agg(*count_exprs)

    def report(self) -> None:
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            # Spark discards the observation when it optimizes away a plan with no output.
            metrics = self._separate_pass.first()
        for stage in ("before", "after"):
            null_counts = {name: metrics[f"{stage}_{name}"] for name in self._columns}
            log.info("Nulls %s dropping incomplete rows: %s", stage, null_counts)
        if metrics["malformed"]:
            log.warning(
                "%d records had an unfitting cell or a wrong number of cells",
                metrics["malformed"],
            )
