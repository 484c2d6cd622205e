"""Job result reporting and logging."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fluxloom import schemas

log = logging.getLogger("fluxloom")

_MAX_LOGGED_ROWS = 100


@dataclass(frozen=True)
class Report:
    """The result of a job: its output path (None if nothing was written) and its counts."""

    job: str
    output: str | None
    counts: dict[str, int]

    @classmethod
    def wrote(cls, job: str, output: str, counts: dict[str, int]) -> "Report":
        """Log and return the report for a job that wrote its output."""
        log.info("%s: wrote %s %s", job, output, counts)
        return cls(job, output, counts)

    @classmethod
    def wrote_nothing(cls, job: str, reason: str, counts: dict[str, int]) -> "Report":
        """Warn and return the report for a job with no input. Existing output is unchanged."""
        log.warning("%s: %s; nothing was written %s", job, reason, counts)
        return cls(job, None, counts)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the job's Parquet output, or return an empty DataFrame if it wrote nothing."""
        if self.output is None:
            return schemas.empty(spark, schema)
        return spark.read.schema(schema).parquet(self.output)


def log_invalid_inputs(df: DataFrame, description: str) -> None:
    """Log the first few invalid inputs. The quarantine tables hold the full lists."""
    first_rows = df.take(_MAX_LOGGED_ROWS + 1)
    lines = [" | ".join(map(str, row)) for row in first_rows[:_MAX_LOGGED_ROWS]]
    if len(first_rows) > _MAX_LOGGED_ROWS:
        lines.append("and more")
    if lines:
        log.warning("%s:\n  %s", description, "\n  ".join(lines))
