"""Incrementally maintained flare catalogue."""

from pyspark.sql import DataFrame, SparkSession

from fluxloom import schemas
from fluxloom.incremental.ledger import new_files
from fluxloom.incremental.periods import Period, Span, collect_daily_spans
from fluxloom.incremental.tables import PeriodTable
from fluxloom.plans import catalogue
from fluxloom.schemas import LONG, TEXT, TIME
from fluxloom.workspace import materialize

_ENTRY_SCHEMA = schemas.build_schema(
    {"datetime": TIME, "class": TEXT, "source": TEXT, "src": TEXT, "ord": LONG}
)


class CatalogueStore:
    """Store for the most severe event per peak time.

    Each entry retains its provenance, so tie-breaking does not depend on file arrival order.
    """

    def __init__(self, spark: SparkSession, root: str, period: Period = Period.MONTH):
        self._root = root
        self.table = PeriodTable(
            spark, f"{root}/flare_catalogue", _ENTRY_SCHEMA, period, "datetime"
        )

    def merge_new_files(self, report_lines: DataFrame, export_lines: DataFrame) -> None:
        """Parse and merge the files that have not already been merged."""
        ledger_path = f"{self._root}/merged_files"
        with new_files(
            ledger_path, reports=report_lines, exports=export_lines
        ) as new_lines:
            self.merge(*new_lines)

    def merge(self, report_lines: DataFrame, export_lines: DataFrame) -> list[Span]:
        """Upsert the events from complete files and return the time spans they cover."""
        events = catalogue.parse_all_events(report_lines, export_lines)
        incoming_df = materialize(catalogue.deduplicate_by_severity(events))
        spans = collect_daily_spans(incoming_df, "datetime")
        self.table.rewrite(
            self.table.period.covering(spans),
            lambda existing_df: catalogue.deduplicate_by_severity(
                existing_df.unionByName(incoming_df)
            ),
        )
        return spans
