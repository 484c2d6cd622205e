"""Streaming ingestion jobs that decode sensor files and deduplicate samples."""

from pyspark.sql import DataFrame, SparkSession

from fluxloom import schemas
from fluxloom.functions.flux import finite_or_null
from fluxloom.incremental.changes import Changes
from fluxloom.incremental.periods import Period
from fluxloom.incremental.tables import PeriodTable
from fluxloom.jobs.report import log_invalid_inputs
from fluxloom.operators.dedup import keep_first
from fluxloom.plans.series import drop_null_times
from fluxloom.sources import filesystem, sensor_files
from fluxloom.sources.landing import land_payloads
from fluxloom.sources.manifests import ENTRY_SCHEMA, Manifest, list_folder
from fluxloom.sources.netcdf import Decoder, read_classic
from fluxloom.streaming.job import StreamJob, append_batch, read_batches
from fluxloom.workspace import materialize

_DECODED_SAMPLES_SCHEMA = schemas.build_schema(
    {
        name: schemas.SAMPLES[name].dataType
        for name in ("src", "ord", "sensor_id", "sample_time", "flux")
    }
)
_SKIPPED_FILES_SCHEMA = schemas.build_schema(
    dict.fromkeys(("src", "reason", "detail"), schemas.TEXT)
)


class FileIngest(StreamJob):
    """Decode each sensor file that arrives in ``landing_dir`` into the sample table, exactly once.

    The stream reads an arrival log to avoid listing a growing directory on every micro-batch.
    ``deliver`` writes files and logs them, and ``discover`` logs files written by other processes.
    Either may be called while the stream is running, but only by one caller at a time.

    ``listing`` maps each ``src`` to its ``sensor_id``. Invalid files appear in ``skipped_files``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing_dir: str,
        listing: DataFrame,
        decoder: Decoder = read_classic,
    ):
        super().__init__(spark, root)
        self._folder, self._decoder = landing_dir, decoder
        self._listing = listing.select("src", "sensor_id")
        self._arrivals = f"{root}/arrivals"
        self._skipped = f"{root}/skipped_files"
        filesystem.make_folder(spark, self._arrivals)

    def deliver(self, files_df: DataFrame) -> None:
        """Write each ``payload`` to its ``src`` path and log it. Known files are not reingested."""
        self._log_arrivals(land_payloads(files_df, self._folder))

    def discover(self) -> None:
        """Scan the landing directory and add new files to the arrival log."""
        self._log_arrivals(list_folder(self.spark, self._folder))

    def transform(self, *streams: DataFrame) -> DataFrame:
        return self.spark.readStream.schema(ENTRY_SCHEMA).parquet(self._arrivals)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        manifest = Manifest(self._folder, batch_df)
        decoded_df = materialize(
            sensor_files.read_and_decode_files(manifest, self._decoder)
        )

        samples_df = sensor_files.explode_samples(
            decoded_df.join(self._listing, "src", "left")
        )
        append_batch(
            samples_df.select(*_DECODED_SAMPLES_SCHEMA.names),
            f"{self.root}/samples",
            batch_id,
        )
        skipped_df = sensor_files.skipped_files(decoded_df)
        append_batch(skipped_df, self._skipped, batch_id)
        log_invalid_inputs(skipped_df, "skipped sensor files")

    def read(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/samples", _DECODED_SAMPLES_SCHEMA)

    def skipped_files(self) -> DataFrame:
        """Return ``src``, ``reason`` and ``detail`` for files that produced no samples."""
        return read_batches(self.spark, self._skipped, _SKIPPED_FILES_SCHEMA)

    def _log_arrivals(self, manifest: Manifest) -> None:
        existing_df = self.spark.read.schema(ENTRY_SCHEMA).parquet(self._arrivals)
        manifest.entries.join(existing_df, "src", "anti").write.parquet(
            self._arrivals, "append"
        )


class SampleDeduplicator(StreamJob):
    """Deduplicate samples by sensor and timestamp, keeping the first to arrive.

    Redelivered and reissued samples are dropped regardless of lateness, and written rows are never
    updated. The output table also serves as the deduplication state.
    """

    def __init__(self, spark: SparkSession, root: str, period: Period = Period.DAY):
        super().__init__(spark, root)
        self.table = PeriodTable(
            spark, f"{root}/samples", schemas.SAMPLES, period, "sample_time"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["sensor_id", "sample_time"]
        existing_df = Changes(batch_df, ["sensor_id"], "sample_time").stored_rows(
            self.table, "sample_time"
        )
        deduplicated_df = keep_first(
            drop_null_times(batch_df), key_cols, ["arrived_at", "src", "ord"]
        )
        self.table.append(
            deduplicated_df.join(existing_df, key_cols, "anti").withColumn(
                "flux", finite_or_null("flux")
            )
        )

    def read(self) -> DataFrame:
        columns = ["sensor_id", "sample_time", "src", "ord", "flux", "arrived_at"]
        return self.table.read().select(*columns)
