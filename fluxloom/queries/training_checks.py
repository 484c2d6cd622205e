"""Queries for validating and profiling the training table before model training."""

from pyspark.sql import DataFrame, SparkSession

from fluxloom.models.drift import compute_monthly_drift
from fluxloom.models.splits import with_split
from fluxloom.operators.correlation import column_correlations
from fluxloom.plans import feature_profiles, label_checks, label_history
from fluxloom.plans.training import HOUR_AHEAD, training_table, with_complete_features
from fluxloom.queries.archive import Archive
from fluxloom.workspace import materialize


def event_alignment_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the training row each catalogued flare aligns to, or the reason it is dropped."""
    archive = Archive(spark, tables)
    series, catalogue = archive.stored(archive.series, archive.catalogue)
    return label_checks.audit_event_alignment(with_complete_features(series), catalogue)


def label_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count how often the label differs from the strongest flare that peaks in the next hour."""
    archive = Archive(spark, tables)
    series, events = archive.stored(archive.series, archive.events)
    return label_checks.compare_with_strict(training_table(series, events), events)


def label_settling(spark: SparkSession, tables: str) -> DataFrame:
    """Replay late-arriving records and revisions to show when each minute's label last changed."""
    archive = Archive(spark, tables)
    return label_history.with_label_history(
        archive.series().select("time"), archive.records()
    )


def monthly_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the label distribution for each month."""
    return label_checks.monthly_label_distribution(
        Archive(spark, tables).training_table()
    )


def persistence_forecast_skill(spark: SparkSession, tables: str) -> DataFrame:
    """Score the persistence baseline (next hour equals last hour), which any model must beat."""
    labels = Archive(spark, tables).training_table().select("time", "label")
    return label_checks.persistence_skill(materialize(labels))


def feature_stats_by_label(spark: SparkSession, tables: str) -> DataFrame:
    """Compute feature statistics per label to show which features separate the classes."""
    training_df = Archive(spark, tables).training_table()
    return feature_profiles.stats_by_label(training_df, HOUR_AHEAD.features)


def approx_feature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate box-plot percentiles of every feature for each label."""
    training_df = Archive(spark, tables).training_table()
    return feature_profiles.quantiles_by_label(training_df, HOUR_AHEAD.features)


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label."""
    training_df = Archive(spark, tables).training_table()
    return column_correlations(training_df, [*HOUR_AHEAD.features, "label"])


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure monthly feature drift against the training split, to help decide when to retrain."""
    training_df = materialize(Archive(spark, tables).training_table())
    return compute_monthly_drift(with_split(training_df), HOUR_AHEAD.features)
