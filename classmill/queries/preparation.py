"""Queries that load, profile, encode and split training tables."""

from pyspark.sql import DataFrame, SparkSession

from classmill.operators import features, labels, profiles, sampling
from classmill.plans import intake
from classmill.queries.flora import SPECIMEN_ROLES, leaf_scans, specimens
from classmill.sources.schemas import MEASUREMENTS
from classmill.sources.scratch import create_scratch_schema
from classmill.sources.tables import mount_folder_table, read_folder_table, read_table


def create_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table from the raw CSV files and return its contents."""
    schema = create_scratch_schema(spark)
    files = read_folder_table(spark, folder, "intake_files")
    intake.create_training_table(files, f"{schema}.training", f"{schema}.quarantine")
    return read_table(spark, f"{schema}.training")


def intake_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid files and lines, and return them with the rejection reason."""
    quarantine_table = f"{create_scratch_schema(spark)}.quarantine"
    intake.quarantine_rejects(
        read_folder_table(spark, folder, "intake_files"), quarantine_table
    )
    return read_table(spark, quarantine_table)


def summarize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts, min, max, mean and exact quartiles for the training table's columns."""
    table = mount_folder_table(spark, folder, "specimens", create_scratch_schema(spark))
    return profiles.summarize(
        read_table(spark, table), [*MEASUREMENTS, "species", "field_note"]
    )


def summarize_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics per feature and species to show class separation."""
    profile = profiles.summarize(specimens(spark, folder), MEASUREMENTS, by=["species"])
    return profile.withColumnRenamed("column_name", "feature").drop("column_type")


def summarize_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics for every feature of the wide table."""
    scans, roles = leaf_scans(spark, folder)
    return profiles.summarize(scans, roles.features)


def summarize_wide_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the wide table in a single pass, with approximate quartiles (0.1% rank error)."""
    scans, roles = leaf_scans(spark, folder)
    return profiles.summarize_approx(scans, roles.features, rank_error=0.001)


def class_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the species in class code order, with their row counts."""
    return labels.class_levels(specimens(spark, folder), "species")


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each specimen's class codes and decoded label.

    Codes are 0-based for boosting and 1-based for the logit.
    """
    df = specimens(spark, folder).select("specimen_id", "species")
    levels = labels.class_levels(df, "species")
    encoded_df = labels.encode_label(df, "species", levels, name="boosted_code")
    return labels.decode_codes(
        encoded_df, "boosted_code", levels, name="decoded"
    ).selectExpr(
        "specimen_id", "boosted_code", "boosted_code + 1 AS logit_code", "decoded"
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each scan's features into a numeric vector and encode its label."""
    scans, roles = leaf_scans(spark, folder)
    levels = labels.class_levels(scans, roles.label)
    encoded_df = labels.encode_label(
        features.assemble_features(scans, roles), roles.label, levels
    )
    return encoded_df.select("scan_id", "features", "n_missing", "label_code")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each specimen's inverse-frequency class weight."""
    df = specimens(spark, folder).select("specimen_id", "species")
    return labels.class_weights(df, "species").select(
        "specimen_id", "species", "weight"
    )


def train_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, exact 75/25 train/holdout split of the specimens."""
    split_df = sampling.split(specimens(spark, folder), SPECIMEN_ROLES.key)
    return split_df.select("specimen_id", "species", "is_train")


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training and holdout rows, and how many each model family can use."""
    split_df = sampling.split(specimens(spark, folder), SPECIMEN_ROLES.key)
    return sampling.split_counts(split_df, SPECIMEN_ROLES)
