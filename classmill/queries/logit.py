"""Queries that fit multinomial logistic regression (logit) models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.operators import logit
from classmill.operators.features import Roles
from classmill.operators.newton import INVERSE_FREQUENCY, UNWEIGHTED, Variant
from classmill.operators.sampling import split
from classmill.plans.comparison import cross_validate_logit
from classmill.plans.recording import Run
from classmill.queries.flora import SPECIMEN_ROLES, leaf_scans, specimens, trial
from classmill.sources.schemas import MEASUREMENTS
from classmill.sources.scratch import checkpoint, create_scratch_schema
from classmill.sources.tables import (
    literal_frame,
    overwrite_table,
    read_folder_table,
    read_table,
)

FEATURE_LETTERS = ("a", "e", "o", "t")


def fit_logit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit species on the four measurements and return stored maximum-likelihood coefficients."""
    return _fit_and_read_coefficients(spark, folder, UNWEIGHTED)


def fit_logit_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the species logit with inverse-frequency class weights and return its coefficients."""
    return _fit_and_read_coefficients(spark, folder, INVERSE_FREQUENCY)


def fit_logit_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store a logit on all features of the wide table, and return its fit statistics."""
    fit = logit.fit_logit(*leaf_scans(spark, folder))
    trial(spark).record([Run.of_logit(fit)])
    return literal_frame(
        spark,
        [
            (
                fit.n_rows,
                len(fit.model.classes),
                fit.model.n_params,
                fit.log_likelihood,
                fit.aic,
            )
        ],
        "n_rows bigint, n_classes int, n_params int, log_likelihood double, aic double",
    )


def fit_logit_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store one logit per site, and return their fit statistics."""
    table = f"{create_scratch_schema(spark)}.site_logits"
    overwrite_table(
        logit.fit_logit_per_group(specimens(spark, folder), SPECIMEN_ROLES, "site_id"),
        table,
    )
    return read_table(spark, table).selectExpr(
        "site_id", "n_rows", "size(classes) AS n_classes", "log_likelihood", "aic"
    )


def logit_drop_one_aic(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the AIC of the full logit and its four drop-one-feature variants on the same rows."""
    variants = {
        dropped: Variant(tuple(name for name in MEASUREMENTS if name != dropped))
        for dropped in ("none", *MEASUREMENTS)
    }
    fits = logit.fit_variants(
        specimens(spark, folder), SPECIMEN_ROLES, list(variants.values())
    )
    return literal_frame(
        spark,
        [
            (dropped, fit.n_rows, fit.model.n_params, fit.log_likelihood, fit.aic)
            for dropped, fit in zip(variants, fits)
        ],
        "dropped string, n_rows bigint, n_params int, log_likelihood double, aic double",
    )


def logit_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every specimen's species with a logit fitted on the training split only."""
    return _split_fit_predict(specimens(spark, folder), SPECIMEN_ROLES)


def logit_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each usable specimen's out-of-fold prediction from 4-fold cross-validation."""
    scored_df = cross_validate_logit(
        trial(spark), specimens(spark, folder), SPECIMEN_ROLES, n_folds=4
    )
    return scored_df.selectExpr(
        "specimen_id", "fold", "species AS label", "prediction", "label_probability"
    )


def document_language_logit(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from the percentages of four letters in its text."""
    roles = Roles(
        ("doc_id",), "lang", tuple(f"percent_{letter}" for letter in FEATURE_LETTERS)
    )
    # These are single-byte letters, and counting bytes is cheaper than counting characters.
    percent_exprs = [
        f"100D * (octet_length(text) - octet_length(replace(text, '{letter}'))) "
        f"/ greatest(length(text), 1) AS {name}"
        for letter, name in zip(FEATURE_LETTERS, roles.features)
    ]
    documents = read_folder_table(spark, folder, "documents")
    return _split_fit_predict(
        checkpoint(documents.selectExpr("doc_id", "lang", *percent_exprs)), roles
    )


def _fit_and_read_coefficients(
    spark: SparkSession, folder: str, weighting: str
) -> DataFrame:
    execution = trial(spark)
    execution.record(
        [
            Run.of_logit(
                logit.fit_logit(specimens(spark, folder), SPECIMEN_ROLES, weighting)
            )
        ]
    )
    return execution.store.read("logit_coefficients").drop("run_id")


def _split_fit_predict(df: DataFrame, roles: Roles) -> DataFrame:
    split_df = split(df, roles.key)
    scored_df = logit.fit_logit(split_df.where("is_train"), roles).model.predict(
        split_df
    )
    return scored_df.select(
        *roles.key,
        "is_train",
        F.col(roles.label).alias("label"),
        "prediction",
        "confidence",
    )
