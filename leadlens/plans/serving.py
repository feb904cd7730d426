"""Fit the models once, save them, and serve new leads from the saved models alone."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import sources
from leadlens.operators import clustering, labeling, propensity
from leadlens.operators.features import featurize
from leadlens.plans.propensity import fit_model
from leadlens.plans.segmentation import fit_lead_model
from leadlens.session import run_folder
from leadlens.specs import LEADS


def save_models(spark: SparkSession, folder: str, output: str) -> None:
    """Fit the propensity and the buyer segment model on a table folder and save both under ``output``.

    Models that are there already are never replaced; saving then fails.
    """
    fit_model(spark, folder).write().save(f"{output}/propensity")
    fit_lead_model(spark, folder)[0].write().save(f"{output}/segments")


def serve(leads: DataFrame, models: str) -> DataFrame:
    """customer_id, probability, prediction, cluster and center of each raw lead row.

    ``models`` is a folder that :func:`save_models` filled, in this session or an earlier one.
    """
    centres = clustering.model_centres(KMeansModel.load(f"{models}/segments"))
    rows = featurize(labeling.clean_leads(leads), LEADS, keep=("customer_id",))
    scored = propensity.score(GBTClassificationModel.load(f"{models}/propensity"), rows)
    center = F.get(F.array(*[F.array(*map(F.lit, c)) for c in centres]), F.col("cluster"))
    return clustering.assign(scored, centres).select("customer_id", "probability", "prediction", "cluster", center.alias("center"))


def saved_model_serving_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save both models in a new run folder, then load them and serve the new leads."""
    models = run_folder(spark, "serving")
    save_models(spark, folder, models)
    return serve(sources.new_leads(spark, folder), models)
