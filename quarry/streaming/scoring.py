"""Scoring reviews with a saved model as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.review_models import fit_text_model
from quarry.session import scratch_path
from quarry.sources.tables import read_table
from quarry.streaming.runner import StreamRun, run_available, table_stream

STREAM_FROM = "2016-01-01"


def save_star_model(spark: SparkSession, data_dir: str, path: str, until: str = STREAM_FROM) -> None:
    """Fit a model of stars by review text on the reviews before a date, and save it."""
    train = read_table(spark, data_dir, "reviews").where(F.col("review_date") < until).select("review_id", "text", "stars")
    fit_text_model(train.dropDuplicates(["review_id"]), "tfidf").write().save(path)


def scored_reviews(live: DataFrame, model: PipelineModel) -> DataFrame:
    """Each streamed review once, with its predicted stars.

    Seen ids stay in the stream's state, so copies add no row however late they come.
    """
    return model.transform(live.select("review_id", "text").dropDuplicates(["review_id"])).select("review_id", "predicted")


def review_stream_scores(spark: SparkSession, data_dir: str, run: StreamRun | None = None, model_path: str | None = None,
                         max_files_per_trigger: int | None = None, live_dir: str | None = None) -> DataFrame:
    """Predicted stars of the reviews from 2016 on, read as a stream and scored with a model of the earlier ones.

    ``model_path`` names a saved model; without it one is fitted and saved first.
    Reviews are streamed from the table, or from the Parquet files under
    ``<live_dir>/reviews`` as they arrive.
    """
    run = run or StreamRun.fresh(spark, "review-scores")
    if model_path is None:
        model_path = scratch_path(spark, "star-model")
        save_star_model(spark, data_dir, model_path)
    live = table_stream(spark, live_dir or data_dir, "reviews", max_files_per_trigger, live_dir is not None)
    run_available(scored_reviews(live.where(F.col("review_date") >= STREAM_FROM), PipelineModel.load(model_path)), run, "append")
    return spark.read.parquet(run.output).select("review_id", "predicted")
