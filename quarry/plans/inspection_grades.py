"""Predicting the next letter grade of a restaurant from its record so far."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.evaluation import class_report
from quarry.sources.tables import read_table

GRADES = ["A", "B", "C"]
TEST_FROM = "2014-01-01"
KINDS = ["cuisine", "borough", "last_grade", "last_grades"]
NUMBERS = ["last_score", "worst_score", "earlier", "days_since"]


def graded_records(inspections: DataFrame) -> DataFrame:
    """One row per graded inspection, with what was known of the restaurant before it.

    Only cuisine and borough come from the inspection itself; scores and grades come from earlier dates.
    """
    own = F.when(F.col("current_grade").isin(*GRADES), F.col("current_grade"))
    visits = inspections.groupBy("camis", "inspection_date").agg(
        F.min(own).alias("grade"), F.max("score").alias("score"), F.min("cuisine_code").cast("string").alias("cuisine"),
        F.min(F.upper(F.trim("boro"))).alias("borough"))
    by_date = Window.partitionBy("camis").orderBy("inspection_date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    last = lambda c: F.last(c, ignorenulls=True).over(before)
    known = (visits.withColumn("last_grade", last("grade"))
             .withColumn("grade_before", last(F.when(F.col("grade").isNotNull(), F.coalesce("last_grade", F.lit("none")))))
             .withColumn("last_score", last("score")).withColumn("worst_score", F.max("score").over(before))
             .withColumn("earlier", F.count("*").over(before))
             .withColumn("days_since", F.datediff("inspection_date", F.lag("inspection_date").over(by_date))))
    text = lambda c: F.coalesce(c, F.lit("none")).alias(c)
    return known.where("grade is not null").select(
        "camis", "inspection_date", "grade", text("cuisine"), text("borough"), text("last_grade"),
        F.concat_ws(" ", F.coalesce("last_grade", F.lit("none")), F.coalesce("grade_before", F.lit("none"))).alias("last_grades"),
        *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS))


def predicted_grades(inspections: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """(``camis``, ``inspection_date``, ``grade``, ``predicted``) of the graded inspections from a date on.

    A softmax model learns from the earlier ones alone.  Without any, every prediction is an A.
    """
    records = graded_records(inspections).withColumn("label", F.array_position(F.array(*map(F.lit, GRADES)), F.col("grade")).cast("double") - 1)
    train, test = records.where(F.col("inspection_date") < test_from).persist(), records.where(F.col("inspection_date") >= test_from)
    keys = ["camis", "inspection_date", "grade"]
    if train.isEmpty():
        return test.select(*keys, F.lit(GRADES[0]).alias("predicted"))
    places, flags = [f"{c}_place" for c in KINDS], [f"{c}_flags" for c in KINDS]
    model = Pipeline(stages=[
        StringIndexer(inputCols=KINDS, outputCols=places, handleInvalid="keep"),
        OneHotEncoder(inputCols=places, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*flags, *NUMBERS], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.001, maxIter=60)]).fit(train)
    train.unpersist()
    name = F.element_at(F.array(*map(F.lit, GRADES)), F.col("prediction").cast("int") + 1)
    return model.transform(test).select(*keys, name.alias("predicted"))


def inspection_grade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the grades of inspections from 2014 on are foretold: precision, recall and F1 per grade, and accuracy."""
    rows = read_table(spark, data_dir, "inspections").select("camis", "inspection_date", "current_grade", "score", "cuisine_code", "boro")
    return class_report(predicted_grades(rows), "grade", "predicted", GRADES).withColumnRenamed("class", "grade")
