"""Failure risk of live jobs, learned from finished ones.

Features per job come from the tables by joins and aggregates only:

- the template, organization and launch type (one-hot, so each value learns
  its own weight; all three are bounded by the installation, not by history);
- what the launch arguments look like (usable object, extra variables, a host
  limit, an inventory sync);
- what the job's events so far say: task failures, unreachable hosts, events
  and distinct hosts (events are summed per job with partial aggregation, so
  a job with a huge share of events still splits across map tasks);
- its history: how many runs it needed, and how often its template failed
  among jobs created on earlier days. Outcomes are first counted per
  (template, day), a small partially aggregated table, and summed over
  earlier days there, so one template with a large share of all jobs is
  never sorted in one task, and no job sees its own outcome or later ones.

A logistic regression is fitted on finished jobs (failed or errored = 1,
successful = 0, canceled ones left out) and scores the live ones (pending,
queued, running). The fitted model is small: one weight per feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions import json as J

LIVE = ("pending", "queued", "running")
FAILED = ("failed", "error")
CATEGORIES = ["template_key", "org_key", "launch_type_key"]
NUMBERS = ["args_ok", "has_extra_vars", "has_limit", "is_sync", "runs", "failed_tasks",
           "unreachable", "events_log", "hosts", "template_fail_rate", "template_history_log"]


def failure_features(jobs: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """One feature row per job, with ``label`` (NULL for live and canceled jobs)."""
    per_job_events = (events.groupBy("unified_job_id").agg(
        F.count_if(F.col("event_type") == "runner_on_failed").alias("failed_tasks"),
        F.count_if(F.col("event_type") == "runner_on_unreachable").alias("unreachable"),
        F.count("*").alias("events"),
        F.approx_count_distinct("host_name").alias("hosts")))
    per_job_runs = runs.groupBy("unified_job_id").agg(F.count("*").alias("runs"))
    args = J.parse(F.col("job_args"))
    failed = F.col("status").isin(*FAILED)
    base = jobs.select(
        "id", "status", F.to_date("created_at").alias("day"),
        F.coalesce(F.col("unified_job_template_id").cast("string"), F.lit("none")).alias("template_key"),
        F.col("organization_id").cast("string").alias("org_key"),
        F.coalesce("launch_type", F.lit("none")).alias("launch_type_key"),
        J.is_object(args).cast("double").alias("args_ok"),
        F.coalesce(J.field_kind(args, "extra_vars") == "object", F.lit(False)).cast("double").alias("has_extra_vars"),
        F.coalesce(J.field_as(args, "limit", "string") != "", F.lit(False)).cast("double").alias("has_limit"),
        F.coalesce(J.field_as(args, "inventory_source_id", "bigint") > 0, F.lit(False)).cast("double").alias("is_sync"),
        F.when(failed, 1.0).when(F.col("status") == "successful", 0.0).alias("label"))
    daily = (base.groupBy("template_key", "day")
             .agg(F.count_if(F.col("label").isNotNull()).alias("done_day"),
                  F.count_if(F.col("label") == 1.0).alias("failed_day")))
    earlier_days = Window.partitionBy("template_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior = daily.select("template_key", "day",
                         F.coalesce(F.sum("done_day").over(earlier_days), F.lit(0)).alias("_done"),
                         F.coalesce(F.sum("failed_day").over(earlier_days), F.lit(0)).alias("_failed"))
    history = base.join(prior, ["template_key", "day"], "left")
    return (history
            .join(per_job_runs, history.id == per_job_runs.unified_job_id, "left").drop("unified_job_id")
            .join(per_job_events, history.id == per_job_events.unified_job_id, "left").drop("unified_job_id")
            .select("id", "status", "label", *CATEGORIES, "args_ok", "has_extra_vars", "has_limit", "is_sync",
                    F.coalesce("runs", F.lit(0)).cast("double").alias("runs"),
                    F.coalesce("failed_tasks", F.lit(0)).cast("double").alias("failed_tasks"),
                    F.coalesce("unreachable", F.lit(0)).cast("double").alias("unreachable"),
                    F.log1p(F.coalesce("events", F.lit(0))).alias("events_log"),
                    F.coalesce("hosts", F.lit(0)).cast("double").alias("hosts"),
                    # Smoothed toward one half so a template with little history says little.
                    ((F.col("_failed") + 1.0) / (F.col("_done") + 2.0)).alias("template_fail_rate"),
                    F.log1p("_done").alias("template_history_log")))


def failure_model(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Index and one-hot the categories, assemble all features, fit a logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORIES],
                            outputCols=[f"{c}_vec" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES] + NUMBERS, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            elasticNetParam=0.0, maxIter=max_iter, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit_failure_model(features: DataFrame, **params) -> PipelineModel:
    """Fit on the finished jobs of ``features``."""
    return failure_model(**params).fit(features.filter(F.col("label").isNotNull()))


def failure_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` with ``failure_probability``, the model's chance that the job fails."""
    scored = model.transform(features)
    return scored.withColumn("failure_probability", vector_to_array("probability")[1])


def score_live_jobs(jobs: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Live jobs with their chance of failing and a risk band, learned from finished jobs."""
    features = failure_features(jobs, runs, events)
    model = fit_failure_model(features)
    live = failure_probability(model, features.filter(F.col("status").isin(*LIVE)))
    p = F.col("failure_probability")
    return live.select(
        F.col("id").alias("job_id"), "status",
        F.when(F.col("template_key") == "none", None).otherwise(F.col("template_key").cast("bigint"))
        .alias("unified_job_template_id"),
        p, F.when(p >= 0.5, "high").when(p >= 0.2, "medium").otherwise("low").alias("risk_band"))
