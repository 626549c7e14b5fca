"""Learned and statistical scores: payment-holiday propensity and posting anomalies."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.operators.dedup import distinct_rows
from ledgerworks.operators.heavy_keys import heavy_keys, join_facts
from ledgerworks.plans.inputs import read
from ledgerworks.session import checkpointed, scratch_path


def deal_features(deals: DataFrame) -> DataFrame:
    """One feature row per deal from its stored versions only."""
    deal_type = F.upper(F.regexp_replace("deal_type_cd", r"^\s+|\s+$", ""))
    return deals.groupBy("deal_rk").agg(
        F.coalesce(F.max(deal_type), F.lit("NONE")).alias("deal_type"),
        F.coalesce(F.min(F.year("deal_start_date")), F.lit(0)).cast("string").alias("start_year"),
        F.count(F.lit(1)).cast("double").alias("stored_rows"),
        F.countDistinct("effective_from_date").cast("double").alias("versions"),
        F.log1p(F.coalesce(F.avg(F.abs("deal_sum")), F.lit(0)).cast("double")).alias("log_sum"),
        F.coalesce(F.min(F.year("effective_from_date")), F.lit(0)).cast("double").alias("first_version_year"))


def holiday_labels(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """1.0 for deals with any payment-holiday row, else 0.0."""
    took = holidays.select("deal_rk").distinct().withColumn("label", F.lit(1.0))
    return deals.select("deal_rk").distinct().join(took, "deal_rk", "left").fillna(0.0, ["label"])


def propensity_pipeline() -> Pipeline:
    cats = ["deal_type", "start_year"]
    nums = ["stored_rows", "versions", "log_sum", "first_version_year"]
    return Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + nums, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           standardization=True),
    ])


def fitted(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """The pipeline's model as it reads back from storage, without the summaries of its training.

    A summary holds on to the session, which can't be sent to tasks once any
    of its queries has been observed; a model takes its summary along.
    """
    path = scratch_path(train.sparkSession, "model")
    pipeline.fit(train).save(path)
    return PipelineModel.load(path)


def holiday_propensity_model(spark: SparkSession, source_dir: str, holdout_modulus: int = 5) -> DataFrame:
    """Score held-out deals (deal_rk divisible by ``holdout_modulus``) by their holiday likelihood.

    A logistic regression on per-deal features is trained on the other
    deals only; held-out labels are never read.
    """
    deals = read(spark, source_dir, "deal_info")
    features = deal_features(deals)
    held_out = F.col("deal_rk") % holdout_modulus == 0
    train = (features.where(~held_out)
             .join(holiday_labels(deals.where(~held_out), read(spark, source_dir, "loan_holiday")), "deal_rk"))
    model = fitted(propensity_pipeline(), train)
    scored = model.transform(features.where(held_out))
    return scored.select("deal_rk", vector_to_array("probability")[1].cast("double").alias("score"))


def leg_history(postings: DataFrame, side: str, accounts: DataFrame) -> DataFrame:
    """What is usual for each account on one side of its postings, and when the account was valid.

    ``<side>_mean`` and ``_spread`` of log10(1 + |amount|), ``_rows`` and
    ``_weekdays`` (postings in all and per day of the week), ``_versions``.
    """
    account, weekday = f"{side}_account_rk", F.dayofweek("oper_date")
    size = log_amount(f"{side}_amount")
    versions = accounts.groupBy(F.col("account_rk").alias(account)).agg(F.collect_set(
        F.struct("data_actual_date", "data_actual_end_date")).alias(f"{side}_versions"))
    return postings.groupBy(account).agg(
        F.avg(size).alias(f"{side}_mean"), F.stddev_pop(size).alias(f"{side}_spread"), F.count("*").alias(f"{side}_rows"),
        F.array(*(F.count(F.when(weekday == d, 1)) for d in range(1, 8))).alias(f"{side}_weekdays"),
    ).join(versions, account, "left")


def log_amount(amount: str) -> Column:
    return F.log10(F.lit(1.0) + F.abs(F.col(amount).cast("double")))


def posting_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each distinct posting for unusual amount, counterparty pair and timing.

    * ``amount_z``: the largest |z| of log10(1 + |amount|) against the
      history of the same account and side, over the posting's two legs;
    * ``pair_rarity``: -log10 of the share of the credit account's postings
      that go to this debit account (1 posting of 1000 gives 3);
    * ``weekday_rarity``: -log10 of the share of the credit account's
      postings made on this weekday;
    * ``outside_validity``: a leg's account has no version valid that day.

    ``anomaly_score`` = amount_z / 3 + pair_rarity + weekday_rarity, plus 1
    outside validity. Every statistic is an aggregate per account or pair,
    joined back without sending a busy account's postings to one task. Each
    is turned into scores before the next join, which then moves no histories.
    """
    postings = checkpointed(distinct_rows(read(spark, source_dir, "ft_posting_f")))
    accounts = read(spark, source_dir, "md_account_d")
    columns, pair = postings.columns, ["credit_account_rk", "debet_account_rk"]

    def unusual(side: str) -> Column:
        z = F.abs((log_amount(f"{side}_amount") - F.col(f"{side}_mean")) / F.col(f"{side}_spread"))
        return F.when(F.col(f"{side}_spread") > 0, F.coalesce(z, F.lit(0.0))).otherwise(F.lit(0.0))

    def valid(side: str) -> Column:
        return F.coalesce(F.exists(f"{side}_versions", lambda v: F.col("oper_date").between(
            v["data_actual_date"], v["data_actual_end_date"])), F.lit(False))

    def joined(rows: DataFrame, facts: DataFrame, key: list[str]) -> DataFrame:
        return join_facts(rows, facts, key, heavy_keys(postings, key))

    scored = joined(postings, leg_history(postings, "credit", accounts), pair[:1]).select(
        *columns, "credit_rows", unusual("credit").alias("credit_z"), valid("credit").alias("credit_valid"),
        (-F.log10(F.get("credit_weekdays", F.dayofweek("oper_date") - 1) / F.col("credit_rows"))).alias("weekday_rarity"))
    scored = joined(scored, leg_history(postings, "debet", accounts), pair[1:]).select(
        *columns, "credit_rows", "weekday_rarity", F.greatest("credit_z", unusual("debet")).alias("amount_z"),
        (~(F.col("credit_valid") & valid("debet"))).alias("outside_validity"))
    scored = joined(scored, postings.groupBy(*pair).agg(F.count("*").alias("pair_rows")), pair).select(
        *columns, "amount_z", (-F.log10(F.col("pair_rows") / F.col("credit_rows"))).alias("pair_rarity"), "weekday_rarity",
        "outside_validity")
    return scored.withColumn("anomaly_score", F.col("amount_z") / 3 + F.col("pair_rarity") + F.col("weekday_rarity")
                             + F.col("outside_validity").cast("int"))
