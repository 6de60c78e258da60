"""How likely each deal is to be won, learned from closed deals.

A logistic regression on four things known early: lead source, ticket category, the size of the deal and
the month of its first contact. Without a penalty, such a model gives every lead source and every category
as many wins as it has had, so the scores can be summed to a forecast.

Deals are counted by these features before anything is learned, so training reads a small table whatever the number of deals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.parsing import timestamp_literal
from funnelspark.functions.text import is_closed, is_won
from funnelspark.operators.forecast import EVENT_DATE

FEATURES = ("lead_source_std", "ticket_category", "value_band", "contact_month")
MIN_CLOSED = 200  # values of a feature with fewer closed deals are learned together
HELD_OUT = 5  # one deal in so many is kept from learning, to judge the model


def with_features(deals: DataFrame) -> DataFrame:
    """``deals``, once for each ``row_id``, with ``won`` (null while open) and the two coarser features.

    ``value_band`` doubles from one band to the next; a missing value or date is a value of its own.
    """
    value, contact = F.col("deal_value"), F.col("first_contact_date")
    won = F.when(is_won(F.col("deal_stage")), True).when(is_closed(F.col("deal_stage")), False)
    return deals.dropDuplicates(["row_id"]).withColumns({
        "won": won,
        "value_band": F.when(value.isNull(), "none").when(value < 1, "0").otherwise(
            (1 + F.floor(F.log2(F.greatest(value, F.lit(1.0))))).cast("string")),
        "contact_month": F.when(contact.isNull(), "none").otherwise((12 * F.year(contact) + F.month(contact)).cast("string")),
    })


def closed_counts(deals: DataFrame) -> DataFrame:
    """Number ``n`` of closed deals for each combination of features and outcome, apart from and among the ``held_out`` ones."""
    held_out = F.pmod(F.xxhash64("row_id"), F.lit(HELD_OUT)) == 0
    closed = deals.where(F.col("won").isNotNull())
    return closed.groupBy(*FEATURES, F.col("won").cast("double").alias("label"), held_out.alias("held_out")).agg(
        F.count(F.lit(1)).cast("double").alias("n"))


def learn(counts: DataFrame) -> PipelineModel | None:
    """The model of all ``counts`` that are not held out; None if there are none."""
    learned = counts.where(~F.col("held_out"))
    if learned.isEmpty():
        return None
    entries = F.array(*[F.struct(F.lit(k).alias("feature"), F.col(name).alias("value")) for k, name in enumerate(FEATURES)])
    frequent = learned.select("n", F.inline(entries)).groupBy("feature", "value").agg(F.sum("n").alias("n")).where(
        F.col("n") >= MIN_CLOSED * (1 - 1 / HELD_OUT)).collect()  # no more than closed deals / 160 for each feature
    labels = [sorted(r.value for r in frequent if r.feature == k) for k in range(len(FEATURES))]
    indexers = [StringIndexerModel.from_labels(values or ["none"], inputCol=name, outputCol=f"{name}_index", handleInvalid="keep")
                for name, values in zip(FEATURES, labels)]
    encoder = OneHotEncoder(inputCols=[i.getOutputCol() for i in indexers], outputCols=[f"{name}_vector" for name in FEATURES],
                            dropLast=False)
    assembler = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features")
    regression = LogisticRegression(weightCol="n", maxIter=200, tol=1e-7)
    return Pipeline(stages=[*indexers, encoder, assembler, regression]).fit(learned)


def scored(deals: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``deals`` with their ``win_probability``, null without a model."""
    if model is None:
        return deals.withColumn("win_probability", F.lit(None).cast("double"))
    return model.transform(deals).select(*deals.columns, vector_to_array("probability")[1].alias("win_probability"))


def _log_loss(chance: Column) -> Column:
    """Mean surprise at the outcomes of counted deals."""
    clipped = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance))
    return F.sum(-F.col("n") * F.ln(F.when(F.col("label") == 1, clipped).otherwise(1 - clipped))) / F.sum("n")


def model_quality(counts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """How well the model does on held-out and on learned deals, beside giving all of them the learned share won.

    ``deals``, ``share_won``, ``mean_probability``, ``log_loss`` and ``log_loss_of_share`` for each value of ``held_out``.
    """
    share = counts.where(~F.col("held_out")).agg((F.sum(F.col("n") * F.col("label")) / F.sum("n")).alias("share"))
    rows = scored(counts, model).join(F.broadcast(share))  # a single row
    return rows.groupBy("held_out").agg(
        F.sum("n").cast("bigint").alias("deals"), (F.sum(F.col("n") * F.col("label")) / F.sum("n")).alias("share_won"),
        (F.sum(F.col("n") * F.col("win_probability")) / F.sum("n")).alias("mean_probability"),
        _log_loss(F.col("win_probability")).alias("log_loss"), _log_loss(F.col("share")).alias("log_loss_of_share"))


def expected_wins(scores: DataFrame, cutoff: dt.datetime = EVENT_DATE) -> DataFrame:
    """Wins to expect from the open deals due by ``cutoff``: the sum of their scores per workbook and ticket category."""
    due = F.col("won").isNull() & (F.col("expected_close_date") <= timestamp_literal(cutoff))
    return scores.where(due).groupBy("workbook", "ticket_category").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("win_probability").alias("expected_wins"))
