"""Active learning: a lead model trained on what users say about a few well-chosen leads."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.operators import model
from leadforge.operators.ranking import rank_within_groups
from leadforge.session import checkpointed

ROUNDS = 5
ASKED_SHARE = 0.04


def learn_from_marks(leads: DataFrame, mark: Column, rounds: int = ROUNDS, share: float = ASKED_SHARE) -> tuple[DataFrame, model.LeadModel | None]:
    """``(id, asked_round, good, p_good)`` for every lead, and the last model.

    In each round ``mark`` (true for a good lead) is asked for ``share`` of all leads: first
    for any, then for those whose ``p_good`` is nearest one half. Marks that were not asked
    for are never looked at. While all marks are equal there is nothing to tell apart; then
    ``p_good`` is 1 or 0 for all and there is no model.
    """
    features = model.fit_features(leads)
    rows = features.transform(model.model_inputs(leads)).select("id", "features", mark.alias("answer"))
    rows = rows.withColumns({"asked_round": F.lit(None).cast("int"), "p_good": F.lit(0.5), "all": F.lit(0)}).transform(checkpointed)
    at_once = math.ceil(rows.count() * share)
    learned = None
    for number in range(1, rounds + 1):
        # Ranks are found over all tasks, as a share of all leads is too much for one.
        order = [F.col("asked_round").isNotNull(), F.abs(F.col("p_good") - 0.5), F.xxhash64("id"), F.col("id")]
        ranked = rank_within_groups(rows, "all", order, "place")
        chosen = F.col("asked_round").isNull() & (F.col("place") <= at_once)
        rows = ranked.withColumn("asked_round", F.when(chosen, number).otherwise(F.col("asked_round"))).drop("place", "p_good").transform(checkpointed)
        marks = rows.filter("asked_round is not null").select("features", F.col("answer").cast("double").alias("label"))
        least, most = marks.agg(F.min("label"), F.max("label")).first()
        if least == most:
            rows = rows.withColumn("p_good", F.lit(most))
            continue
        forest = RandomForestClassifier(
            numTrees=model.NUM_TREES, maxDepth=model.MAX_DEPTH, maxBins=model.MAX_BINS, featureSubsetStrategy=model.FEATURE_SUBSET, seed=model.SEED
        ).fit(marks)
        learned = model.LeadModel(PipelineModel(stages=[*features.stages, forest]), model.feature_names(features))
        scored = forest.transform(rows).withColumn("p_good", vector_to_array("probability")[1])
        rows = scored.select(*rows.columns, "p_good").transform(checkpointed)
    good = F.when(F.col("asked_round").isNotNull(), F.col("answer"))
    return rows.select("id", "asked_round", good.alias("good"), "p_good"), learned
