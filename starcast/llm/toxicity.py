"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The features are lexicon densities, insults near a second-person pronoun, and the rates of capitals,
punctuation and obfuscated spelling. The lexicon is learned from the labels, in any language.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.shards import assign_shard
from starcast.llm.boosting import BoostingSettings, TreeEnsemble, bounded_sample
from starcast.llm.corpus import temp_column_name, text_bytes
from starcast.llm.tasks import make_text_udf
from starcast.llm.toxicity_features import Lexicon, passage_sketches
from starcast.session import run_concurrently
from starcast.sources.filesystem import Location
from starcast.sources.outputs import publish
from starcast.sources.scratch import materialize, drop_materialized

_CALIBRATION_FOLDS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast ``Lexicon``, a tree ensemble, and an optional probability calibration model."""

    lexicon: Broadcast
    forest: TreeEnsemble
    calibration: IsotonicRegressionModel | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 200_000,
        lexicon_size: int = 20_000,
        boosting: BoostingSettings = BoostingSettings(),
    ) -> "ToxicityModel":
        """Train on the texts of at most ``max_labelled`` ids from ``labels`` (``doc_id, toxic``).

        Label rows with a null are dropped, and an id with conflicting labels counts as toxic. Exact
        and near duplicates with the same label count as one example. The calibration is fitted on
        out-of-fold predictions. With single-class labels the model always predicts that class, and
        without labels every score is 0.
        """
        valid_labels = labels.select(
            "doc_id", F.col("toxic").cast("boolean").cast("int")
        ).dropna()
        doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
        doc_labels = bounded_sample(doc_labels, max_labelled)
        all_texts = docs.select("doc_id", text_bytes().alias("text"))
        deduped = _drop_near_duplicate_examples(
            all_texts.join(F.broadcast(doc_labels), "doc_id")
        )
        texts = all_texts.join(F.broadcast(deduped), "doc_id")
        toxic_rate = deduped.agg(F.avg("label")).first()[0] or 0.0
        lexicon = Lexicon.learn(texts, toxic_rate, lexicon_size)
        lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

        featurized = texts.withColumn(
            "features", _build_features(texts, lexicon, F.col("label"))
        )
        examples = materialize(featurized.drop("text"), "toxicity_examples")
        ensemble, calibration = _fit_calibrated_ensemble(examples, boosting)
        drop_materialized(doc_labels, deduped, examples)
        return cls(lexicon, ensemble, calibration)

    def save(self, spark: SparkSession, path: str) -> str:
        """Publish the model to ``path`` so that later runs can score without labels."""
        payload = {
            "terms": self.lexicon.value.terms.to_pylist(),
            "strengths": self.lexicon.value.strengths.tolist(),
            "forest": self.forest.sql,
            "is_calibrated": self.calibration is not None,
        }

        def write_model(output_dir: str) -> None:
            if self.calibration is not None:
                self.calibration.save(f"{output_dir}/model.tables")
            Location(spark, f"{output_dir}/model.json").create_json(payload)

        return publish(spark, path, write_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        payload = Location(spark, f"{path}/model.json").read_json()
        tables_path = f"{path}/model.tables"
        lexicon = Lexicon(
            pa.array(payload["terms"], pa.string()), np.array(payload["strengths"])
        )
        calibration = (
            IsotonicRegressionModel.load(tables_path)
            if payload["is_calibrated"]
            else None
        )
        return cls(
            spark.sparkContext.broadcast(lexicon),
            TreeEnsemble(payload["forest"]),
            calibration,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the toxicity probability, computed only from each row's full ``text``.

        Null and empty texts get all-zero features and are scored like any other text.
        """
        features_col, raw_col, calibrated_col = (temp_column_name() for _ in range(3))
        null_label = F.lit(None).cast("int")
        featurized = docs.withColumn(
            features_col, _build_features(docs, self.lexicon, null_label)
        )
        scored = featurized.withColumn(raw_col, self.forest.probability(features_col))
        if self.calibration is None:
            return scored.withColumn("score", F.col(raw_col)).drop(
                features_col, raw_col
            )
        params = {
            self.calibration.featuresCol: raw_col,
            self.calibration.predictionCol: calibrated_col,
        }
        scored = self.calibration.transform(scored, params)
        return scored.withColumn("score", F.col(calibrated_col)).drop(
            features_col, raw_col, calibrated_col
        )


def _fit_calibrated_ensemble(
    examples: DataFrame, boosting: BoostingSettings
) -> tuple[TreeEnsemble, IsotonicRegressionModel | None]:
    """Fit the ensemble on all examples, and calibrate it if every fold contains both classes."""
    fold = assign_shard(F.lit(_CALIBRATION_FOLDS), "doc_id", F.lit("calibration"))
    if examples.select(fold, "label").distinct().count() < 2 * _CALIBRATION_FOLDS:
        return boosting.fit(examples), None
    train_sets = [
        examples,
        *(examples.filter(fold != i) for i in range(_CALIBRATION_FOLDS)),
    ]
    ensemble, *fold_models = run_concurrently(
        examples.sparkSession, *(partial(boosting.fit, df) for df in train_sets)
    )
    out_of_fold = (
        F.when(fold == i, model.probability("features"))
        for i, model in enumerate(fold_models)
    )
    raw_scores = examples.select("label", F.coalesce(*out_of_fold).alias("raw"))
    return ensemble, IsotonicRegression(featuresCol="raw").fit(raw_scores)


def _drop_near_duplicate_examples(labelled: DataFrame) -> DataFrame:
    """Return ``doc_id, label`` of texts whose passages mostly occur in no lower id of that label.

    Without deduplication, every word of a frequently copied toxic text would look like an insult,
    and a text's label would leak into its leave-one-out features through its duplicates.
    """
    sketch_udf = make_text_udf(labelled.sparkSession, passage_sketches, "array<long>")
    passages = labelled.select(
        "doc_id", "label", F.explode_outer(sketch_udf("text")).alias("passage")
    )
    passages = materialize(passages.distinct(), "passages")
    first_seen = passages.groupBy("label", "passage").agg(
        F.min("doc_id").alias("doc_id")
    )
    new_counts = first_seen.groupBy("doc_id").agg(F.count("*").alias("n_new"))
    passage_counts = (
        passages.groupBy("doc_id", "label").count().join(new_counts, "doc_id")
    )
    mostly_new = passage_counts.filter("2 * n_new > count").select("doc_id", "label")
    deduped = materialize(mostly_new, "originals")
    drop_materialized(passages)
    return deduped


def _build_features(docs: DataFrame, lexicon: Broadcast, train_label: Column) -> Column:
    def extract_features(texts: pa.Array, train_labels: pa.Array) -> list:
        return lexicon.value.features(texts, train_labels)

    return make_text_udf(docs.sparkSession, extract_features, "array<double>")(
        text_bytes(), train_label
    )
