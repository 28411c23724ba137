"""Models that take raw text: a fitted model behind the steps that make its features.

The steps are Spark ML transformers, so a model is saved and loaded as one
``PipelineModel`` and needs nothing but a table with a text column afterwards.
The word lists of the sentiment features are saved inside it as tables.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from upvote.operators.features import with_sentiment_features
from upvote.operators.lexicons import Lexicons, sized_broadcast
from upvote.operators.topics import topic_terms

WORD_LISTS = ("tags", "valence", "boosters", "negators")


class SentimentFeatures(Transformer, MLWritable, MLReadable):
    """Appends the sentiment model's features of the column ``text``; null text counts as empty."""

    def __init__(self, lexicons: Lexicons):
        super().__init__()
        self.lexicons = lexicons

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_sentiment_features(dataset, self.lexicons)

    def write(self) -> MLWriter:
        return _WordListWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _WordListReader()


class _WordListWriter(MLWriter):
    def __init__(self, instance: SentimentFeatures):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        for name in WORD_LISTS:
            getattr(self.instance.lexicons, name).write.parquet(f"{path}/{name}")
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)


class _WordListReader(MLReader):
    def load(self, path: str) -> SentimentFeatures:
        lists = {name: sized_broadcast(self.sparkSession.read.parquet(f"{path}/{name}")) for name in WORD_LISTS}
        stage = SentimentFeatures(Lexicons(**lists))
        stage._resetUid(DefaultParamsReader.loadMetadata(path, self.sparkSession)["uid"])
        return stage


class TopicTerms(Transformer, DefaultParamsWritable, DefaultParamsReadable):
    """Appends ``terms``: the tokens of the column ``text`` without stop words."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("terms", topic_terms("text"))


def raw_text_model(features: Transformer, fitted: PipelineModel) -> PipelineModel:
    """``fitted`` with the step that makes its input columns from raw text in front."""
    return PipelineModel([features, *fitted.stages])


def predict_texts(model: PipelineModel, texts: DataFrame, name: str = "prediction") -> DataFrame:
    """``texts`` with the model's prediction for its column ``text`` as the column ``name``."""
    scored = model.transform(texts)
    return scored.select(*[scored[c] for c in texts.columns], scored["prediction"].cast("double").alias(name))
