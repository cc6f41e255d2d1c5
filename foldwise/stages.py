"""Preprocessing chains and learners as stages of a ``pyspark.ml`` Pipeline."""

from __future__ import annotations

import base64
import pickle
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle, ml
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from foldwise.learning.base import Learner, Model
from foldwise.learning.data import TrainingData
from foldwise.learning.scoring import score
from foldwise.preprocessing.chain import Transform, validate_steps, fit_chain


class FittedStage(ml.Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted transform that is saved with its PipelineModel. It is pickled, so load only from trusted sources."""

    fitted = Param(Params._dummy(), "fitted", "the pickled transform, in base64")

    def __init__(self, transform: Transform | None = None):
        super().__init__()
        if transform is not None:
            self.set(
                self.fitted, base64.b64encode(cloudpickle.dumps(transform)).decode()
            )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return pickle.loads(base64.b64decode(self.getOrDefault(self.fitted))).transform(
            dataset
        )


class ChainStage(ml.Estimator):
    """Fits a chain of preprocessing steps. See ``fit_chain`` for the arguments."""

    def __init__(
        self,
        key: str,
        columns: Sequence[str],
        steps: Sequence[str],
        label: str | None = None,
    ):
        super().__init__()
        validate_steps(steps)
        self.key = key
        self.columns = columns
        self.steps = steps
        self.label = label

    def _fit(self, dataset: DataFrame) -> FittedStage:
        return FittedStage(
            fit_chain(dataset, self.key, self.columns, self.steps, self.label)
        )


class LearnerStage(ml.Estimator):
    """Fits a learner on numeric feature columns. The fitted stage adds predictions in the ``output_col`` column."""

    def __init__(
        self,
        learner: Learner,
        key: str,
        label: str,
        features: Sequence[str],
        output_col: str = "probability",
    ):
        super().__init__()
        self.learner = learner
        self.key = key
        self.label = label
        self.features = features
        self.output = output_col

    def _fit(self, dataset: DataFrame) -> FittedStage:
        with TrainingData(dataset, self.key, self.label, self.features) as data:
            return FittedStage(_Scorer(self.output, self.learner.fit(data)))


@dataclass(frozen=True)
class _Scorer:
    output: str
    model: Model

    def transform(self, df: DataFrame) -> DataFrame:
        return score(df, {self.output: self.model})
