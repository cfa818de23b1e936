"""Logistic regression classifiers over a vector ``features`` and a string ``label`` column."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import TypeVar

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from footfall.functions.sql import string_literal, string_literals
from footfall.runtime import run_concurrently
from footfall.sources.folders import Folder

NUM_FOLDS = 3

_REG_PARAM = 0.003
_MAX_ITERATIONS = 25

_T = TypeVar("_T")


@dataclass(frozen=True)
class Classifier:
    """The classes seen in training and the fitted model (``None`` with fewer than two classes)."""

    classes: tuple[str, ...]
    model: LogisticRegressionModel | None

    @classmethod
    def fit(cls, df: DataFrame) -> Classifier:
        """Train on the labelled rows, treating each distinct label as a class."""
        labelled_df = df.filter("label IS NOT NULL")
        classes = tuple(
            sorted(
                label for (label,) in labelled_df.select("label").distinct().collect()
            )
        )
        if len(classes) < 2:
            return cls(classes, None)
        label_index = (
            f"array_position(array({string_literals(classes)}), label) - 1 AS label"
        )
        train_df = labelled_df.selectExpr("features", label_index)
        regression = LogisticRegression(regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS)
        return cls(classes, regression.fit(train_df))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, a map of class probabilities, and ``predicted``, the top class."""
        if self.model is None:
            scored_df = df.selectExpr(
                "*", f"array_repeat(1d, {len(self.classes)}) AS probability"
            )
        else:
            scored_df = self.model.transform(df)
            scored_df = scored_df.withColumn(
                "probability", vector_to_array("probability")
            )
        argmax_position = "int(array_position(probability, array_max(probability)))"
        return scored_df.selectExpr(
            *df.columns,
            f"map_from_arrays({self._class_array}, probability) AS chances",
            f"get({self._class_array}, {argmax_position} - 1) AS predicted",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new ``path``."""
        spark.sql(f"SELECT {self._class_array} AS classes").write.json(
            f"{path}/classes"
        )
        if self.model is not None:
            self.model.write().session(spark).save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a classifier written by :meth:`save`."""
        (classes,) = spark.read.json(f"{path}/classes", "classes array<string>").first()
        model = (
            LogisticRegressionModel.load(f"{path}/model") if len(classes) > 1 else None
        )
        return cls(tuple(classes), model)

    @property
    def _class_array(self) -> str:
        return f"cast(array({string_literals(self.classes)}) AS array<string>)"


@dataclass(frozen=True)
class CrossFittedClassifier:
    """One classifier per fold of users, each trained on the other folds.

    Every user is scored by a classifier that was not trained on them, so predictions are
    out-of-fold and free of label leakage.
    """

    members: tuple[Classifier, ...]

    @classmethod
    def fit(cls, users: DataFrame, num_folds: int = NUM_FOLDS) -> CrossFittedClassifier:
        """Train the classifiers for all folds concurrently."""
        train_dfs = [
            users.filter(f"{_fold_expr(num_folds)} <> {i}") for i in range(num_folds)
        ]
        return cls(
            _run_per_fold(
                users.sparkSession, num_folds, lambda i: Classifier.fit(train_dfs[i])
            )
        )

    def apply(self, users: DataFrame) -> DataFrame:
        """Run :meth:`Classifier.apply` per fold. Unlabelled users get a classifier with classes."""
        user_fold = _fold_expr(len(self.members))
        folds = range(len(self.members))
        fallback_fold = max(folds, key=lambda i: len(self.members[i].classes))
        fold_mapping = ", ".join(
            str(i if self.members[i].classes else fallback_fold) for i in folds
        )
        scoring_fold = (
            f"if(label IS NULL, array({fold_mapping})[int({user_fold})], {user_fold})"
        )
        scored_dfs = (
            clf.apply(users.filter(f"{scoring_fold} = {i}"))
            for i, clf in enumerate(self.members)
        )
        return reduce(DataFrame.unionByName, scored_dfs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save every fold's classifier under a new ``path``."""
        num_folds = len(self.members)
        _run_per_fold(
            spark, num_folds, lambda i: self.members[i].save(spark, f"{path}/fold-{i}")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CrossFittedClassifier:
        """Load the classifiers written by :meth:`save`."""
        num_folds = len(Folder(spark, path).names("fold-"))
        return cls(
            _run_per_fold(
                spark, num_folds, lambda i: Classifier.load(spark, f"{path}/fold-{i}")
            )
        )


_Model = TypeVar("_Model", Classifier, CrossFittedClassifier)


def load_or_fit(model_cls: type[_Model], train_df: DataFrame, folder: str) -> _Model:
    """Load the model in ``folder``, or fit one on ``train_df`` and save it if none exists."""
    spark = train_df.sparkSession
    base_dir = Folder(spark, folder)
    if (base_dir / "model").exists():
        return model_cls.load(spark, f"{base_dir.path}/model")
    model = model_cls.fit(train_df)
    staging_dir = base_dir.staging()
    model.save(spark, staging_dir.path)
    staging_dir.publish_as(base_dir / "model")
    return model


def class_probability(label: str) -> str:
    """Return SQL for a class's probability, rounded to six decimal places.

    Further digits depend on summation order.
    """
    return f"round(coalesce(chances[{string_literal(label)}], 0d), 6)"


def _fold_expr(num_folds: int) -> str:
    return f"pmod(xxhash64(user_id), {num_folds})"


def _run_per_fold(
    spark: SparkSession, num_folds: int, func: Callable[[int], _T]
) -> tuple[_T, ...]:
    return tuple(run_concurrently(spark, [partial(func, i) for i in range(num_folds)]))
