"""The study's random forest, using oversampling, one-hot encoding and a random train/test split."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from roadtoll.concurrency import run_concurrently
from roadtoll.model.encoding import Layout, fit_class_order
from roadtoll.model.forest import MAX_FIT_ROWS, fit_forest, predict, slot_importances
from roadtoll.model.rows import TRACE_COLUMNS
from roadtoll.model.sampling import random_split_column, poisson_sample_killed


@dataclass(frozen=True)
class StudyForest:
    """A fitted random forest with its feature encoding and its training and test sets.

    Two sources of data leakage inflate its scores: the accident's worst outcome is a feature, and
    copies of the same fatality row appear in both sets. ``forest_leak_free`` avoids both.
    """

    model: PipelineModel
    layout: Layout
    points: DataFrame
    training: DataFrame
    held_out: DataFrame

    @classmethod
    def fit(
        cls, model_rows: DataFrame, max_fit_rows: int = MAX_FIT_ROWS
    ) -> "StudyForest":
        """Fit the encoding and labels on materialized model rows, then oversample, split and train.

        ``max_fit_rows`` limits only the rows used to train the trees; other steps use every row.
        """
        layout, classes = run_concurrently(
            model_rows.sparkSession,
            lambda: Layout.learn(model_rows),
            lambda: fit_class_order(model_rows),
        )
        oversampled = poisson_sample_killed(model_rows).withColumn(
            "side", random_split_column()
        )
        points = layout.store_vectors(oversampled, [*TRACE_COLUMNS, "side"])
        training = points.where("side = 'train'")
        held_out = points.where("side = 'test'")
        model = fit_forest(
            training,
            classes,
            killed_weight=1,
            max_fit_rows=max_fit_rows,
            sparse_dimension=layout.dimension,
        )
        return cls(model, layout, points, training, held_out)

    def predictions(self) -> DataFrame:
        """Return each held-out row's actual and predicted injury and four class probabilities."""
        return predict(self.model, self.held_out, TRACE_COLUMNS)

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized Gini importance, summed over its vector slots."""
        by_slot = slot_importances(self.model)
        return {
            feature: sum(
                (importance for slot, importance in by_slot.items() if slot in slots),
                0.0,
            )
            for feature, slots in self.layout.slots.items()
        }
