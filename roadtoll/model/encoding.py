"""One-hot feature encoding and label indexing for the injury classes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    when,
)

from roadtoll.columns import CODED_COLUMNS, FEATURES, INJURIES
from roadtoll.functions.measures import row_number_by, running_total, total
from roadtoll.model.sampling import class_weight
from roadtoll.model.vectors import store_sparse
from roadtoll.operators.counting import count_by

# The only numeric feature; all others are one-hot encoded.
COUNT_FEATURE = "ct"
CODED_FEATURES = tuple(feature for feature in FEATURES if feature != COUNT_FEATURE)

# MLlib vector indices are 32-bit integers.
_MAX_VECTOR_SIZE = 2**31 - 1
_NO_SLOT = -1


def build_layout_table(df: DataFrame) -> DataFrame:
    """Return each column's category count, slot count and first slot, plus the vector dimension.

    A categorical column has one slot for each code below its maximum. The last category is dropped
    because the others imply it. Columns excluded from the vector have a null ``first_slot``.
    """

    def build_entry_sql(column: str) -> str:
        position = FEATURES.index(column) if column in FEATURES else "NULL"
        max_code = "NULL" if column == COUNT_FEATURE else f"max({column})"
        return f"('{column}' AS feature, int({position}) AS position, bigint({max_code}) AS top)"

    entries_sql = ", ".join(map(build_entry_sql, (*CODED_COLUMNS, COUNT_FEATURE)))
    in_vector = isnotnull("position")
    return (
        df.selectExpr(f"if(count(*) > 0, array({entries_sql}), NULL) AS entries")
        .selectExpr("inline(entries)")
        .withColumn("slots", coalesce("top", lit(1)))
        .withColumn("width", when(in_vector, col("slots")))
        .select(
            "feature",
            (col("top") + 1).alias("categories"),
            "slots",
            (running_total("width", ["position"]) - col("width")).alias("first_slot"),
            total("width").alias("dimension"),
        )
    )


@dataclass(frozen=True)
class Layout:
    """The one-hot vector layout, given each feature's maximum code. See ``build_layout_table``."""

    greatest: Mapping[str, int]

    @classmethod
    def learn(cls, df: DataFrame) -> "Layout":
        """Fit the layout to a DataFrame of model rows in a single pass."""
        max_codes = df.selectExpr(
            *(f"max({feature})" for feature in CODED_FEATURES)
        ).first()
        return cls(
            {
                feature: max_code or 0
                for feature, max_code in zip(CODED_FEATURES, max_codes)
            }
        )

    @property
    def slots(self) -> dict[str, range]:
        """The range of vector indices for each feature."""
        widths = (1 if f == COUNT_FEATURE else self.greatest[f] for f in FEATURES)
        bounds = pairwise(accumulate(widths, initial=0))
        return {feature: range(*span) for feature, span in zip(FEATURES, bounds)}

    @property
    def dimension(self) -> int:
        """The length of the vector."""
        return sum(map(len, self.slots.values()))

    def encode(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Encode features as ``dimension``, ``slot_indices`` and ``slot_values``.

        ``keep_columns`` are passed through. The single-row generator makes codegen emit a separate
        method for the slot lookups. Combined with the scan, they would exceed the JVM's method
        size limit for JIT compilation.
        """
        indices_sql = f"array_remove(array({', '.join(map(self._slot_of, FEATURES))}), {_NO_SLOT})"
        fields_sql = ", ".join(
            [*keep_columns, COUNT_FEATURE, f"{indices_sql} AS slot_indices"]
        )
        ones_sql = "array_repeat(1D, size(slot_indices) - 1)"
        count_position = (
            f"int(array_position(slot_indices, {self._slot_of(COUNT_FEATURE)}))"
        )
        return df.selectExpr(f"inline(array(struct({fields_sql})))").selectExpr(
            *keep_columns,
            f"{self.dimension}L AS dimension",
            "slot_indices",
            f"array_insert({ones_sql}, {count_position}, {COUNT_FEATURE}) AS slot_values",
        )

    def store_vectors(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Materialize ``keep_columns`` and the MLlib vector column ``features``."""
        if self.dimension > _MAX_VECTOR_SIZE:
            widest = max(self.greatest, key=self.greatest.get)
            raise ValueError(
                f"The code {self.greatest[widest]} in column {widest} makes the one-hot vector too"
                " long for a model; see unlisted_code_audit."
            )
        indices_sql = "CAST(slot_indices AS array<int>)"
        return store_sparse(
            self.encode(df, keep_columns),
            keep_columns,
            self.dimension,
            indices_sql,
            "slot_values",
        )

    def _slot_of(self, feature: str) -> str:
        """Build the SQL expression for a feature's active vector index in each row."""
        slots = self.slots[feature]
        if feature == COUNT_FEATURE:
            return f"{slots.start}L"
        return f"if({feature} < {len(slots)}, {feature} + {slots.start}L, {_NO_SLOT}L)"


def build_label_table(class_counts: DataFrame) -> DataFrame:
    """Index the injury classes from 0.0 by descending frequency after rebalancing."""
    balanced = class_counts.select(
        "injury", (col("n") * class_weight()).alias("n_balanced")
    )
    return balanced.withColumn(
        "label", row_number_by([desc("n_balanced"), "injury"]) - 1.0
    )


def fit_class_order(df: DataFrame) -> tuple[int, ...]:
    """Return the four injury classes in label order; classes missing from ``df`` come last."""
    labels = sorted(
        build_label_table(count_by(df, ["injury"])).select("label", "injury").collect()
    )
    return tuple(dict.fromkeys([*(row.injury for row in labels), *INJURIES]))


def encode_label(classes: tuple[int, ...]) -> Column:
    """Build the ``label`` column: the index of each row's injury in ``classes``, from 0.0."""
    label_index = array_position(lit(list(classes)), col("injury")) - 1.0
    nominal_attr = {"type": "nominal", "vals": [str(injury) for injury in classes]}
    return label_index.alias("label", metadata={"ml_attr": nominal_attr})
