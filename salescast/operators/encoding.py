"""Categorical encoding: alphabetical label encoding and sparse feature vectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.values import as_number, column, constant_array
from salescast.operators.joins import equi_join
from salescast.operators.ordering import with_row_index
from salescast.sources.workspace import materialize, create_local_df

# Up to this many labels are inlined in the query plan; more are indexed and joined as a table.
MAX_SMALL_VOCABULARY_SIZE = 1000


@dataclass(frozen=True)
class Vocabulary:
    """Distinct labels indexed from 0 in code point order, as a list or a (label, code) DataFrame."""

    labels: list[str] | DataFrame
    size: int

    def encode(self, df: DataFrame, label: Column, output_col: str) -> DataFrame:
        """Add the label's code as ``output_col``. Null and unknown labels map to null."""
        if isinstance(self.labels, list):
            position = F.array_position(constant_array(self.labels, "string"), label)
            return df.withColumn(output_col, F.nullifzero(position) - 1)
        lookup_df = self.labels.toDF("_label", output_col)
        return equi_join(df.withColumn("_label", label), lookup_df, ["_label"]).drop(
            "_label"
        )


def fit_vocabularies(
    df: DataFrame, columns: Sequence[str], small: int = MAX_SMALL_VOCABULARY_SIZE
) -> dict[str, Vocabulary]:
    """Fit vocabularies for several string columns in one pass."""
    labels = df.unpivot([], list(columns), "source", "label").dropna().distinct()
    label_rows = labels.take(small + 1)
    if len(label_rows) <= small:
        label_lists = (
            [label for source, label in label_rows if source == name]
            for name in columns
        )
        return {
            name: Vocabulary(sorted(values), len(values))
            for name, values in zip(columns, label_lists)
        }
    labels = materialize(labels)
    label_dfs = (
        labels.filter(F.col("source") == name).select("label") for name in columns
    )
    return {
        name: Vocabulary(*with_row_index(label_df, ["label"], "code"))
        for name, label_df in zip(columns, label_dfs)
    }


def label_encode(
    df: DataFrame,
    output_cols: Mapping[str, str],
    fit_on: DataFrame | None = None,
    small: int = MAX_SMALL_VOCABULARY_SIZE,
) -> DataFrame:
    """For each string column, add the value's index among that column's sorted distinct values.

    Vocabularies are fitted on ``fit_on`` if provided, otherwise on ``df``.
    """
    vocabularies = fit_vocabularies(
        df if fit_on is None else fit_on, list(output_cols), small
    )
    for name, vocabulary in vocabularies.items():
        df = vocabulary.encode(df, column(name), output_cols[name])
    return df


@dataclass(frozen=True)
class Vectorizer:
    """Builds sparse vectors, passing numeric columns through and one-hot encoding string columns.

    Features are named ``column`` or ``column=value`` and sorted by name.
    """

    numbers: tuple[str, ...]
    texts: tuple[str, ...]
    features: Vocabulary

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], string_cols: Sequence[str]
    ) -> "Vectorizer":
        """Fit the feature vocabulary. Only the string columns of ``df`` are read."""
        names = create_local_df(
            df.sparkSession, ([name] for name in numeric_cols), "name string"
        )
        if string_cols:
            names = names.union(
                df.select(F.explode(F.array(*map(_indicator_name, string_cols))))
            )
        return cls(
            tuple(numeric_cols),
            tuple(string_cols),
            fit_vocabularies(names, ["name"])["name"],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``vector_size``, plus ``feature_indices`` and ``feature_values`` for non-zero entries."""
        feature_exprs = [(F.lit(name), as_number(name)) for name in self.numbers]
        feature_exprs += [(_indicator_name(name), F.lit(1.0)) for name in self.texts]
        indexed_df, entries = df, []
        for i, (feature, value) in enumerate(feature_exprs):
            indexed_df = self.features.encode(indexed_df, feature, f"_index_{i}")
            entries.append(
                F.struct(F.col(f"_index_{i}").alias("index"), value.alias("value"))
            )
        nonzero_entries = F.filter(
            F.array(*entries), lambda e: e["index"].isNotNull() & (e["value"] != 0)
        )
        return indexed_df.withColumn("_entries", F.sort_array(nonzero_entries)).select(
            *map(column, df.columns),
            F.lit(self.features.size).cast("bigint").alias("vector_size"),
            F.col("_entries.index").alias("feature_indices"),
            F.col("_entries.value").alias("feature_values"),
        )


def _indicator_name(name: str) -> Column:
    return F.concat(F.lit(f"{name}="), column(name))


def as_sequence(features: Sequence[str]) -> Column:
    """Reshape features into a sequence with one value per time step, for a recurrent network."""
    return F.array(*(F.array(column(name).cast("double")) for name in features))
