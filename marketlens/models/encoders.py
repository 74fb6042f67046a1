"""Feature encoding as persistable Spark ML stages.

``FeatureEncoder`` fits, on the training rows only, population means and
standard deviations of the numeric columns and a dictionary of the values of
the text columns; ``FeatureEncoderModel`` turns raw feature rows into one
``features`` vector: standardised numbers first, then one-hot indicators or
ordinal codes.  Both are saved with the model, so a stored model scores raw
feature rows.

The dictionary is a stored table of distinct values, numbered in sorted order
by bucketed ranks.  Columns such as the city may have any number of values:
they never meet in one task, and rows find their codes by a join, for which
Spark knows the size of the table.  Only the values of one-hot columns come to
the driver, as each is an element of the vector.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLWritable)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import running_totals
from ..sources.storage import fresh_dir

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def split_feature_types(schema: T.StructType, columns: list[str]) -> tuple[list[str], list[str]]:
    """(numeric, text) columns in their given order; anything else is an error."""
    numeric, text = [], []
    for c in columns:
        dt = schema[c].dataType
        if isinstance(dt, NUMERIC_TYPES):
            numeric.append(c)
        elif isinstance(dt, T.StringType):
            text.append(c)
        else:
            raise TypeError(f"feature {c} has type {dt.simpleString()}: only numbers and text are accepted")
    return numeric, text


def category_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column``, ``value`` and ``code``: the distinct values of each text column, numbered from 0 in code-point order."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    values = df.select(pairs.alias("pair")).select("pair.*").dropna().distinct()
    first_bytes = F.conv(F.rpad(F.substring(F.hex("value"), 1, 4), 4, "0"), 16, 10).cast("int")
    ranked = running_totals(values.withColumn("_bucket", first_bytes), ["column"], "_bucket", [F.col("value")])
    return ranked.select("column", "value", (F.col("_position") - 1).alias("code"))


class _EncoderParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns",
                        TypeConverters.toListString)
    oneHotCols = Param(Params._dummy(), "oneHotCols", "text columns to one-hot encode",
                       TypeConverters.toListString)
    ordinalCols = Param(Params._dummy(), "ordinalCols", "text columns to ordinal-encode",
                        TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], oneHotCols=[], ordinalCols=[], outputCol="features")


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits scaling statistics and category lists on the rows it is given."""

    @keyword_only
    def __init__(self, *, numericCols=None, oneHotCols=None, ordinalCols=None, outputCol="features"):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "FeatureEncoderModel":
        num = self.getOrDefault(self.numericCols)
        cats = self.getOrDefault(self.oneHotCols) + self.getOrDefault(self.ordinalCols)
        aggs = []
        for c in num:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        row = df.agg(*aggs).first() if aggs else None
        means = [float(row[f"m_{c}"] or 0.0) for c in num]
        stds = [float(row[f"s_{c}"] or 0.0) for c in num]
        one_hot, dictionary = self.getOrDefault(self.oneHotCols), None
        if cats:
            path = fresh_dir(df.sparkSession, "dictionary")
            category_dictionary(df, cats).write.parquet(path)
            dictionary = df.sparkSession.read.parquet(path)
        listed = dictionary.where(F.col("column").isin(one_hot)).orderBy("code").collect() if one_hot else []
        model = FeatureEncoderModel(
            numericCols=num, oneHotCols=self.getOrDefault(self.oneHotCols),
            ordinalCols=self.getOrDefault(self.ordinalCols), outputCol=self.getOrDefault(self.outputCol),
            means=means, stds=stds,
            categories=[[row.value for row in listed if row.column == c] for c in one_hot])
        model.dictionary = dictionary
        return model


class _EncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.dictionary is not None:
            self.instance.dictionary.write.parquet(f"{path}/dictionary")


class _EncoderReader(DefaultParamsReader):
    def load(self, path: str) -> "FeatureEncoderModel":
        model = super().load(path)
        if model.getOrDefault(model.oneHotCols) + model.getOrDefault(model.ordinalCols):
            model.dictionary = self.sparkSession.read.parquet(f"{path}/dictionary")
        return model


class FeatureEncoderModel(Model, _EncoderParams, MLReadable, MLWritable):
    """Applies fitted scaling and category codes; see the module docs."""

    #: The stored values and codes of all text columns.
    dictionary: DataFrame | None = None

    means = Param(Params._dummy(), "means", "population means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "population standard deviations", TypeConverters.toListFloat)
    categories = Param(Params._dummy(), "categories", "sorted categories per one-hot column",
                       TypeConverters.identity)

    @keyword_only
    def __init__(self, *, numericCols=None, oneHotCols=None, ordinalCols=None, outputCol="features",
                 means=None, stds=None, categories=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def write(self) -> _EncoderWriter:
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> _EncoderReader:
        return _EncoderReader(cls)

    # -- pieces -------------------------------------------------------------

    def _cat_lists(self) -> dict[str, list[str]]:
        return dict(zip(self.getOrDefault(self.oneHotCols), self.getOrDefault(self.categories)))

    def scaled_columns(self) -> list[Column]:
        out = []
        for c, m, s in zip(self.getOrDefault(self.numericCols), self.getOrDefault(self.means),
                           self.getOrDefault(self.stds)):
            x = F.col(c).cast("double")
            out.append(F.lit(0.0) if s == 0 else (x - F.lit(m)) / F.lit(s))
        return out

    def one_hot(self, c: str) -> Column:
        cats = self._cat_lists()[c]
        if not cats:
            return F.array().cast("array<double>")
        return F.transform(F.array(*[F.lit(v) for v in cats]),
                           lambda v: F.when(v == F.col(c), F.lit(1.0)).otherwise(F.lit(0.0)))

    def with_ordinal_codes(self, df: DataFrame, suffix: str = "_code") -> DataFrame:
        """Add ``<col><suffix>``: zero-based position in the sorted categories,
        -1 for a value not among them (null included)."""
        for c in self.getOrDefault(self.ordinalCols):
            codes = self.dictionary.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
            df = (df.join(codes, F.col(c) == F.col("_value"), "left")
                  .withColumn(f"{c}{suffix}", F.coalesce(F.col("_code"), F.lit(-1)).cast("bigint"))
                  .drop("_code", "_value"))
        return df

    def feature_names(self) -> list[str]:
        names = list(self.getOrDefault(self.numericCols))
        cats = self._cat_lists()
        for c in self.getOrDefault(self.oneHotCols):
            names += [f"{c}={v}" for v in cats[c]]
        names += list(self.getOrDefault(self.ordinalCols))
        return names

    def feature_array(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """(df with helper code columns, array<double> expression of the features)."""
        df = self.with_ordinal_codes(df, "__code")
        parts = [F.array(*self.scaled_columns())] if self.getOrDefault(self.numericCols) else []
        parts += [self.one_hot(c) for c in self.getOrDefault(self.oneHotCols)]
        ords = [F.col(f"{c}__code").cast("double") for c in self.getOrDefault(self.ordinalCols)]
        if ords:
            parts.append(F.array(*ords))
        expr = F.concat(*parts) if len(parts) > 1 else (parts[0] if parts else F.array().cast("array<double>"))
        return df, expr

    def _transform(self, df: DataFrame) -> DataFrame:
        out = self.getOrDefault(self.outputCol)
        df2, arr = self.feature_array(df)
        helpers = [f"{c}__code" for c in self.getOrDefault(self.ordinalCols)]
        return df2.withColumn(out, array_to_vector(arr)).drop(*helpers)
