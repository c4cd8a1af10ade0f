"""Feature preparation: column roles, category codes, label maps, vectors.

Category codes follow one rule everywhere: per column, the most frequent
value gets code 0, then 1, 2 ... by falling count, ties by value in ascending
order; null is read as the text ``NONE``. Codes enter the feature vector as
ordinal numbers (no one-hot step), each feature exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rareline.functions.columns import numeric_or_zero

MISSING_TEXT = "NONE"

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
    T.BooleanType,
)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_roles(df: DataFrame, label: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Sorts columns into roles for encoding, from the schema alone.

    One row per column other than ``label`` and ``exclude`` (matched by name,
    whatever the type): ``column_name``, 1-based ``position`` in the table and
    ``role``: ``categorical`` for text, ``numeric`` for integer, floating,
    decimal and boolean columns, ``skipped`` for dates, timestamps and
    anything else the assembler cannot take.
    """
    skip = set(exclude) | {label}
    rows = []
    for pos, field in enumerate(df.schema.fields, start=1):
        if field.name in skip:
            continue
        if isinstance(field.dataType, T.StringType):
            role = "categorical"
        elif isinstance(field.dataType, NUMERIC_TYPES):
            role = "numeric"
        else:
            role = "skipped"
        rows.append((field.name, pos, role))
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, role string")


def split_roles(df: DataFrame, label: str, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """(categorical columns, numeric columns) in table order."""
    skip = set(exclude) | {label}
    cats, nums = [], []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        if isinstance(field.dataType, T.StringType):
            cats.append(field.name)
        elif isinstance(field.dataType, NUMERIC_TYPES):
            nums.append(field.name)
    return cats, nums


def long_values(df: DataFrame, columns: Sequence[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivots ``columns`` (cast to text, null read as ``NONE``) into
    ``(name_col, value_col)`` rows, keeping the other columns."""
    others = [c for c in df.columns if c not in columns]
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias(name_col), F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT)).alias(value_col))
            for c in columns
        ]
    )
    return df.select(*others, F.explode(pairs).alias("_kv")).select(*others, f"_kv.{name_col}", f"_kv.{value_col}")


def category_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Code dictionary of text columns: ``column_name, value, n_rows, code``.

    Rows are counted as stored (copies included). Computed as one
    aggregation over the unpivoted values and a window per column, whose
    size is the column's number of distinct values.
    """
    counts = long_values(df.select(*columns), columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    order = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("value").asc())
    return counts.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def label_index_map(df: DataFrame, label: str, positive: str) -> DataFrame:
    """Numeric labels for the values of ``label``: ``value, n_rows,
    freq_label`` (0.0 for the most frequent value, then 1.0 ..., ties by
    value) and ``positive_label`` (1.0 for ``positive``, else 0.0). Null
    values are left out."""
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    # Ranks the distinct label values (a handful of rows).
    order = Window.orderBy(F.col("n_rows").desc(), F.col("value").asc())
    return counts.select(
        "value",
        "n_rows",
        (F.row_number().over(order) - 1).cast("double").alias("freq_label"),
        F.when(F.col("value") == F.lit(positive), 1.0).otherwise(0.0).alias("positive_label"),
    )


def fill_and_assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Packs numeric ``columns`` in order into a vector; null and NaN read as 0."""
    filled = [f"_f{i}" for i in range(len(columns))]
    staged = df.select("*", *[numeric_or_zero(c).alias(f) for c, f in zip(columns, filled)])
    return VectorAssembler(inputCols=filled, outputCol=out).transform(staged).drop(*filled)


def mixed_feature_pipeline(
    categorical: Sequence[str],
    numeric: Sequence[str],
    features_col: str = "features",
) -> Pipeline:
    """Encoder for mixed-type rows: text columns become category codes
    (learned at fit time, unseen values taking the next free code), numeric
    columns are read with null and NaN as 0, and both are packed into one
    vector, categories first. The fitted model can be saved and applied to
    new loads, batch or streaming."""
    fill_exprs = ", ".join(
        [f"coalesce({_quote(c)}, '{MISSING_TEXT}') AS {_quote('_txt_' + c)}" for c in categorical]
        + [
            f"CASE WHEN isnan(CAST({_quote(c)} AS DOUBLE)) THEN 0.0 "
            f"ELSE coalesce(CAST({_quote(c)} AS DOUBLE), 0.0) END AS {_quote('_num_' + c)}"
            for c in numeric
        ]
    )
    fill = SQLTransformer(statement=f"SELECT *, {fill_exprs} FROM __THIS__")
    stages = [fill]
    ordinal_cols = []
    if categorical:
        stages.append(
            StringIndexer(
                inputCols=[f"_txt_{c}" for c in categorical],
                outputCols=[f"_idx_{c}" for c in categorical],
                stringOrderType="frequencyDesc",
                handleInvalid="keep",
            )
        )
        # Codes are ordinals: re-project them without the nominal metadata so
        # trees treat them as numbers and any number of categories fits.
        ordinal_exprs = ", ".join(f"CAST({_quote('_idx_' + c)} AS DOUBLE) AS {_quote('_ord_' + c)}" for c in categorical)
        stages.append(SQLTransformer(statement=f"SELECT *, {ordinal_exprs} FROM __THIS__"))
        ordinal_cols = [f"_ord_{c}" for c in categorical]
    stages.append(VectorAssembler(inputCols=ordinal_cols + [f"_num_{c}" for c in numeric], outputCol=features_col))
    return Pipeline(stages=stages)


def drop_encoding_columns(df: DataFrame) -> DataFrame:
    """Removes the helper columns the mixed encoder adds."""
    return df.drop(*[c for c in df.columns if c.startswith(("_txt_", "_num_", "_idx_", "_ord_"))])


def vector_long_form(
    df: DataFrame,
    key: str,
    features_col: str,
    names: Sequence[str],
    label_col: str | None = "label",
    with_names: bool = True,
) -> DataFrame:
    """One row per key and vector position: ``key, position, [feature,]
    value[, label]``."""
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(F.col(features_col))
    name_arr = F.array(*[F.lit(n) for n in names])
    exploded = df.select(
        key,
        F.posexplode(arr).alias("position", "value"),
        *([F.col(label_col).cast("double").alias("label")] if label_col else []),
    )
    cols = [key, F.col("position").cast("int").alias("position")]
    if with_names:
        cols.append(F.element_at(name_arr, F.col("position") + 1).alias("feature"))
    cols.append(F.col("value").cast("double").alias("value"))
    if label_col:
        cols.append("label")
    return exploded.select(*cols)


def numeric_long_form(
    df: DataFrame, key: str, columns: Sequence[str], label: str | None = None, nan_as_zero: bool = False
) -> DataFrame:
    """Long form straight from numeric columns, without a vector: ``key,
    position, feature, value[, label]``; null values read as 0.0 (NaN too
    with ``nan_as_zero``, as the model inputs read it)."""
    def value(c: str):
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        return F.nanvl(v, F.lit(0.0)) if nan_as_zero else v

    items = F.array(
        *[F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"), value(c).alias("value")) for i, c in enumerate(columns)]
    )
    out = df.select(key, *([value(label).alias("label")] if label else []), F.explode(items).alias("_it"))
    cols = [key, F.col("_it.position").cast("int").alias("position"), F.col("_it.feature").alias("feature"), F.col("_it.value").alias("value")]
    if label:
        cols.append("label")
    return out.select(*cols)


def positional_long_form(df: DataFrame, key: str) -> DataFrame:
    """Vectors by position: the last column of ``df`` (other than ``key``)
    is the label, the others are the features at positions 0, 1, ...

    Every such column must be numeric; text or dates raise ``TypeError``.
    Returns ``key, position, value, label``, null read as 0.0.
    """
    cols = [f for f in df.schema.fields if f.name != key]
    bad = [f.name for f in cols if not isinstance(f.dataType, NUMERIC_TYPES)]
    if bad:
        raise TypeError(f"non-numeric columns in a positional projection: {bad}")
    if len(cols) < 2:
        raise ValueError("need at least one feature column and a label column")
    *features, label = [f.name for f in cols]
    out = numeric_long_form(df, key, features, label)
    return out.select(key, "position", "value", "label")


def fit_encoder(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], features_col: str = "features") -> PipelineModel:
    return mixed_feature_pipeline(categorical, numeric, features_col).fit(train)


def vectorize_numeric(df: DataFrame, columns: Sequence[str], label: str, features_col: str = "features") -> DataFrame:
    """The training set of numeric ``columns``: ``features`` (columns in the
    given order, null and NaN as 0) and ``label`` as double."""
    return fill_and_assemble(df, columns, features_col).select(features_col, F.col(label).cast("double").alias("label"))


def vectorize_positional(df: DataFrame, features_col: str = "features") -> DataFrame:
    """The training set by position: the last column is the label and all
    others (numeric only; text or dates raise ``TypeError``) the features."""
    bad = [f.name for f in df.schema.fields if not isinstance(f.dataType, NUMERIC_TYPES)]
    if bad:
        raise TypeError(f"non-numeric columns in a positional projection: {bad}")
    *feats, label = df.columns
    return vectorize_numeric(df, feats, label, features_col)


def index_label(df: DataFrame, label: str, positive: str | None = None, out: str = "label") -> DataFrame:
    """Adds a 0.0/1.0 ``out`` column: 1.0 for ``positive`` when it is given
    (the event class stays 1 however rare), otherwise by frequency (the
    most frequent value is 0.0, ties by value). Rows with a null label get
    null."""
    if positive is not None:
        return df.withColumn(out, F.when(F.col(label).isNull(), None).when(F.col(label) == positive, 1.0).otherwise(0.0))
    codes = label_index_map(df, label, "").select(F.col("value").alias("_v"), F.col("freq_label").alias(out))
    return df.join(F.broadcast(codes), df[label] == codes["_v"], "left").drop("_v")
