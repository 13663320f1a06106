"""Encoding, scaling and feature selection fitted on train rows.

Code books and scaler statistics are small by construction (at most 16
levels per text feature; one row per numeric feature), so they are collected
to build column expressions; the rows themselves never leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_FEATURES = ("primary_use", "coverage_level", "make", "model", "variant")
ORDINAL_TEXT = ("primary_use", "gender", "coverage_level", "make", "model", "variant")
NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.BooleanType)


def _long_text(rows: DataFrame, cols: Sequence[str], null_as: str | None = None) -> DataFrame:
    def value(c: str):
        v = F.col(c).cast("string")
        return F.coalesce(v, F.lit(null_as)) if null_as is not None else v

    return rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("source_column"), value(c).alias("level")) for c in cols])).alias("_t")
    ).select("_t.source_column", "_t.level")


def ordinal_encode(rows: DataFrame, cols: Sequence[str] = ORDINAL_TEXT, max_levels: int = 10) -> DataFrame:
    """Alphabetical codes for text columns with at most ``max_levels`` values (null -> 'unknown')."""
    levels = _long_text(rows, cols, null_as="unknown").distinct()
    counts = levels.groupBy("source_column").agg(F.count(F.lit(1)).alias("_k"))
    kept = levels.join(counts.filter(F.col("_k") <= max_levels), "source_column")
    w = Window.partitionBy("source_column").orderBy("level")
    return kept.select("source_column", "level", (F.row_number().over(w) - 1).cast("int").alias("code"))


def one_hot_book(train: DataFrame, cols: Sequence[str] = TEXT_FEATURES, max_levels: int = 16) -> DataFrame:
    """Code book fitted on train rows: one dummy per level of each narrow text feature."""
    long = _long_text(train, cols).filter(F.col("level").isNotNull())
    per_level = long.groupBy("source_column", "level").agg(F.count(F.lit(1)).cast("long").alias("train_rows"))
    widths = per_level.groupBy("source_column").agg(F.count(F.lit(1)).alias("_k"))
    kept = per_level.join(widths.filter(F.col("_k") <= max_levels), "source_column").drop("_k")
    return kept.select("source_column", "level",
                       F.concat(F.col("source_column"), F.lit("_"), F.col("level")).alias("dummy_name"),
                       "train_rows")


def book_entries(book: DataFrame, cols: Sequence[str]) -> list[tuple[str, str, str]]:
    """(column, level, dummy) in column order then level order; bounded by the level cap."""
    order = {c: i for i, c in enumerate(cols)}
    rows = book.select("source_column", "level", "dummy_name").collect()
    return sorted(((r[0], r[1], r[2]) for r in rows), key=lambda t: (order.get(t[0], 99), t[1]))


def dummy_column(i: int) -> str:
    """Column holding dummy ``i``; dummy names may differ only by case, columns may not."""
    return f"_onehot_{i}"


def apply_one_hot(rows: DataFrame, entries: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Dummy = 1 when the value equals the level; null or unseen values give zeros."""
    return rows.withColumns({dummy_column(i): F.when(F.col(c) == F.lit(lvl), 1.0).otherwise(0.0)
                             for i, (c, lvl, _) in enumerate(entries)})


def model_inputs(numeric: Sequence[str], entries: Sequence[tuple[str, str, str]]) -> tuple[list, list]:
    """(column names, display names) of the model features: numeric, then dummies."""
    cols = list(numeric) + [dummy_column(i) for i in range(len(entries))]
    names = list(numeric) + [d for _, _, d in entries]
    return cols, names


def numeric_features(rows: DataFrame, excluded: Sequence[str]) -> list[str]:
    return [f.name for f in rows.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in excluded]


@dataclass(frozen=True)
class Scaler:
    """Train-fitted fill, mean and standard deviation per feature, in feature order."""
    features: tuple
    fill: tuple
    mean: tuple
    std_used: tuple
    names: tuple = ()

    @property
    def display(self) -> tuple:
        return self.names or self.features

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(f, i, self.fill[i], self.mean[i], self.std_used[i]) for i, f in enumerate(self.display)],
            "feature string, position int, fill double, mean double, std_used double")

    def transform(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        cols = [((F.coalesce(F.col(f).cast("double"), F.lit(self.fill[i])) - F.lit(self.mean[i]))
                 / F.lit(self.std_used[i])).alias(f) for i, f in enumerate(self.features)]
        return rows.select(*keep, *cols)

    def to_json(self) -> dict:
        return {"features": list(self.features), "fill": list(self.fill), "mean": list(self.mean),
                "std_used": list(self.std_used), "names": list(self.display)}

    @staticmethod
    def from_json(d: dict) -> "Scaler":
        return Scaler(tuple(d["features"]), tuple(d["fill"]), tuple(d["mean"]), tuple(d["std_used"]),
                      tuple(d.get("names", ())))


def fit_scaler(train: DataFrame, features: Sequence[str], names: Sequence[str] = ()) -> Scaler:
    """Fill = mean of non-null train values (0 if none); then mean and population std."""
    fills = train.agg(*[F.coalesce(F.avg(F.col(f).cast("double")), F.lit(0.0)).alias(f) for f in features]).first()
    filled = [F.coalesce(F.col(f).cast("double"), F.lit(float(fills[f]))) for f in features]
    stats = train.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(filled)],
                      *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(filled)]).first()
    means, stds = [], []
    for i, _ in enumerate(features):
        means.append(float(stats[f"m_{i}"]) if stats[f"m_{i}"] is not None else 0.0)
        s = stats[f"s_{i}"]
        stds.append(1.0 if s is None or s == 0 else float(s))
    return Scaler(tuple(features), tuple(float(fills[f]) for f in features), tuple(means), tuple(stds),
                  tuple(names))


def anova_f(train: DataFrame, features: Sequence[str], label: str = "label") -> list[float]:
    """One-way ANOVA F of each feature between the two label classes (undefined -> 0)."""
    y = F.col(label) == 1
    aggs = [F.count_if(y).alias("n1"), F.count_if(~y).alias("n0")]
    for i, f in enumerate(features):
        aggs += [F.avg(F.when(y, F.col(f))).alias(f"m1_{i}"), F.avg(F.when(~y, F.col(f))).alias(f"m0_{i}"),
                 F.var_pop(F.when(y, F.col(f))).alias(f"v1_{i}"), F.var_pop(F.when(~y, F.col(f))).alias(f"v0_{i}")]
    r = train.agg(*aggs).first()
    n1, n0 = r["n1"], r["n0"]
    n = n1 + n0
    out = []
    for i, _ in enumerate(features):
        if n1 == 0 or n0 == 0 or n <= 2:
            out.append(0.0)
            continue
        m1, m0, v1, v0 = r[f"m1_{i}"], r[f"m0_{i}"], r[f"v1_{i}"], r[f"v0_{i}"]
        m = (n1 * m1 + n0 * m0) / n
        ssb = n1 * (m1 - m) ** 2 + n0 * (m0 - m) ** 2
        ssw = n1 * v1 + n0 * v0
        out.append(0.0 if ssw <= 0 else float(ssb / (ssw / (n - 2))))
    return out


def select_top(features: Sequence[str], scores: Sequence[float], k: int, enabled: bool = True) -> list[bool]:
    """Top ``min(k, p)`` by score, ties to the lower position; all when disabled."""
    if not enabled:
        return [True] * len(features)
    order = sorted(range(len(features)), key=lambda i: (-scores[i], i))
    chosen = set(order[:min(k, len(features))])
    return [i in chosen for i in range(len(features))]
