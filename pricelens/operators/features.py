"""Feature engineering: title specs, imputation, encoding, assembly, scaling.

Each learned step is split into ``fit`` (a few aggregates whose results are
small: four medians, the label lists, one mean and deviation per slot) and a
``transform`` that applies the fitted values as literals inside ordinary
column expressions, so applying the features is a narrow, code-generated
projection with no join and no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.scores import camera_score, condition_score, price_per_gb
from pricelens.functions.title import (
    brand_of,
    camera_mp_of,
    ram_gb_of,
    screen_inches_of,
    storage_gb_of,
)
from pricelens.operators.quantiles import exact_quantiles

SPEC_COLUMNS = ("storage_gb", "ram_gb", "camera_mp", "screen_inches")
NUMERIC_FEATURES = (
    "storage_gb",
    "ram_gb",
    "camera_mp",
    "screen_inches",
    "price_per_gb",
    "camera_score",
    "condition_score",
)
# price_per_gb is computed from the listing price, so it carries the label
# into the features; it is in the default list, and this list leaves it out.
NUMERIC_FEATURES_WITHOUT_PRICE = tuple(c for c in NUMERIC_FEATURES if c != "price_per_gb")
CATEGORICAL_COLUMNS = ("brand", "condition")


def with_title_specs(df: DataFrame, accept_inch: bool = False) -> DataFrame:
    """Add brand and the four raw (un-imputed) specification columns."""
    t = F.col("title")
    return df.withColumns(
        {
            "brand": brand_of(t),
            "storage_gb": storage_gb_of(t),
            "ram_gb": ram_gb_of(t),
            "camera_mp": camera_mp_of(t),
            "screen_inches": screen_inches_of(t, accept_inch=accept_inch),
        }
    )


# ---------------------------------------------------------------- imputation


def _spec_long(df: DataFrame, columns) -> DataFrame:
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) as (column, value)")


def median_table(
    df: DataFrame, columns=SPEC_COLUMNS, approximate: bool = False, accuracy: int = 100
) -> DataFrame:
    """One row per column: ``column``, ``median``, ``filled`` (nulls to replace).

    The exact median is the lower median (rank ceil(m/2) of the m non-null
    values), always an observed value. ``approximate`` uses Spark's
    ``percentile_approx`` with rank error 1/``accuracy``.
    """
    long = _spec_long(df, columns)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).selectExpr(
        f"stack({len(columns)}, " + ", ".join(f"'{c}', `{c}`" for c in columns) + ") as (column, filled)"
    )
    if approximate:
        med = long.where(F.col("value").isNotNull()).groupBy("column").agg(
            F.percentile_approx("value", 0.5, accuracy).cast("double").alias("median")
        )
    else:
        med = exact_quantiles(long, "value", [0.5], ["median"], keys=["column"], interpolation="lower").select(
            "column", "median"
        )
    return nulls.join(med, "column", "left").select("column", "median", "filled")


def fit_medians(
    df: DataFrame,
    columns=SPEC_COLUMNS,
    approximate: bool = False,
    fallback: dict[str, float] | None = None,
) -> dict[str, float]:
    """Medians per spec column; an all-null column fails unless a fallback is given."""
    rows = {r["column"]: r["median"] for r in median_table(df, columns, approximate).collect()}
    out = {}
    for c in columns:
        m = rows.get(c)
        if m is None:
            if fallback and c in fallback:
                m = float(fallback[c])
            else:
                raise ValueError(f"cannot impute column {c!r}: it has no non-null value")
        out[c] = float(m)
    return out


def impute(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in medians.items()})


# Alternative derived features described for the model in its documentation:
# a log-scaled camera score and graded condition codes (new 5, refurbished 3,
# used 1). Off by default; the defaults above are what the model is fitted on.
LOG_CAMERA = "log1p"
GRADED_CONDITION_SCORES = (("New", 5.0), ("Refurbished", 3.0), ("Used", 1.0))


def with_derived(df: DataFrame, camera: str = "linear", condition_scores=None) -> DataFrame:
    """price_per_gb, camera_score and condition_score on imputed specs.

    ``camera='log1p'`` uses log(camera_mp + 1) for the camera score, and
    ``condition_scores`` replaces the label scores (for example
    ``GRADED_CONDITION_SCORES``, with 0.0 for anything else).
    """
    if camera == LOG_CAMERA:
        cam = F.log1p(F.greatest(F.col("camera_mp").cast("double"), F.lit(0.0)))
    elif camera == "linear":
        cam = camera_score("camera_mp")
    else:
        raise ValueError(f"camera must be 'linear' or {LOG_CAMERA!r}")
    cond = (
        condition_score("condition")
        if condition_scores is None
        else condition_score("condition", condition_scores, default=0.0)
    )
    return df.withColumns(
        {"price_per_gb": price_per_gb("price", "storage_gb"), "camera_score": cam, "condition_score": cond}
    )


# ------------------------------------------------------------------ encoding


def category_index(df: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Label numbering per column: most frequent first, ties by label.

    Output ``column, label, idx, rows``; null labels get idx k (the number of
    real labels). Only distinct labels are ranked, so the window is small.
    """
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {pairs}) as (column, label)")
    counts = long.groupBy("column", "label").agg(F.count(F.lit(1)).alias("rows"))
    real = F.col("label").isNotNull()
    order = Window.partitionBy("column").orderBy(
        F.when(real, 0).otherwise(1), F.col("rows").desc(), F.col("label").asc()
    )
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int")).select(
        "column", "label", "idx", "rows"
    )


def fit_labels(df: DataFrame, columns=CATEGORICAL_COLUMNS, with_counts: bool = False):
    """Real labels per column in index order (and their row counts).

    The lists are part of the model: a feature vector has a slot for each label.
    """
    rows = category_index(df, columns).where(F.col("label").isNotNull()).collect()
    found: dict[str, list[tuple[int, str, int]]] = {c: [] for c in columns}
    for r in rows:
        found[r["column"]].append((r["idx"], r["label"], int(r["rows"])))
    labels, counts = {}, {}
    for c in columns:
        ordered = sorted(found[c])
        labels[c] = [label for _, label, _ in ordered]
        counts[c] = [n for _, _, n in ordered]
    return (labels, counts) if with_counts else labels


def one_hot(col: str, labels: list[str]):
    """k slots for k labels; a null or unseen label is all zeros."""
    if not labels:
        return F.array().cast("array<double>")
    place = F.array_position(F.lit(labels), F.col(col)) - 1
    return F.transform(F.sequence(F.lit(0), F.lit(len(labels) - 1)), lambda i: F.when(i == place, 1.0).otherwise(0.0))


# --------------------------------------------------------- assembly, scaling


def assemble(
    df: DataFrame, labels: dict[str, list[str]], out: str = "features_raw", numeric=NUMERIC_FEATURES
) -> DataFrame:
    """The numeric features (seven by default), then brand slots, then
    condition slots.

    A null in any slot fails the job rather than training on a hole.
    """
    slots = [F.col(c).cast("double") for c in numeric]
    vec = F.concat(F.array(*slots), one_hot("brand", labels["brand"]), one_hot("condition", labels["condition"]))
    failure = F.raise_error(F.concat(F.lit("null feature for item "), F.coalesce(F.col("item_id"), F.lit("?"))))
    # The vector is built once per row and then checked (not built twice).
    checked = F.transform(
        F.array(vec), lambda v: F.when(F.exists(v, lambda x: x.isNull()), failure).otherwise(v)
    )[0]
    return df.withColumn(out, checked)


def slot_names(labels: dict[str, list[str]], numeric=NUMERIC_FEATURES) -> list[str]:
    return (
        list(numeric)
        + [f"brand={b}" for b in labels["brand"]]
        + [f"condition={c}" for c in labels["condition"]]
    )


def numeric_stats(df: DataFrame, columns=NUMERIC_FEATURES) -> tuple[int, list[float], list[float]]:
    """Row count, mean and sample deviation of each numeric feature column."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for j, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{j}"), F.stddev_samp(x).alias(f"s{j}")]
    row = df.agg(*aggs).first()
    means = [float(row[f"m{j}"]) if row[f"m{j}"] is not None else 0.0 for j in range(len(columns))]
    stds = [float(row[f"s{j}"]) if row[f"s{j}"] is not None else 0.0 for j in range(len(columns))]
    return int(row["_n"]), means, stds


def indicator_stats(count: int, n: int) -> tuple[float, float]:
    """Mean and sample deviation of a 0/1 slot with ``count`` ones in ``n`` rows."""
    if n == 0:
        return 0.0, 0.0
    mean = count / n
    if n < 2:
        return mean, 0.0
    return mean, math.sqrt(count * (n - count) / (n * (n - 1.0)))


def scale(df: DataFrame, means: list[float], stds: list[float], col: str = "features_raw", out: str = "features"):
    """``(x - mean) / sd`` per slot; a slot with zero deviation becomes 0."""
    m = F.array(*[F.lit(x) for x in means])
    s = F.array(*[F.lit(x) for x in stds])
    scaled = F.transform(
        F.col(col),
        lambda x, i: F.when(s[i] > 0, (x - m[i]) / s[i]).otherwise(F.lit(0.0)),
    )
    return df.withColumn(out, scaled)


@dataclass
class ListingFeatures:
    """Fitted feature state: everything needed to turn a listing into a vector."""

    medians: dict[str, float]
    labels: dict[str, list[str]]
    means: list[float] = field(default_factory=list)
    stds: list[float] = field(default_factory=list)
    camera: str = "linear"
    condition_scores: tuple | None = None
    numeric: tuple = NUMERIC_FEATURES

    @property
    def slots(self) -> list[str]:
        return slot_names(self.labels, self.numeric)

    @property
    def width(self) -> int:
        return len(self.slots)

    @classmethod
    def fit(
        cls,
        cleaned: DataFrame,
        approximate_medians: bool = False,
        camera: str = "linear",
        condition_scores: tuple | None = None,
        numeric: tuple = NUMERIC_FEATURES,
        median_fallback: dict[str, float] | None = None,
    ) -> ListingFeatures:
        """Fit on cleaned listings that already carry the title specs.

        Three small aggregates: the medians, the label counts, and the mean and
        deviation of the seven numeric features after imputation. One-hot slot
        statistics follow exactly from the label counts.
        """
        medians = fit_medians(cleaned, approximate=approximate_medians, fallback=median_fallback)
        labels, counts = fit_labels(cleaned, with_counts=True)
        state = cls(medians, labels, camera=camera, condition_scores=condition_scores, numeric=tuple(numeric))
        n, means, stds = numeric_stats(with_derived(impute(cleaned, medians), camera, condition_scores), numeric)
        for c in CATEGORICAL_COLUMNS:
            for k in counts[c]:
                m, s = indicator_stats(k, n)
                means.append(m)
                stds.append(s)
        state.means, state.stds = means, stds
        return state

    def unscaled(self, cleaned: DataFrame) -> DataFrame:
        derived = with_derived(impute(cleaned, self.medians), self.camera, self.condition_scores)
        return assemble(derived, self.labels, numeric=self.numeric)

    def transform(self, cleaned: DataFrame) -> DataFrame:
        return scale(self.unscaled(cleaned), self.means, self.stds)
