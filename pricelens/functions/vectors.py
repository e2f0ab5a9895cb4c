"""Feature vectors as ``array<double>``: text rendering, parsing and dot products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_to_text(features: Column | str) -> Column:
    """Comma-joined values; each parses back to exactly the same double.

    A null vector gives ''. Spark renders doubles with the shortest text that
    round-trips (``1.0E-5`` style for small magnitudes).
    """
    v = _col(features)
    return F.coalesce(F.array_join(F.transform(v, lambda x: x.cast("string")), ","), F.lit(""))


# A decimal or scientific literal, or NaN / Infinity as Spark renders them.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|Infinity)$"


def _number(tok: Column) -> Column:
    return F.when(tok.rlike(NUMBER_PATTERN), tok.try_cast("double"))


def text_to_vector(text: Column | str, mode: str = "strict") -> Column:
    """Parse comma-joined numbers back to ``array<double>``.

    ``strict`` fails the job on a token that is not a number (training);
    ``lenient`` puts 0.0 in its place (scoring). Empty text gives [].
    """
    if mode not in ("strict", "lenient"):
        raise ValueError(f"mode must be 'strict' or 'lenient', not {mode!r}")
    t = _col(text)
    tokens = F.split(t, ",")
    if mode == "strict":
        parsed = F.transform(
            tokens,
            lambda tok: F.when(
                _number(tok).isNull(),
                F.raise_error(F.concat(F.lit("not a number in feature text: "), F.coalesce(tok, F.lit("")))),
            ).otherwise(_number(tok)),
        )
    else:
        parsed = F.transform(tokens, lambda tok: F.coalesce(_number(tok), F.lit(0.0)))
    return F.when(t == "", F.array().cast("array<double>")).otherwise(parsed)


def dot_with(features: Column | str, weights: Sequence[float] | Column) -> Column:
    """``w[0] + sum(w[j] * features[j-1])`` with the weights as literals, or from a column of arrays.

    Runs as a JVM higher-order function, so no Python is involved per row.
    """
    if isinstance(weights, Column):
        of_features = F.slice(weights, F.lit(2), F.size(weights) - 1)
        return F.aggregate(F.zip_with(_col(features), of_features, lambda a, b: a * b), weights[0], lambda acc, x: acc + x)
    w = [float(x) for x in weights]
    v = _col(features)
    if len(w) == 1:
        return F.lit(w[0])
    coef = F.array(*[F.lit(x) for x in w[1:]])
    products = F.zip_with(v, coef, lambda a, b: a * b)
    return F.aggregate(products, F.lit(w[0]), lambda acc, x: acc + x)
