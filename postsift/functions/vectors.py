"""Vector text parsing and cosine arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal number: optional sign, digits, optional fraction and exponent.
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def vector_pattern(dim: int) -> str:
    """``[`` then exactly ``dim`` numbers separated by commas with optional spaces, then ``]``."""
    return rf"^\[\s*{NUMBER}(\s*,\s*{NUMBER}){{{dim - 1}}}\s*\]\z"


def vector_reason(text: Column, dim: int) -> Column:
    """Why a vector text cannot be used, or NULL when it is valid."""
    stripped = F.regexp_replace(text, r"\s+", "")
    return (
        F.when(text.isNull(), "null")
        .when(text.rlike(vector_pattern(dim)), F.lit(None).cast("string"))
        .when(stripped == "[]", "empty")
        .when(stripped.startswith("{"), "braces")
        .when(stripped.rlike(rf"^\[{NUMBER}(,{NUMBER})*\]\z"), "wrong_length")
        .otherwise("unparsable")
    )


def parse_vector(text: Column) -> Column:
    """The numbers of a valid vector text as ``array<float>``."""
    inner = F.regexp_replace(text, r"[\[\]\s]", "")
    return F.transform(F.split(inner, ","), lambda x: x.try_cast("float"))


def norm(vec: Column) -> Column:
    """Euclidean length in double precision."""
    return F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))
