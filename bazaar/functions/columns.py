"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL = "decimal(18,2)"
MONEY = "decimal(12,2)"

# Characters that JavaScript's String.trim strips and the marketplace treats as padding.
WHITESPACE = " \t\r\n"

# Default as-of instant for reports that look back from "now".
DEFAULT_AS_OF = "2025-12-01 00:00:00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip spaces, tabs, CR and LF from both ends."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def email_key(c: str | Column) -> Column:
    """Normalised email: padding removed, lower case; empty becomes NULL."""
    k = F.lower(trim_ws(c))
    return F.when(k != "", k)


def total(c: str | Column) -> Column:
    """Money sums and derived amounts are decimal(18,2)."""
    return col(c).cast(TOTAL)


def zero_total() -> Column:
    return F.lit(0).cast(TOTAL)


def sum_total(c: Column) -> Column:
    """Sum of money that is 0 rather than NULL over no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def count_where(cond: Column) -> Column:
    return F.count_if(cond)


def nonzero(c: str | Column) -> Column:
    """NULL when the value is NULL or 0 (the marketplace's "unlimited" or "default")."""
    return F.when(col(c) != 0, col(c))


def as_of_ts(as_of: str | None) -> Column:
    return F.to_timestamp(F.lit(as_of or DEFAULT_AS_OF))


def loyalty_tier(points: str | Column) -> Column:
    """Loyalty tier for a points balance; thresholds 2000, 1000 and 500 points."""
    p = col(points)
    return (
        F.when(p >= 2000, "Elite")
        .when(p >= 1000, "Insider")
        .when(p >= 500, "Local")
        .otherwise("Explorer")
    )


def sorted_pair_id(prefix: str, a: str | Column, b: str | Column) -> Column:
    """`prefix_x_y` with the two ids as decimal strings sorted as strings."""
    sa, sb = col(a).cast("string"), col(b).cast("string")
    return F.concat(F.lit(prefix + "_"), F.least(sa, sb), F.lit("_"), F.greatest(sa, sb))


def first_by_order(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under `order` (ascending).

    An aggregate (`min_by` over the row) rather than a ranking window: it is
    reduced map-side, so a key that holds a large share of the rows is never
    gathered into one task.
    """
    rest = [c for c in df.columns if c not in keys]
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_first"))
    return first.select(*keys, "_first.*")


# ---------------------------------------------------------------- JSON bodies
# Request bodies are parsed once into a VARIANT column; fields are read from it
# with typed accessors that return NULL instead of failing.

NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def parse_body(body: str | Column) -> Column:
    """VARIANT of a JSON object body; NULL when the text is not one JSON object."""
    text = col(body)
    v = F.try_parse_json(text)
    # The parser stops after the first value; text that follows it breaks one of these two frames.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(F.schema_of_variant(v).startswith("OBJECT") & alone, v)


def jfield(v: str | Column, key: str) -> Column:
    return F.try_variant_get(col(v), f"$.{key}", "variant")


def jtype(v: str | Column, key: str) -> Column:
    return F.schema_of_variant(jfield(v, key))


def jstr(v: str | Column, key: str) -> Column:
    """A string field as sent; numbers come back as their text."""
    return F.try_variant_get(col(v), f"$.{key}", "string")


def jtext(v: str | Column, key: str) -> Column:
    """A field only when it is a JSON string."""
    return F.when(jtype(v, key) == "STRING", jstr(v, key))


def jnumber(v: str | Column, key: str) -> Column:
    """A numeric field as decimal(38,9); NULL when absent or not a JSON number."""
    return F.when(jtype(v, key).rlike(NUMERIC_VARIANT), F.try_variant_get(col(v), f"$.{key}", "decimal(38,9)"))


def jlong(v: str | Column, key: str) -> Column:
    """A whole-number field as bigint; NULL when absent, fractional or not a number."""
    n = jnumber(v, key)
    return F.when(n == F.floor(n), n.cast("bigint"))


def jint(v: str | Column, key: str) -> Column:
    n = jnumber(v, key)
    return F.when((n == F.floor(n)) & (F.abs(n) < 2147483648), n.cast("int"))


def jbool(v: str | Column, key: str) -> Column:
    return F.when(jtype(v, key) == "BOOLEAN", F.try_variant_get(col(v), f"$.{key}", "boolean"))


def jdate(v: str | Column, key: str) -> Column:
    """An ISO date string field as a date; NULL when it is not one."""
    return F.try_to_date(jtext(v, key), "yyyy-MM-dd")
