"""Column cleaning: dates, placeholders, recodes, flags and lenient casts.

Every function takes a DataFrame and returns a DataFrame with the same rows,
changing the named columns in place through a single ``withColumns`` call, so
each operator adds one projection however many columns it touches. Column
names are resolved case-insensitively because the source files spell the same
column in several cases. All casts are lenient (``try_*``) so that the jobs
give the same answer whether or not the session runs in ANSI mode.

Rules that touch many columns (placeholders, recodes, flags) are compiled
into one SQL ``CASE`` expression per column: a single call into the JVM per
column, where building the same expression from Column objects costs one call
per literal and made plan construction for a 60-column table take seconds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.session import resolve, resolve_all, resolve_present


def sql_name(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str | None) -> str:
    """A string literal (or a typed NULL) for a SQL expression."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _null_if_in(name: str, values) -> str:
    listed = ", ".join(sql_text(v) for v in values)
    return f"CASE WHEN {sql_name(name)} IN ({listed}) THEN NULL ELSE {sql_name(name)} END"


def strict_date_regex(fmt: str) -> str:
    """Regex that accepts exactly the digit layout of a numeric date pattern.

    ``MM/dd/yyyy`` becomes ``^[0-9]{2}/[0-9]{2}/[0-9]{4}$``: unpadded, ISO or
    padded-with-spaces text is rejected before the calendar check.
    """
    parts = []
    for run in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", fmt):
        text = run.group(0)
        parts.append(f"[0-9]{{{len(text)}}}" if text[0].isalpha() else re.escape(text))
    return "^" + "".join(parts) + "$"


def strict_date(c: Column, fmt: str = "MM/dd/yyyy") -> Column:
    """Text to date when it has exactly the layout of ``fmt`` and is a real calendar date."""
    return F.when(c.rlike(strict_date_regex(fmt)), F.try_to_date(c, fmt))


def parse_date(df: DataFrame, col: str, fmt: str = "MM/dd/yyyy") -> DataFrame:
    """Turn a text column into a date in place; malformed text and NULL become NULL.

    A column that is already a date is left as it is, so cleaning can be
    applied to its own output.
    """
    name = resolve(df, col)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return df
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return df.withColumn(name, F.to_date(F.col(name)))
    return df.withColumn(name, strict_date(F.col(name).cast("string"), fmt))


def _spells_nan(tokens: Iterable[str]) -> bool:
    return any(t.lower() == "nan" for t in tokens)


def nullify_sentinels(df: DataFrame, tokens: Iterable[str], exclude: Iterable[str] = ()) -> DataFrame:
    """Turn placeholder tokens into NULL in every column but the excluded ones.

    The match is on the whole value, exact in case and spaces. Only text columns
    can hold a token; when a token spells NaN, floating-point NaN also becomes
    NULL. Other types pass through untouched.
    """
    tokens = tuple(tokens)
    skip = {c.lower() for c in exclude}
    nan_too = _spells_nan(tokens)
    changes = {}
    for field in df.schema.fields:
        if field.name.lower() in skip:
            continue
        if isinstance(field.dataType, T.StringType):
            changes[field.name] = F.expr(_null_if_in(field.name, tokens))
        elif nan_too and isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            q = sql_name(field.name)
            changes[field.name] = F.expr(f"CASE WHEN isnan({q}) THEN NULL ELSE {q} END")
    return df.withColumns(changes) if changes else df


def nullify_values(df: DataFrame, codes: Mapping[str, Iterable[str]]) -> DataFrame:
    """Turn listed codes into NULL in the chosen columns only, e.g. invalid age groups."""
    changes = {}
    for col, values in codes.items():
        name = resolve(df, col)
        changes[name] = F.expr(_null_if_in(name, tuple(values)))
    return df.withColumns(changes)


def recode_sql(name: str, mapping: Mapping[str, str | None]) -> str:
    """One CASE expression mapping whole values; unmapped values pass through.

    Every key is compared with the original value, so mappings never chain.
    """
    if not mapping:
        return sql_name(name)
    whens = " ".join(f"WHEN {sql_text(k)} THEN {sql_text(v)}" for k, v in mapping.items())
    return f"CASE {sql_name(name)} {whens} ELSE {sql_name(name)} END"


def recode(df: DataFrame, cols: Iterable[str], mapping: Mapping[str, str | None]) -> DataFrame:
    """Apply a value mapping to several columns in one projection (race, sex, borough)."""
    names = resolve_all(df, cols)
    return df.withColumns({n: F.expr(recode_sql(n, mapping)) for n in names})


def flag_sql(name: str) -> str:
    """``Y`` is 1; ``N`` or NULL is 0; anything else is NULL."""
    q = sql_name(name)
    return f"CAST(CASE WHEN {q} = 'Y' THEN 1 WHEN {q} IS NULL OR {q} = 'N' THEN 0 END AS INT)"


def normalize_flags(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn yes/no text into 1/0 over many columns; unknown spellings become NULL.

    Columns that are already integers are left as they are, so the operator can
    run on its own output.
    """
    names = resolve_present(df, cols)
    schema = df.schema
    changes = {n: F.expr(flag_sql(n)) for n in names if isinstance(schema[n].dataType, T.StringType)}
    return df.withColumns(changes) if changes else df


def indicator(c: Column, positive: str = "Y") -> Column:
    """1 when the value equals ``positive``, else 0 (NULL included)."""
    return c.eqNullSafe(positive).cast("int")


def encode_indicator(df: DataFrame, cols: Iterable[str], positive: str = "Y") -> DataFrame:
    names = resolve_all(df, cols)
    return df.withColumns({n: indicator(F.col(n), positive) for n in names})


def lenient_int(c: Column) -> Column:
    """Text read as a number and truncated toward zero; junk, NaN and overflow become NULL."""
    as_double = c.cast("string").try_cast("double")
    return F.when(~F.isnan(as_double), as_double.try_cast("int"))


def cast_integer(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    names = resolve_all(df, cols)
    return df.withColumns({n: lenient_int(F.col(n)) for n in names})
