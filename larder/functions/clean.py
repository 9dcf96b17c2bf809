"""Cleaning rules as Column expressions.

A delivered field is read through a *field reader*: ``VariantFields`` reads
it from the bronze ``raw`` value, ``TypedFields`` from the delivered columns
themselves.  Both give the same cleaned value for the same delivered value,
so silver (from bronze) and the fact and reports (straight from the stage)
agree row for row.  All rules are built-in functions and stay inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, NumericType, StringType

# A number written as text: optional sign, digits, optional fraction and
# exponent, nothing around it.  Any other text in a numeric field fails the
# strict cast.
NUMBER_TEXT = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"

# Accepted date layouts, tried in this order:
#   year-month-day with a 4-digit year, optionally followed by a blank or T
#   and a time (the date is kept as written);
#   month/day/4-digit year;
#   day-three-letter month-year, month name in any case.
ISO_DATE = r"^(\d{4}-\d{1,2}-\d{1,2})([ T]\d{1,2}:\d{2}.*)?\z"
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}\z"
DAY_MONTH_NAME_DATE = r"^\d{1,2}-[A-Za-z]{3}-\d{4}\z"

NOT_AVAILABLE = "N/A"


def lenient_date(text: Column) -> Column:
    """Read a date from text in one of the accepted layouts, else NULL.

    Dates that do not exist (2024-02-30), all-digit strings, empty text and
    anything else give NULL.  Nothing is trimmed.
    """
    # The three layouts cannot match the same text, so the ISO date part is
    # extracted once ('' when the text has another shape) and the other
    # layouts are tried only when it is empty.
    iso_text = F.regexp_extract(text, ISO_DATE, 1)
    return (
        F.when(iso_text != "", F.try_to_date(iso_text, "yyyy-M-d"))
        .when(text.rlike(US_DATE), F.try_to_date(text, "M/d/yyyy"))
        .when(text.rlike(DAY_MONTH_NAME_DATE), F.try_to_date(F.initcap(text), "d-MMM-yyyy"))
    )


def date_key(date: Column) -> Column:
    """yyyymmdd as a whole number, NULL for a NULL date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("bigint")


def upper_text(c: Column) -> Column:
    """Upper-case with full Unicode mapping (ß becomes SS); no trimming."""
    return F.upper(c)


def fill_text(c: Column) -> Column:
    """NULL becomes 'N/A'; empty text stays empty."""
    return F.coalesce(c, F.lit(NOT_AVAILABLE))


def fill_number(c: Column, type_name: str = "double") -> Column:
    """NULL becomes 0 of the given type."""
    return F.coalesce(c, F.lit(0).cast(type_name))


def _not_a_number(field: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"strict cast failed for field {field}: "), text))


class VariantFields:
    """Reads delivered fields from a bronze ``raw`` variant, by exact name.

    ``texts`` maps fields to columns already holding their text, so a field
    read by several rules is extracted from the variant only once.
    """

    def __init__(self, raw: Column | str = "raw", texts: dict[str, Column] | None = None):
        self.raw = F.col(raw) if isinstance(raw, str) else raw
        self.texts = texts or {}

    def _path(self, field: str) -> str:
        return f"$['{field}']"

    def text(self, field: str) -> Column:
        if field in self.texts:
            return self.texts[field]
        return F.variant_get(self.raw, self._path(field), "string")

    def rejected(self, field: str) -> Column:
        """True where the field holds text that is not a number."""
        text = self.text(field)
        is_text = F.schema_of_variant(F.variant_get(self.raw, self._path(field), "variant")) == F.lit("STRING")
        return F.coalesce(text.isNotNull() & ~text.rlike(NUMBER_TEXT) & is_text, F.lit(False))

    def double(self, field: str) -> Column:
        return F.when(self.rejected(field), _not_a_number(field, self.text(field)).cast("double")).otherwise(
            F.variant_get(self.raw, self._path(field), "double")
        )

    def integer(self, field: str) -> Column:
        return F.when(self.rejected(field), _not_a_number(field, self.text(field)).cast("bigint")).otherwise(
            F.variant_get(self.raw, self._path(field), "decimal(38,0)").cast("bigint")
        )


class TypedFields:
    """Reads delivered fields from a DataFrame's own typed columns.

    A field the DataFrame lacks reads as NULL, as an absent field would.
    """

    def __init__(self, df: DataFrame):
        self.types: dict[str, DataType] = {f.name: f.dataType for f in df.schema.fields}

    def _col(self, field: str) -> Column:
        return F.col(f"`{field}`")

    def text(self, field: str) -> Column:
        if field not in self.types:
            return F.lit(None).cast("string")
        return self._col(field).cast("string")

    def rejected(self, field: str) -> Column:
        if not isinstance(self.types.get(field), StringType):
            return F.lit(False)
        c = self._col(field)
        return F.coalesce(c.isNotNull() & ~c.rlike(NUMBER_TEXT), F.lit(False))

    def double(self, field: str) -> Column:
        t = self.types.get(field)
        if t is None:
            return F.lit(None).cast("double")
        c = self._col(field)
        if isinstance(t, StringType):
            return F.when(self.rejected(field), _not_a_number(field, c).cast("double")).otherwise(c.cast("double"))
        return c.cast("double")

    def integer(self, field: str) -> Column:
        t = self.types.get(field)
        if t is None:
            return F.lit(None).cast("bigint")
        c = self._col(field)
        if isinstance(t, IntegralType):
            return c.cast("bigint")
        if isinstance(t, (FractionalType, NumericType)):
            return c.cast("decimal(38,0)").cast("bigint")
        return F.when(self.rejected(field), _not_a_number(field, c).cast("bigint")).otherwise(
            c.cast("decimal(38,0)").cast("bigint")
        )


def clean_field(fields, name: str, rule: str) -> Column:
    """Apply one cleaning rule to one delivered field."""
    if rule == "upper":
        return fill_text(upper_text(fields.text(name)))
    if rule == "text":
        return fill_text(fields.text(name))
    if rule == "double":
        return fill_number(fields.double(name), "double")
    if rule == "integer":
        return fill_number(fields.integer(name), "bigint")
    if rule == "date":
        return lenient_date(fields.text(name))
    raise ValueError(f"unknown cleaning rule {rule!r}")


def clean_columns(fields, entity) -> list[Column]:
    """All of an entity's cleaned fields, in declared order."""
    return [clean_field(fields, name, rule).alias(name) for name, rule in entity.fields]
