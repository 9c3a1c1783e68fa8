"""File formats that parse each line of a landing file into a typed row or a rejection reason.

Files are read as text and parsed with column expressions. Spark's CSV reader is unsuitable: it
supports only one null token, treats the first non-blank line as the header, and reports short
lines as corrupt.

``parse`` reads lines from ``line_text``, drops blank ones, and adds the schema's columns plus the
error columns ``column_name`` and ``reason``, which are null for valid lines.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    try_to_date,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions.documents import parse_document
from tillhouse.functions.parsing import (
    parse_decimal,
    parse_double,
    parse_timestamp,
    parse_bigint,
)
from tillhouse.functions.text import is_blank, trim_padding


@dataclass(frozen=True)
class CsvFormat:
    """Delimited text whose fields map to columns by position.

    By default, quotes are literal characters, missing fields are null and extra ones are dropped.
    With ``quote`` set, fields may be quoted, and a quote is escaped by doubling it. With
    ``strict_width``, lines with the wrong field count are rejected. Numbers may have a single
    ``currency_sign`` prefix, and ``day_first_timestamps`` also accepts ``dd-MM-yyyy`` dates as
    timestamps.
    """

    delimiter: str = ","
    header: bool = True
    trim: bool = True
    null_tokens: tuple[str, ...] = ("NULL", "null", "")
    date_format: str = "dd-MM-yyyy"
    quote: str | None = None
    strict_width: bool = False
    currency_sign: str | None = None
    day_first_timestamps: bool = False

    def forgiving(self) -> CsvFormat:
        """Return a lenient copy that tolerates common formatting issues in spreadsheet exports."""
        return replace(
            self, currency_sign=self.currency_sign or "$", day_first_timestamps=True
        )

    def split(self, line: Column | str) -> Column:
        """Split a line into fields, preserving padding and quotes."""
        delimiter = re.escape(self.delimiter)
        if self.quote is None:
            return F.split(line, delimiter)
        quote = re.escape(self.quote)
        quoted_field = rf" *+(?:{quote}[^{quote}]*+{quote})++ *+"
        terminated = concat(line, lit(self.delimiter))
        return regexp_extract_all(
            terminated, lit(rf"(?s)({quoted_field}|.*?){delimiter}"), 1
        )

    def content(self, field: Column) -> Column:
        """Return a field's value, trimmed and unquoted as configured."""
        text = trim_padding(field) if self.trim else field
        if self.quote is None:
            return text
        is_quoted = (
            text.startswith(self.quote) & text.endswith(self.quote) & (length(text) > 1)
        )
        unquoted = substr(text, lit(2), length(text) - 2)
        unescaped = F.replace(unquoted, lit(self.quote * 2), lit(self.quote))
        return when(is_quoted, unescaped).otherwise(text)

    def parse(self, lines: DataFrame, schema: StructType) -> DataFrame:
        """Parse each line into typed columns, reporting the error of its leftmost invalid field."""
        fields = col("_fields")
        text_cols, typed_cols, errors = {}, {}, []
        if self.strict_width:
            errors.append(
                when(
                    size(fields) != len(schema), _parse_error_struct(None, "bad_width")
                )
            )
        for position, column in enumerate(schema):
            content = self.content(get(fields, position))
            text_cols[f"_text_{position}"] = when(
                ~content.isin(*self.null_tokens), content
            )
            text = col(f"_text_{position}")
            typed_cols[column.name], reason = self._convert(text, column.dataType)
            if reason:
                parse_failed = text.isNotNull() & isnull(column.name)
                errors.append(
                    when(parse_failed, _parse_error_struct(column.name, reason))
                )
        return (
            lines.filter(~is_blank("line_text"))
            .withColumn("_fields", self.split("line_text"))
            .withColumns(text_cols)
            .withColumns(typed_cols)
            .withColumn("_fault", coalesce(*errors, _parse_error_struct(None, None)))
            .select(*lines.columns, *schema.names, "_fault.*")
        )

    def _convert(self, text: Column, dtype: DataType) -> tuple[Column, str | None]:
        """Return the field parsed as ``dtype`` and the rejection reason to use if parsing fails."""
        if self.currency_sign and isinstance(dtype, NumericType):
            text = regexp_replace(text, rf"\A{re.escape(self.currency_sign)}", "")
        if self.day_first_timestamps and isinstance(dtype, TimestampNTZType):
            text = regexp_replace(text, r"\A(\d\d)-(\d\d)-(\d{4})\z", "$3-$2-$1")
        match dtype:
            case StringType():
                return text, None
            case DecimalType():
                return parse_decimal(text, dtype), "bad_number"
            case LongType():
                return parse_bigint(text), "bad_number"
            case DoubleType():
                return parse_double(text), "bad_number"
            case TimestampNTZType():
                return parse_timestamp(text), "bad_timestamp"
            case DateType():
                return try_to_date(text, self.date_format), "bad_date"
        raise TypeError(f"A CSV field cannot be loaded as {dtype.simpleString()}")


@dataclass(frozen=True)
class JsonFormat:
    """One JSON value per line, or per file with ``whole_file``. The raw text is preserved."""

    whole_file: bool = False

    @property
    def header(self) -> bool:
        return False

    def parse(self, lines: DataFrame, schema: StructType) -> DataFrame:
        """Store each document in the schema's only column and flag malformed JSON."""
        (name,) = schema.names
        error = when(
            parse_document("line_text").isNull(), _parse_error_struct(name, "bad_json")
        )
        return (
            lines.filter(~is_blank("line_text"))
            .withColumns({name: col("line_text"), "_fault": error})
            .select(*lines.columns, name, "_fault.*")
        )


def _parse_error_struct(column_name: str | None, reason: str | None) -> Column:
    return struct(
        lit(column_name).cast("string").alias("column_name"),
        lit(reason).cast("string").alias("reason"),
    )
