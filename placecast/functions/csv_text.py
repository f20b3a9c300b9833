"""Column expressions for splitting raw CSV lines, parsing numbers and validating field types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructType

from placecast.functions.numeric import quoted

# Stricter than a cast, which also accepts "5d", "0x1p3" and "inf" as numbers.
_NUMBER_PATTERN = (
    r" *(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|-?Infinity) *"
)
_INTEGER_PATTERN = r"[+-]?\d+"

# Possessive quantifiers keep matching linear in the line length. An unclosed quote extends to the end of the line.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"?+'
_TEXT_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,]*+"
_NUMERIC_FIELD_PATTERN = rf'(?:{_NUMBER_PATTERN}|"(?:{_NUMBER_PATTERN})?")?+'

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
WIDENING_TYPES = ("int", "bigint", "double", "string")


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{quoted(column)} RLIKE r'\A{pattern}\z'"


def _validate_separator(sep: str) -> None:
    if len(sep) != 1 or sep in '"\r\n':
        raise ValueError(
            f"sep must be one character other than a quote or a line end, not {sep!r}"
        )


def parse_number(column: str) -> Column:
    """Parse a string column as a double, ignoring surrounding spaces. Non-numeric values become null."""
    identifier = quoted(column)
    # Fast path: most fields are a single digit, which the cast handles correctly without the much slower regex.
    return expr(
        f"if(octet_length({identifier}) = 1 OR {_full_match_sql(column, _NUMBER_PATTERN)}, try_cast({identifier} AS double), NULL)"
    )


def infer_type_index(column: str) -> Column:
    """Return the ``WIDENING_TYPES`` index of the narrowest type that fits, or null for a null or empty value."""
    text = col(quoted(column))
    integer_type_index = (
        when(text.try_cast("int").isNotNull(), WIDENING_TYPES.index("int"))
        .when(text.try_cast("bigint").isNotNull(), WIDENING_TYPES.index("bigint"))
        .otherwise(WIDENING_TYPES.index("double"))
    )
    return (
        when(
            (octet_length(text) == 1) & text.between("0", "9"),
            WIDENING_TYPES.index("int"),
        )
        .when(expr(_full_match_sql(column, _INTEGER_PATTERN)), integer_type_index)
        .when(
            expr(_full_match_sql(column, _NUMBER_PATTERN)),
            WIDENING_TYPES.index("double"),
        )
        .when(text != "", WIDENING_TYPES.index("string"))
    )


def split_fields(line_column: str, sep: str = ",", limit: int | None = None) -> Column:
    """Split a CSV line into an array of unquoted fields. Fields beyond ``limit`` may be left unsplit.

    A field with characters after its closing quote is left unchanged.
    """
    _validate_separator(sep)
    escaped_sep = sep if sep.isalnum() else f"\\{sep}"

    def unquote(field: Column) -> Column:
        content = regexp_extract(field, r'\A"([^"]*+(?:""[^"]*+)*+)', 1)
        is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_PATTERN}\z")
        return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)

    field_pattern = rf"((?:{_QUOTED_PATTERN})?+[^{escaped_sep}]*+)(?:{escaped_sep}|\z)"
    matched_fields = regexp_extract_all(
        line_column, lit(rf"(?<![^{escaped_sep}]){field_pattern}")
    )
    plain_fields = split(line_column, escaped_sep, -1 if limit is None else limit + 1)
    return when(
        col(line_column).contains('"'), transform(matched_fields, unquote)
    ).otherwise(plain_fields)


def normalize_separator(line_column: str, sep: str) -> Column:
    """Replace ``sep`` with commas. Commas in the data become semicolons, which are also invalid in numbers."""
    _validate_separator(sep)
    return col(line_column) if sep == "," else translate(line_column, f"{sep},", ",;")


def field_count(line_column: str) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quotes."""
    unquoted_text = regexp_replace(line_column, rf"(?<![^,]){_QUOTED_PATTERN}", "")
    return regexp_count(unquoted_text, lit(",")) + 1


def matches_schema(line_column: str, schema: StructType) -> Column:
    """Check that the line has the schema's field count and that each numeric field is empty or a number."""
    field_patterns = (
        (
            _TEXT_FIELD_PATTERN
            if isinstance(field.dataType, StringType)
            else _NUMERIC_FIELD_PATTERN
        )
        for field in schema
    )
    return expr(_full_match_sql(line_column, ",".join(field_patterns)))
