"""The input CSV format, implemented as column expressions that validate and parse one line at a time.

Fields are comma-separated. A field containing a comma or double quote must be enclosed in double quotes, with inner
quotes doubled. Empty fields and ``NA`` are null, and whitespace is not trimmed. Multiline records are not supported,
so files are splittable and an unclosed quote cannot corrupt the next record.

Spark's CSV parser handles type conversion, but is too permissive (``1f``, ``NaN``, stray quotes) for validation.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, from_csv, lit, transform, when

from tallyfit.functions.columns import quoted
from tallyfit.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from tallyfit.functions.text import is_full_match

NULL_TEXT = "NA"

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_NUMBER_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
}
# Match numbers with too few digits to overflow their type.
_SHORT_NUMBER_PATTERNS = {
    "int": r"-?+\d{1,9}+",
    "bigint": r"-?+\d{1,18}+",
    "double": r"-?+\d{1,300}+(?:\.\d++)?+",
}

_CORRUPT_RECORD_COLUMN = "_unreadable"
_PARSER_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": NULL_TEXT,
    "emptyValue": NULL_TEXT,
}


@dataclass(frozen=True)
class CsvLayout:
    """A CSV schema: ordered fields of type ``int``, ``bigint``, ``double`` or ``string``.

    ``id_field`` optionally names a single non-nullable field.
    """

    fields: Mapping[str, str]
    id_field: str | None = None

    def __post_init__(self) -> None:
        unsupported_types = set(self.fields.values()) - {"string", *_NUMBER_PATTERNS}
        if unsupported_types:
            raise ValueError(
                f"CSV fields cannot have the types {sorted(unsupported_types)}"
            )

    @property
    def schema(self) -> str:
        """The fields as a DDL schema."""
        return ", ".join(
            f"{quoted(name)} {field_type}" for name, field_type in self.fields.items()
        )

    def has_all_fields(self, line: Column) -> Column:
        """Check that the line has valid quoting and the expected field count, without validating values."""
        return is_full_match(line, ",".join([_FIELD_PATTERN] * len(self.fields)))

    def parse(self, line: Column) -> Column:
        """Parse a valid line into a struct of typed fields."""
        return from_csv(line, self.schema, _PARSER_OPTIONS)

    def reject_reason(self, line: Column) -> Column:
        """Return null for a valid line, otherwise ``bad_quoting``, ``field_count``, ``bad_number`` or ``missing_id``.

        A fast path accepts most lines with a single regex match; only the rest go through the detailed checks.
        """
        return (
            when(
                is_full_match(
                    line, self._pattern(_SHORT_NUMBER_PATTERNS, self.id_field)
                ),
                None,
            )
            .when(
                ~is_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
                "bad_quoting",
            )
            .when(~self.has_all_fields(line), "field_count")
            .when(~is_full_match(line, self._pattern(_NUMBER_PATTERNS)), "bad_number")
            .otherwise(self._value_problem(line))
        )

    def _pattern(
        self, number_patterns: Mapping[str, str], required_field: str | None = None
    ) -> str:
        parts = []
        for name, field_type in self.fields.items():
            not_null = (
                rf'(?!"?(?:{NULL_TEXT})?"?(?:,|\z))' if name == required_field else ""
            )
            if field_type in number_patterns:
                value_pattern = f"{number_patterns[field_type]}|{NULL_TEXT}"
                parts.append(f'{not_null}(?:{value_pattern}|"(?:{value_pattern}|)"|)')
            else:
                parts.append(not_null + _FIELD_PATTERN)
        return ",".join(parts)

    def _value_problem(self, line: Column) -> Column:
        double_fields = [
            name for name, field_type in self.fields.items() if field_type == "double"
        ]

        def get_reject_reason(record: Column) -> Column:
            has_infinity = array_contains(
                array(lit(0.0), *(F.abs(record[name]) for name in double_fields)),
                float("inf"),
            )
            reason = when(
                record[_CORRUPT_RECORD_COLUMN].isNotNull() | has_infinity, "bad_number"
            )
            return (
                reason.when(record[self.id_field].isNull(), "missing_id")
                if self.id_field
                else reason
            )

        options = {
            **_PARSER_OPTIONS,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        }
        parsed = from_csv(
            line, f"{self.schema}, {_CORRUPT_RECORD_COLUMN} string", options
        )
        # Wrap the struct in a single-element array so the line is parsed once rather than once per field.
        return transform(array(parsed), get_reject_reason)[0]
