"""Column expressions for CSV parsing, JSON parsing and JSON serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgehouse.functions.columns import ColumnOrName, as_column

# Matches a double-quoted field with embedded quotes escaped by doubling. Possessive quantifiers
# prevent a stack overflow in the regex engine on very long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into a variable-length array of untrimmed values.

    ``from_csv`` needs the field count in advance, which schema drift makes unpredictable.
    """
    line = as_column(line)

    def unquote(token: Column) -> Column:
        unescaped = F.replace(
            token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(token.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped).otherwise(token)

    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*+),")
    )
    return F.when(line.contains('"'), F.transform(tokens, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_json_object(column: ColumnOrName) -> Column:
    """Parse a JSON object's top-level fields into a string map; null for any other input."""
    # Parsing the text as the only element of an array rejects trailing content, which ``from_json``
    # would otherwise ignore.
    wrapped = F.concat(F.lit("["), as_column(column), F.lit("]"))
    objects = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)
    return F.when(F.size(objects) == 1, F.get(objects, 0))


def to_json_object(entries: ColumnOrName) -> Column:
    """Serialize an array of ``(name, value)`` structs as a JSON object; null if it is empty.

    Duplicate keys are preserved, whereas a map could keep only one value per key.
    """

    def serialize_entry(entry: Column) -> Column:
        return F.btrim(
            F.to_json(F.create_map(entry["name"], entry["value"])), F.lit("{}")
        )

    members = F.array_join(F.transform(entries, serialize_entry), ",")
    return F.when(F.size(entries) > 0, F.concat(F.lit("{"), members, F.lit("}")))
