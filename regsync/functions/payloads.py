"""JSON request bodies built as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def row_to_json(cols: list[Column | str]) -> Column:
    """One JSON object per row, fields in the given order, NULL kept as null."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def json_envelope(root: str, cols: list[Column | str]) -> Column:
    """The row's JSON object nested once under ``root``."""
    return F.to_json(F.struct(F.struct(*cols).alias(root)), JSON_OPTIONS)


def json_value(body: Column | str) -> Column:
    """JSON text as a value that can be compared and taken apart; NULL if it is no valid JSON.

    A member that occurs twice makes an object invalid.
    """
    return F.try_parse_json(body)


def same_json_key(body: Column | str) -> Column:
    """A text that is the same for bodies that are equal as JSON.

    Member order, spacing and escapes don't matter; 6 and "6" differ, as do null and an
    absent member. Invalid JSON stands for itself.
    """
    return F.coalesce(F.to_json(json_value(body)), body if isinstance(body, Column) else F.col(body))


def json_members(body: Column | str) -> Column:
    """The top-level members of a JSON object as a map from name to JSON text; empty if it is none."""
    value = json_value(body)
    members = F.when(F.schema_of_variant(value).startswith("OBJECT"), value.try_cast("map<string,variant>"))
    return F.coalesce(F.transform_values(members, lambda _, v: F.to_json(v)), F.create_map().cast("map<string,string>"))


def json_member_text(body: Column | str, name: str) -> Column:
    """A top-level member that is a string, or a number as text; NULL for anything else."""
    member = F.variant_get(json_value(body), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member).rlike("^(STRING|BIGINT|DECIMAL|DOUBLE)"), member.cast("string"))
