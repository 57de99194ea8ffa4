"""Strict reading of JSON-lines files, compressed or not.

Each line must be exactly one JSON object whose declared fields have their
declared types.  Spark's own JSON reader turns values of other types into text
or nulls; here such lines are set aside with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A field ``name`` of the JSON objects, read as ``column`` of Spark type ``kind``: string, double, bigint or array<int>."""

    name: str
    column: str
    kind: str

    def value(self, record: str) -> Column:
        return F.try_variant_get(record, f"$.{self.name}", self.kind)

    def is_sound(self, record: str) -> Column:
        """Absent, null, or of the declared type; a number is no text and a fraction no integer."""
        found = F.try_variant_get(record, f"$.{self.name}", "variant")
        kind = F.schema_of_variant(found)
        if self.kind == "array<int>":
            items = F.try_variant_get(record, f"$.{self.name}", "array<variant>")
            sound = items.isNotNull() & F.forall(items, lambda v: F.coalesce(F.schema_of_variant(v) == "BIGINT", F.lit(False))) & self.value(record).isNotNull()
        elif self.kind == "double":
            sound = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        else:
            sound = kind == {"string": "STRING", "bigint": "BIGINT"}[self.kind]
        return found.isNull() | (kind == "VOID") | F.coalesce(sound, F.lit(False))


def parse_lines(lines: DataFrame, fields: list[Field]) -> DataFrame:
    """``lines`` (value) with ``record``, the line's object, and ``reason``, why it is unfit; blank lines are gone.

    The line is parsed as the first of two items of a list, so text behind the object, or a second one, spoils the list.
    """
    both = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(",0]")))
    items = F.try_variant_get(both, "$", "array<variant>")
    parsed = (lines.where(F.col("value").rlike(r"[^\s]")).withColumn("items", items)
              .withColumn("record", F.when(F.size("items") == 2, F.get("items", F.lit(0)))).drop("items"))
    reason = F.when(F.col("record").isNull(), "not one JSON value").when(~F.schema_of_variant("record").startswith("OBJECT"), "not an object")
    for field in fields:
        reason = reason.when(~field.is_sound("record"), f"{field.name} is not {field.kind}")
    return parsed.withColumn("reason", reason)


def read_json_lines(spark: SparkSession, path: str, fields: list[Field]) -> tuple[DataFrame, DataFrame]:
    """Typed rows of all sound lines under ``path``, and the other lines (line, reason).

    Repeated lines stay repeated, absent fields are null and text is unescaped but otherwise as it was.  A compressed file
    is read by one task, so large crawls should come in several.
    """
    parsed = parse_lines(spark.read.option("lineSep", "\n").text(path), fields)
    return (parsed.where("reason IS NULL").select(*(f.value("record").alias(f.column) for f in fields)),
            parsed.where("reason IS NOT NULL").select(F.col("value").alias("line"), "reason"))
