"""CSV export files held as rows (file name, modification time, whole content) parsed in Spark.

A file's content is cut into records by its dialect's own pattern, inside its row: a line break
belongs to a record only where the dialect reads it as quoted or escaped. Line numbers come from a
window per file. The file table is hash-partitioned by file name once, and later steps keep that
partitioning, so records never move. Files are bounded in size, so a window partition never
exceeds one file.

Records are then cut into fields with a regular expression per dialect and validated by
re-joining the fields: a record whose fields do not re-join to the original text has a stray
quote. Everything runs as built-in expressions inside code generation; no Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOM = "\ufeff"

# Field patterns. Quantifiers are possessive so long fields do not recurse in the regex engine.
# Database CSV: a field is either fully quoted (inner quotes doubled) or has no quote at all.
STRICT_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
# Line-reader CSV: a quoted part may be followed by more characters up to the comma (a quote
# that is not doubled ends the quoted part); an unquoted field may contain quote characters.
LOOSE_FIELD = r'"(?:[^"]++|"")*+(?:"[^,\r\n]*+|\z)|(?:[^,"\r\n][^,\r\n]*+)?+'
# Backslash-escaping CSV: inside and outside quotes a backslash escapes the next character and
# doubled quotes inside quotes stand for one. A quote inside an unquoted field is plain text.
ESCAPED_FIELD = (r'(?:"(?:[^"\\]++|\\(?:[\s\S]|\z)|"")*+(?:"|\z))?+'
                 r'(?:[^,\\\r\n]++|\\(?:[\s\S]|\z))*+')

# A quoted field split into (inner text, characters after the closing quote). The closing quote is
# missing where the file ends inside the field.
QUOTED_LOOSE = r'^"((?:[^"]++|"")*+)"?([\s\S]*+)$'
QUOTED_ESCAPED = r'^"((?:[^"\\]++|\\[\s\S]|"")*+)"?([\s\S]*+)$'


def record_of(field_pattern: str) -> str:
    """The pattern of a record whose fields follow `field_pattern`."""
    return f"(?:{field_pattern})(?:,(?:{field_pattern}))*+"


# Database CSV: every quote opens or closes a quoted part, wherever it stands.
STRICT_RECORD = r'(?:[^"\n]++|"[^"]*+(?:"|\z))*+'
LOOSE_RECORD = record_of(LOOSE_FIELD)
ESCAPED_RECORD = record_of(ESCAPED_FIELD)


def file_records(files: DataFrame, record_pattern: str, skip_blank: bool = True,
                 per_file: Callable[[Column], dict[str, Column]] | None = None) -> DataFrame:
    """One row per CSV record: file_name, modified_at, header (the file's first record, BOM
    kept), record_no (0 for the header, then 1, 2, …), first_line (its line number, 1-based)
    and record (text without the final line terminator).

    With `skip_blank`, blank lines are no records. `per_file` maps the header column to extra
    columns computed once per file (for example the position of every wanted column) and carried
    to each of its records.
    """
    cut = F.regexp_extract_all("content", F.lit(f"({record_pattern})(?:\\r\\n?|\\n|\\z)"), F.lit(1))
    by_file = files.repartition("file_name").select("file_name", "modified_at",
                                                    cut.alias("_records"))
    # The pattern also matches the empty rest after the last record.
    by_file = by_file.withColumn("_records", F.slice(
        "_records", 1, F.greatest(F.size("_records") - 1, F.lit(0))))
    is_record = (lambda text: text != "") if skip_blank else (lambda text: F.lit(True))
    by_file = by_file.withColumn("header", F.regexp_replace(
        F.get(F.filter("_records", is_record), F.lit(0)), "\r$", ""))
    extra = per_file(F.col("header")) if per_file else {}
    by_file = by_file.withColumns(extra) if extra else by_file
    records = by_file.select("file_name", "modified_at", "header", *extra,
                             F.posexplode("_records").alias("_place", "record"))
    before = (Window.partitionBy("file_name").orderBy("_place")
              .rowsBetween(Window.unboundedPreceding, -1))
    breaks = 1 + F.length("record") - F.length(F.replace("record", F.lit("\n"), F.lit("")))
    return records.select(
        "file_name", "modified_at", "header", *extra,
        F.count_if(is_record(F.col("record"))).over(before).alias("record_no"),
        (1 + F.coalesce(F.sum(breaks).over(before), F.lit(0))).alias("first_line"),
        F.regexp_replace("record", "\r$", "").alias("record")).where(is_record(F.col("record")))


def split_fields(record: Column, field_pattern: str) -> Column:
    """Raw field texts (quotes and escapes kept) of a record, in order."""
    return F.regexp_extract_all(F.concat(F.lit(","), record),
                                F.lit(f",({field_pattern})"), 1)


def fields_rejoin(fields: Column, record: Column) -> Column:
    """True when the fields cover the whole record, i.e. no stray quote broke the cutting."""
    return F.array_join(fields, ",") == record


def unquote_strict(raw: Column) -> Column:
    """Database CSV value: unquoted empty → NULL, quoted → inner text with "" → "."""
    inner = F.regexp_replace(F.substring(raw, 2, F.length(raw) - 2), '""', '"')
    return (F.when(raw.startswith('"'), inner)
            .when(raw == "", F.lit(None).cast("string"))
            .otherwise(raw))


def unquote_loose(raw: Column) -> Column:
    """Line-reader CSV value: quoted part unescaped, trailing characters kept; empty → ""."""
    quoted = F.regexp_extract(raw, QUOTED_LOOSE, 1)
    rest = F.regexp_extract(raw, QUOTED_LOOSE, 2)
    return F.when(raw.startswith('"'),
                  F.concat(F.regexp_replace(quoted, '""', '"'), rest)).otherwise(raw)


def unquote_escaped(raw: Column) -> Column:
    """Backslash-escaping CSV value: quotes removed, `\\x` → x, doubled quotes → one."""
    m = F.regexp_extract(raw, QUOTED_ESCAPED, 1)
    rest = F.regexp_extract(raw, QUOTED_ESCAPED, 2)
    inner = F.regexp_replace(F.regexp_replace(m, r"\\([\s\S])", "$1"), '""', '"')
    unq = F.regexp_replace(raw, r"\\([\s\S])", "$1")
    return (F.when(raw.startswith('"'),
                   F.concat(inner, F.regexp_replace(rest, r"\\([\s\S])", "$1")))
            .when(raw.contains("\\"), unq)
            .otherwise(raw))


def loose_values(record: Column) -> Column:
    """The values of a record as the line reader gives them."""
    return F.transform(split_fields(record, LOOSE_FIELD), unquote_loose)


def header_names(header: Column) -> Column:
    """The names in a header line, taken exactly."""
    return loose_values(header)
