"""CSV delivery files: reading, field splitting, validation and typed loading.

A delivery is a text file whose first line is a header; fields bind by
position.  Parsing is done with built-in expressions on each line:

* one trailing carriage return is dropped, and lines that are then empty
  (and every file's line 1, the header) are not data lines;
* fields split at commas outside double quotes; enclosing quotes are removed
  and an inner ``""`` becomes one quote;
* only an unquoted ``\\N`` is NULL; an empty field is the empty string;
* text is never trimmed.

Each field then gets a rule (type, NOT NULL, length); a line is valid when it
has the declared number of fields and breaks no rule.  Invalid lines are kept,
with the names of the failing fields, for a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.schema import MONEY

# One field after its separating comma: plain text and quoted runs, which may
# hold commas; a quote that is never closed is plain text.  Lines get a leading
# comma so that every match consumes its separator and an empty first field is
# not skipped.  The loops are possessive, so a field's length has no limit.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|")*+)'
_ENCLOSED = r'\A"[^"]*+(?:""[^"]*+)*+"\z'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL_2 = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
_DATE_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
NULL_MARKER = "\\N"


def strip_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def split_fields(line: str | Column) -> Column:
    """``array<string>`` of decoded fields of a CSV line (trailing CR dropped first)."""
    text = F.concat(F.lit(","), strip_cr(line))
    raw = F.regexp_extract_all(text, F.lit(_FIELD_PATTERN), 1)
    return F.transform(raw, _decode_field)


def _decode_field(f: Column) -> Column:
    quoted = f.startswith('"') & f.rlike(_ENCLOSED)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.char_length(f) - F.lit(2)), '""', '"')
    return F.when(f == F.lit(NULL_MARKER), F.lit(None).cast("string")).when(quoted, inner).otherwise(f)


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path``: file_name, received_at, line_no, line.

    Each file is read whole (one task per file, so files must fit in a task's
    memory; deliveries scale by file count) and split on ``\\n``, so line
    numbers follow the file's own order.  received_at is the file's
    modification time, the moment it landed.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value"),
    )
    parts = files.select(
        "file_name",
        "received_at",
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "line"),
    )
    return parts.select("file_name", "received_at", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry data: not line 1 (the header) and not empty once a trailing CR is dropped."""
    return lines.where((F.col("line_no") > 1) & (strip_cr("line") != ""))


@dataclass(frozen=True)
class FieldRule:
    """How one positional field is checked and typed."""

    name: str
    kind: str  # "bigint", "int", "date", "money" or "text"
    not_null: bool = False
    max_chars: int | None = None

    def broken(self, v: Column) -> Column:
        """True when the raw field value breaks this rule."""
        if self.kind == "text":
            bad = F.lit(False) if self.max_chars is None else F.char_length(v) > self.max_chars
            bad = F.coalesce(bad, F.lit(False))
        else:
            bad = v.isNotNull() & (~v.rlike(self._pattern()) | self.typed(v).isNull())
        if self.not_null:
            bad = v.isNull() | bad
        return bad

    def _pattern(self) -> str:
        return {"bigint": _INTEGER, "int": _INTEGER, "date": _DATE_YMD, "money": _DECIMAL_2}[self.kind]

    def typed(self, v: Column) -> Column:
        if self.kind == "bigint":
            return v.try_cast("bigint")
        if self.kind == "int":
            return v.try_cast("int")
        if self.kind == "date":
            return F.try_to_date(v, "yyyy-M-d")
        if self.kind == "money":
            return v.try_cast(MONEY)
        return v


# Positional fields of a transaction delivery line.
TRANSACTION_FIELDS = [
    FieldRule("transaction_id", "bigint", not_null=True),
    FieldRule("product_id", "text", not_null=True, max_chars=10),
    FieldRule("customer_id", "text", not_null=True, max_chars=10),
    FieldRule("sale_date", "date", not_null=True),
    FieldRule("quantity", "int", not_null=True),
    FieldRule("unit_price", "money", not_null=True),
    FieldRule("region", "text", max_chars=50),
    FieldRule("sales_channel", "text", max_chars=50),
]

# Positional fields of a product master delivery line.
PRODUCT_FIELDS = [
    FieldRule("product_id", "text", not_null=True, max_chars=10),
    FieldRule("product_name", "text", max_chars=100),
    FieldRule("product_category", "text", max_chars=50),
    FieldRule("product_subcategory", "text", max_chars=50),
    FieldRule("cost_price", "money"),
]


def check_lines(lines: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Data lines with their typed fields, ``violations`` (sorted field names) and ``valid``.

    A line with the wrong number of fields gets exactly ``[field_count]``.
    Output: file_name, received_at (when present), line_no, line, the typed
    fields, violations, valid.
    """
    keep = [c for c in ("file_name", "received_at", "line_no", "line") if c in lines.columns]
    # The fields come out of a one-element explode (a generator) rather than a
    # projection, so that a later filter on ``valid`` cannot be pushed below it
    # with the split expression copied into each of its many uses.
    d = data_lines(lines).select(*keep, F.explode(F.array(split_fields("line"))).alias("__f"))
    raw = {r.name: F.get(F.col("__f"), i) for i, r in enumerate(rules)}
    right_count = F.size("__f") == len(rules)
    field_breaks = F.array_sort(
        F.filter(
            F.array(*[F.when(r.broken(raw[r.name]), F.lit(r.name)) for r in rules]),
            lambda x: x.isNotNull(),
        )
    )
    violations = F.when(right_count, field_breaks).otherwise(F.array(F.lit("field_count")))
    typed = [F.when(right_count, r.typed(raw[r.name])).alias(r.name) for r in rules]
    checked = d.select(*keep, *typed, violations.alias("violations"))
    return checked.withColumn("valid", F.size("violations") == 0)


def conform_lines(lines: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """One row per data line: file_name, line_no, violations, valid."""
    return check_lines(lines, rules).select("file_name", "line_no", "violations", "valid")


def valid_rows(checked: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Typed rows of the valid lines, with file_name and line_no."""
    return checked.where("valid").select(*[r.name for r in rules], "file_name", "line_no")


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Invalid lines with file, line number, raw text and reasons."""
    return checked.where(~F.col("valid")).select("file_name", "line_no", "line", "violations")


def load_transaction_lines(lines: DataFrame) -> DataFrame:
    """Typed transaction rows of the valid lines (repeated lines each give a row)."""
    return valid_rows(check_lines(lines, TRANSACTION_FIELDS), TRANSACTION_FIELDS)


def load_product_lines(lines: DataFrame) -> DataFrame:
    """Typed product rows of the valid lines, nullable cost."""
    return valid_rows(check_lines(lines, PRODUCT_FIELDS), PRODUCT_FIELDS)


FINGERPRINTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("__n", T.LongType()),
        T.StructField("__h0", T.DecimalType(38, 0)),
        T.StructField("__h1", T.DecimalType(38, 0)),
    ]
)


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: received_at and a fingerprint of its whole line sequence (trailing CRs dropped).

    The fingerprint is the line count plus two 64-bit hashes of the
    line number and text, in either order, summed exactly, computed by partial aggregation, so
    no file's lines are ever gathered into one row.
    """
    text = strip_cr("line")
    return lines.groupBy("file_name").agg(
        F.first("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.xxhash64(F.col("line_no"), text).cast("decimal(38,0)")).alias("__h0"),
        F.sum(F.xxhash64(text, F.col("line_no")).cast("decimal(38,0)")).alias("__h1"),
    )


def resent_of(lines: DataFrame) -> DataFrame:
    """Per file: the earliest-received other file (ties by name) with the same line sequence, if earlier."""
    from pyspark.sql import Window

    fp = file_fingerprints(lines)
    first = F.min(F.struct("received_at", "file_name")).over(Window.partitionBy("__n", "__h0", "__h1"))
    resent = F.when(first.getField("file_name") != F.col("file_name"), first.getField("file_name"))
    return fp.select("file_name", "received_at", resent.alias("resent_of"))


def resent_files(lines: DataFrame) -> DataFrame:
    """Names of files that re-send an earlier file's exact line sequence."""
    return resent_of(lines).where(F.col("resent_of").isNotNull()).select("file_name")


def delivery_file_audit(lines: DataFrame, rules: list[FieldRule] = TRANSACTION_FIELDS) -> DataFrame:
    """Per file: data, valid, invalid and repeated lines, and which earlier file it re-sends.

    ``resent_of`` names the earliest-received other file (ties by name) whose
    whole line sequence, trailing CRs dropped, is identical; NULL when no such
    file is earlier (see ``resent_of``).
    """
    checked = check_lines(lines, rules)
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_lines"),
    )
    repeats = (
        data_lines(lines)
        .groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_name")
        .agg(F.sum(F.col("n") - 1).alias("repeated_lines"))
    )
    out = resent_of(lines).join(per_file, "file_name", "left").join(repeats, "file_name", "left")
    return out.select(
        "file_name",
        "received_at",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce("invalid_lines", F.lit(0)).cast("bigint").alias("invalid_lines"),
        F.coalesce("repeated_lines", F.lit(0)).cast("bigint").alias("repeated_lines"),
        "resent_of",
    )


SQL_TYPES = {"bigint": "bigint", "int": "int", "date": "date", "money": "decimal(10,2)", "text": "string"}


def write_split(checked: DataFrame, target: str) -> None:
    """Store checked lines, replacing ``target``, in one folder for loaded rows and one for quarantined lines."""
    status = F.when(F.col("valid"), "loaded").otherwise("quarantined")
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(target)


def read_split(spark: SparkSession, target: str, rules: list[FieldRule], status: str) -> DataFrame:
    """Checked lines of one ``status`` stored by ``write_split``; the schema is stated, as there may be no line at all."""
    fields = ", ".join(f"{r.name} {SQL_TYPES[r.kind]}" for r in rules)
    schema = f"file_name string, received_at timestamp, line_no int, line string, {fields}, violations array<string>, valid boolean, status string"
    return spark.read.schema(schema).parquet(target).where(F.col("status") == status)


def ingest_csv_deliveries(spark: SparkSession, landing: str, target: str, rules: list[FieldRule]) -> DataFrame:
    """Load every CSV delivery under ``landing`` into ``target``; returns the typed rows read back.

    Lines are parsed once and written once, partitioned by status:
    ``status=loaded`` holds the typed valid rows and ``status=quarantined``
    the invalid lines with file, line number and reasons (see
    ``read_quarantine``).  Re-running replaces the target.
    """
    write_split(check_lines(read_delivery_files(spark, landing), rules), target)
    return read_loaded(spark, target, rules)


def read_loaded(spark: SparkSession, target: str, rules: list[FieldRule]) -> DataFrame:
    """Typed rows of a target written by ``ingest_csv_deliveries``."""
    return read_split(spark, target, rules, "loaded").select(*[r.name for r in rules], "file_name", "line_no")


def read_quarantine(spark: SparkSession, target: str, rules: list[FieldRule] = TRANSACTION_FIELDS) -> DataFrame:
    """Quarantined lines of a target written by ``ingest_csv_deliveries``."""
    return read_split(spark, target, rules, "quarantined").select("file_name", "line_no", "line", "violations")
