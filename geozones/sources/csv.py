"""CSV exchange with downstream scripts: headed, RFC 4180 quoting, text kept byte for byte.

Spark's CSV writer trims leading and trailing white space and escapes quotes
with a backslash unless told otherwise; both would change titles on a round
trip, so the options below are always set together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geozones.functions.missing import null_tokens
from geozones.functions.numbers import parse_decimal, quoted, whole_number
from geozones.session import written
from geozones.sources.files import publish_version, read_pointer

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}
del READ_OPTIONS["lineSep"]
# On read, empty fields (quoted or not) are null: an empty string is a missing value.
del READ_OPTIONS["emptyValue"]


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a CSV folder (one header line per part file), replacing ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def publish_csv(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Writes ``df`` as a new CSV version under ``root`` and atomically makes it current."""
    return publish_version(spark, root, lambda path: write_csv(df, path))


def current_csv(spark: SparkSession, root: str) -> str:
    """The folder of the current CSV version under ``root``."""
    path = read_pointer(spark, root)
    if path is None:
        raise FileNotFoundError(f"no CSV version published under {root}")
    return path


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads a CSV folder with every column as text; empty fields become null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a CSV folder under an explicit schema; a line that does not fit fails the job."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def read_csv_headed(spark: SparkSession, path: str) -> DataFrame:
    """Reads headed CSV with every column as text, named by the header; empty fields become null."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export as text, with ``record_no``: each record's place, from 1, the header not counted.

    Records may hold line breaks. A folder's files follow in the order of their
    names, each with its own header. Header names lose outer blanks; columns
    with blank names are named ``_c`` and their place, as Spark names them. A
    column named ``record_no`` by the export itself comes back as ``record_no (export)``.
    """
    raw = read_csv_headed(spark, path)
    names = [c.strip() or f"_c{i}" for i, c in enumerate(raw.columns)]
    names = ["record_no (export)" if c == "record_no" else c for c in names]
    # A file with line breaks inside fields is read by one task, so within a file the ids follow its records.
    numbered = written(raw.toDF(*[f"c{i}" for i in range(len(names))]).select(
        "*", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place")), "csv-records")
    files = numbered.groupBy("file").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("file")) - F.col("n")  # one row for each file
    files = files.select("file", (before - F.col("first") + 1).alias("shift"))
    numbers = (F.col("place") + F.col("shift")).alias("record_no")
    return numbered.join(files, "file").select(numbers, *[f"c{i}" for i in range(len(names))]).toDF("record_no", *names)


def infer_types(text: DataFrame) -> DataFrame:
    """``(column_name, data_type, n_missing)`` for each text column, from all its values in one aggregate.

    A column is ``bigint`` if every value that isn't missing is a whole number
    within 64 bits, else ``double`` if every one is a finite decimal number,
    else ``string``, as is a column without values. Missing are nulls and
    missing-value tokens; blanks around a number don't matter.
    """
    found = []
    for c in text.columns:
        value = null_tokens(quoted(c))
        found.append(F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.count(value) == 0, "string").when(F.every(whole_number(value).isNotNull() | value.isNull()), "bigint")
            .when(F.every(parse_decimal(value).isNotNull() | value.isNull()), "double").otherwise("string").alias("data_type"),
            F.count_if(value.isNull()).alias("n_missing")))
    return text.agg(F.array(*found).alias("columns")).select(F.inline("columns"))


def typed(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """``text`` with the types that ``infer_types`` found; no value that isn't missing becomes null."""
    parsers = {"bigint": whole_number, "double": parse_decimal, "string": lambda value: value}
    return text.select(*[parsers[types[c]](null_tokens(quoted(c))).alias(c) for c in text.columns])
