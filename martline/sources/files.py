"""CSV and text folders.

CSV is read with a declared schema in permissive mode: a field that does not
parse becomes null and its row is kept, so the row count never depends on
which columns a query selects (unlike a mode that drops malformed rows).
Gzipped files are decompressed by extension; a folder of them is read in
parallel, one task per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepts "2025-06-14 10:00:00" as well as "2025-06-14 10:00:00 +0000 UTC":
# the zone part is optional, and times without one are read in the session
# zone (UTC).
ZONED_OR_PLAIN_TIME = "yyyy-MM-dd HH:mm:ss[ Z z]"
PLAIN_TIME = "yyyy-MM-dd HH:mm:ss"
ZONED_TIME = "yyyy-MM-dd HH:mm:ss Z z"

# Ends each record of a text folder: still one line each for values without line
# breaks, and told apart from a line break inside a value.
TEXT_END = "\x1e\n"

# What the reader turns a quoted empty text into, to tell it from a null.
_EMPTY = "\x1eempty\x1e"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    timestamp_format: str = ZONED_OR_PLAIN_TIME,
    header: bool = False,
    multi_line: bool = True,
    line_end: str | None = "\n",
    **options: str,
) -> DataFrame:
    """Typed CSV: declared schema, permissive parsing, optional header line.

    Empty fields read as null, quoted ones (``""``) as empty text. Quoted texts
    may hold line breaks; files are then read by one task each, as gzipped ones
    are anyway. Very large plain files without such texts are split when
    ``multi_line`` is off. Lines end with ``line_end``; None finds out how, but
    then a lone ``\\r`` inside a text may read as ``\\n``.
    """
    if line_end:
        options = {"lineSep": line_end, **options}
    rows = (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("timestampFormat", timestamp_format)
        .option("timeZone", "UTC")
        .option("mode", "PERMISSIVE")
        .option("multiLine", str(multi_line).lower())
        .option("emptyValue", _EMPTY)
        .options(**options)
        .csv(path)
    )
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return rows.select(*[
        F.when(rows[n] == _EMPTY, "").otherwise(rows[n]).alias(n) if n in texts else rows[n] for n in schema.names
    ])


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    timestamp_format: str = PLAIN_TIME,
    compression: str | None = None,
    single_file: bool = False,
    **options: str,
) -> None:
    """Replace the CSV folder at ``path``; nulls are written as empty fields.

    With ``header`` every part file starts with the header line.
    ``single_file`` writes one part (only for small results such as a top-k).
    """
    out = df.coalesce(1) if single_file else df
    writer = (
        out.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("timestampFormat", timestamp_format)
        .option("timeZone", "UTC")
        # Write texts as stored: the writer would otherwise trim them.
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .options(**options)
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def csv_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The records of a CSV folder with header lines, as ``line`` text.

    A record's fields are joined by commas as they were stored, without quotes;
    nulls are empty. A record stays one row if its texts hold line breaks.
    """
    texts = T.StructType([T.StructField(name, T.StringType()) for name in columns])
    fields = [F.coalesce(F.col(f"`{name}`"), F.lit("")) for name in columns]
    return read_csv(spark, path, texts, header=True).select(F.concat_ws(",", *fields).alias("line"))


def append_text(df: DataFrame, path: str, column: str = "value") -> None:
    """Append one record per value of the single text ``column``."""
    df.select(column).write.mode("append").option("lineSep", TEXT_END).text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """The records of a text folder, as ``append_text`` ends them, as ``value``."""
    return spark.read.option("lineSep", TEXT_END).text(path)
