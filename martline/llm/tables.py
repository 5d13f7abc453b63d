"""Helpers for working tables and for joins that move few texts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.session import run_folder

#: Runs of ASCII white space, and the words between them.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"

#: Key slots of the broadcast pre-filter: at most this many integers.
SLOTS = 1 << 20


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage, so later steps never repeat the work before it, and
    survives the loss of any executor.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def placed(docs: DataFrame, stored: bool = False) -> DataFrame:
    """``(row, place)``: each row as a struct, and the file and row it lies in.

    A place tells rows apart even when ids are null or repeated, and stays the
    same when a lost task is run again. Rows are written to the shared folder
    first, unless ``stored`` says that ``docs`` is a table read from Parquet as
    it is: rows made from one row of a file would share its place.
    """
    def with_place(df: DataFrame) -> DataFrame:
        meta = df.metadataColumn("_metadata")
        place = F.struct(meta["file_path"].alias("file"), meta["row_index"].alias("row"))
        found = df.select(F.struct("*").alias("row"), place.alias("place"))
        found.schema  # resolves the columns
        return found

    if stored:
        try:
            return with_place(docs)
        except AnalysisException:
            pass  # not read from files after all
    return with_place(saved(docs, "rows"))


def text_of(column: Column) -> Column:
    """The column as text, with null as the empty text."""
    return F.coalesce(column.cast("string"), F.lit(""))


def _slot(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def with_likely(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``df`` with ``likely``: false only where ``key`` is not among ``keys``.

    ``keys`` (one column) is reduced to at most ``SLOTS`` hash slots, which are
    broadcast. Rows outside them need no shuffle; the rest still need an exact
    join. With very many keys every row is likely, and that join sees them all.
    """
    slots = keys.select(_slot(F.col(keys.columns[0])).alias("slot")).distinct()
    return (
        df.withColumn("slot", _slot(F.col(key)))
        .join(F.broadcast(slots.withColumn("likely", F.lit(True))), "slot", "left")
        .withColumn("likely", F.coalesce("likely", F.lit(False)))
        .drop("slot")
    )


def without_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``placed()`` whose place is not in ``places``, as they were."""
    flagged = with_likely(rows, "place", places)
    stay = flagged.where("not likely").unionByName(
        flagged.where("likely").join(places.select("place"), "place", "left_anti")
    )
    return stay.select("row.*")
