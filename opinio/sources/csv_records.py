"""CSV records read in parallel although their texts hold line breaks.

Files are read in pieces. Whether a line begins a record depends on whether an
odd number of quotes came before it in the file, which a piece alone can't
know. So a first pass counts, for each piece, its quotes and the records that
would begin in it either way. Sums over the pieces then say how each piece
begins and which number its first record has. The second pass cuts the
records; only those that cross a border of pieces are put together afterwards.
"""

from __future__ import annotations

import csv

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Quoted fields with doubled quotes; texts are taken as they are.
FORMAT = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "emptyValue": ""}


def runs(batches):
    """The lines of each piece, as far as they are in one batch; ``new`` is true for the first part of a piece."""
    last = None
    for batch in batches:
        change = (batch["file"] != batch["file"].shift()) | (batch["piece"] != batch["piece"].shift())
        for _, part in batch.groupby(change.cumsum(), sort=False):
            key = part["file"].iloc[0], part["piece"].iloc[0]
            yield part, key != last
            last = key


def inside_quotes(odd: np.ndarray, before: int) -> tuple[np.ndarray, int]:
    """For each line whether it begins inside quotes, and whether the line after the last one does."""
    state = (np.cumsum(odd) + before) % 2
    return np.append(before, state[:-1]).astype(bool), int(state[-1])


def measure(batches):
    """One row for each piece: its quotes, and the records that begin in it if it begins outside or inside quotes."""
    found = None
    for part, new in runs(batches):
        if new:
            if found:
                yield pd.DataFrame([found])
            found = {"file": part["file"].iloc[0], "piece": part["piece"].iloc[0], "odd": 0, "outside": 0, "inside": 0}
        inside, odd = inside_quotes(part["odd"].to_numpy(), found["odd"])
        filled = ~part["blank"].to_numpy()
        found |= {"odd": odd, "outside": found["outside"] + int((~inside & filled).sum()), "inside": found["inside"] + int((inside & filled).sum())}
    if found:
        yield pd.DataFrame([found])


def cut(batches):
    """Records with their numbers. Parts of a record that other pieces continue are not ``whole``."""
    lines, number, inside, head, piece = [], 0, 0, False, None

    def rows(first: int, records: list[str], whole: bool):
        numbers = np.arange(first, first + len(records))
        return pd.DataFrame({"number": numbers, "piece": piece["piece"], "files": piece["files"], "header": numbers == piece["header"],
                             "record": records, "whole": whole})

    for part, new in runs(batches):
        if new:
            if lines:
                yield rows(number, ["\n".join(lines)], not inside and not head)
            piece = part.iloc[0]
            # What comes before the first record that begins here belongs to one of an earlier piece.
            lines, number, inside, head = [], int(piece["first"]) - 1, int(piece["open"]), True
        within, inside = inside_quotes(part["odd"].to_numpy(), inside)
        used = within | ~part["blank"].to_numpy()
        text, starts = part["value"].to_numpy()[used].tolist(), np.flatnonzero(~within[used])
        if not len(starts):
            lines += text
            continue
        lines += text[:starts[0]]
        if lines:
            yield rows(number, ["\n".join(lines)], not head)
        if len(starts) > 1:
            yield rows(number + 1, ["\n".join(text[a:b]) for a, b in zip(starts, starts[1:])], True)
        number, lines, head = number + len(starts), text[starts[-1]:], False
    if lines:
        yield rows(number, ["\n".join(lines)], not inside and not head)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Fields of all records of the CSV files at ``path`` as strings, after ``row_no``.

    ``row_no`` is the record's place in the whole export, from 0, by file name
    and then by place in the file. Every file begins with the same header line.
    Neither the number of files nor the way they are divided changes the rows.
    Missing fields are null; blank lines between records count for nothing. A
    quote that is never closed makes the rest of its file one record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"), "value",
        ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2).alias("odd"), F.col("value").isin("", "\r").alias("blank"))
    pieces = lines.drop("value").mapInPandas(measure, "file string, piece long, odd int, outside long, inside long")
    # One row for each piece, so the tables are small against the files.
    in_file = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    opened = pieces.withColumn("open", F.coalesce(F.sum("odd").over(in_file) % 2, F.lit(0)))
    begun = opened.withColumn("begun", F.when(F.col("open") == 1, F.col("inside")).otherwise(F.col("outside")))
    everything = Window.orderBy("file", "piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = begun.select("file", "piece", "open", F.coalesce(F.sum("begun").over(everything), F.lit(0)).alias("first"))
    files = pieces.groupBy("file").agg(F.min("first").alias("header")).withColumn("files", F.row_number().over(Window.orderBy("file")))
    pieces = pieces.join(files, "file")

    parts = lines.join(F.broadcast(pieces), ["file", "piece"]).mapInPandas(
        cut, "number long, piece long, files int, header boolean, record string, whole boolean")
    of_record = ["number", "files", "header"]
    joined = (parts.where("not whole").groupBy(*of_record).agg(F.array_sort(F.collect_list(F.struct("piece", "record"))).alias("parts"))
              .select(*of_record, F.array_join(F.col("parts.record"), "\n").alias("record")))
    records = parts.where("whole").select(*of_record, "record").unionByName(joined)
    records = records.withColumn("record", F.regexp_replace("record", r"\r\z", ""))

    first = records.where("header").select("record").distinct().limit(2).collect()
    if not first:
        raise ValueError(f"no header line in {path}")
    if len(first) > 1:
        raise ValueError(f"the files in {path} have different header lines")
    names = next(csv.reader([first[0][0].removeprefix("\ufeff")]))
    fields = F.from_csv("record", F.lit(", ".join(f"`{n}` string" for n in names)), FORMAT)
    # Headers, one in each file, don't count.
    return records.where("not header").select((F.col("number") - F.col("files")).alias("row_no"), fields.alias("fields")).select("row_no", "fields.*")
