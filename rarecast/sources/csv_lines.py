"""Loading raw recorder CSV exports held one physical line per row.

Parsing is a projection of built-in string and array functions (split,
trim, regex checks, casts), so it runs in the JVM on every partition; only
the de-duplication of identical lines within a file shuffles, as a hash
aggregate on (file_name, line).

Rules, in the order a line is judged:

* one trailing carriage return is dropped;
* header lines (the field names joined by commas) and blank lines (only
  commas and white space) are skipped, not rejected;
* ``field_count``: the line must split on commas into exactly 61 fields;
* each field is trimmed of white space and one pair of surrounding double
  quotes; empty or "nan" in any case is NULL;
* ``bad_number``: any other field must be a signed decimal number with an
  optional exponent;
* ``missing_key``: game_num and event_id must be non-NULL whole numbers;
* ``bad_code``: team_scoring_next and both labels must be NULL, 0 or 1, and
  player_scoring_next NULL or a whole number 0 to 5.

Of identical lines within one file only the smallest line_no loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import preset
from ..session import checkpointed

FIELDS = list(preset.CSV_FIELDS)
HEADER = ",".join(FIELDS)
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BLANK = r"^[\s,]*$"


def _clean_field(f: Column) -> Column:
    t = F.trim(f, F.lit(" \t"))
    t = F.regexp_replace(t, r'^"(.*)"$', "$1")
    t = F.trim(t, F.lit(" \t"))
    return F.when((t == "") | (F.lower(t) == "nan"), F.lit(None).cast("string")).otherwise(t)


# One field after trimming spaces and tabs and one pair of double quotes:
# empty, "nan" in any case, or a signed decimal number with optional exponent.
_VALUE = r"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[nN][aA][nN])?"
_FIELD = r'[ \t]*(?:"[ \t]*' + _VALUE + r'[ \t]*"|' + _VALUE + r")[ \t]*"
# A line whose every field passes, for lines already known to have 61 fields.
NUMERIC_LINE = "^" + _FIELD + "(?:," + _FIELD + ")*$"
CHECKED = ("game_num", "event_id", "team_scoring_next", preset.LABEL_A, preset.LABEL_B, "player_scoring_next")


def _value(raw: Column, name: str) -> Column:
    return _clean_field(F.try_element_at(raw, F.lit(FIELDS.index(name) + 1))).try_cast("double")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The physical lines of all files in a folder and below it: file_name, line_no (from 1) and line.

    Large files are read in blocks. Lines are numbered within their block, from
    the number of lines in the file's earlier blocks. A folder without files
    raises an error.
    """
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    if not files.inputFiles():
        raise FileNotFoundError(f"no files in {path}")
    # Row ids rise with the lines of a block; storing them fixes them.
    lines = checkpointed(files.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                                      F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    blocks = lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("block")) - F.col("n")
    in_block = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("at"))
    return lines.withColumn("in_block", in_block).join(blocks.select("file_name", "block", before.alias("before")), ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("in_block")).alias("line_no"), "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its raw fields (``_raw``) and ``reason`` (NULL when it loads).

    Header and blank lines are dropped here. The number rule is one regular
    expression over the whole line, and only the six fields the key and
    code rules read are cast, so the parse stays a small generated-code stage.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    df = lines.withColumn("_text", text).where((F.col("_text") != HEADER) & ~F.col("_text").rlike(BLANK))
    df = df.withColumn("_raw", F.split(F.col("_text"), ",", -1))
    checked = {name: _value(F.col("_raw"), name) for name in CHECKED}
    df = df.select(*lines.columns, "_raw", F.size("_raw").alias("_size"),
                   F.col("_text").rlike(NUMERIC_LINE).alias("_numeric"),
                   *[e.alias(f"_k_{n}") for n, e in checked.items()])

    def v(name: str) -> Column:
        return F.col(f"_k_{name}")

    def whole(c: Column) -> Column:
        return c.isNotNull() & (c == F.floor(c))

    key_bad = ~whole(v("game_num")) | ~whole(v("event_id"))
    code_bad = F.lit(False)
    for name in ("team_scoring_next", preset.LABEL_A, preset.LABEL_B):
        code_bad = code_bad | (v(name).isNotNull() & ~v(name).isin(0.0, 1.0))
    psn = v("player_scoring_next")
    code_bad = code_bad | (psn.isNotNull() & ~(whole(psn) & psn.between(0, 5)))
    reason = (F.when(F.col("_size") != len(FIELDS), F.lit("field_count"))
              .when(~F.col("_numeric"), F.lit("bad_number"))
              .when(key_bad, F.lit("missing_key"))
              .when(code_bad, F.lit("bad_code")))
    return df.select(*lines.columns, "_raw", reason.alias("reason"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, reason) of every rejected physical line, copies included."""
    return rejected(parse_lines(lines))


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def loaded_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines with their raw fields; identical lines of a file load once, at the smallest line_no.

    A trailing carriage return is no part of a line.
    """
    return loaded(parse_lines(lines))


def loaded(parsed: DataFrame) -> DataFrame:
    ok = parsed.where(F.col("reason").isNull())
    # Identical lines have identical fields: a hash aggregate keeps the first line number.
    text = F.regexp_replace("line", r"\r\z", "").alias("line")
    return ok.groupBy("file_name", text).agg(F.min("line_no").alias("line_no"), F.first("_raw").alias("_raw"))


def typed_frames(loaded: DataFrame, *keep: str) -> DataFrame:
    """Wide typed table: file_name, line_no, columns to keep, and one double column per field."""
    return loaded.select("file_name", "line_no", *keep, *[_value(F.col("_raw"), name).alias(name) for name in FIELDS])


def long_values(loaded: DataFrame) -> DataFrame:
    """One row per loaded line and field: file_name, line_no, field, value."""
    names = F.array(*[F.lit(n) for n in FIELDS])
    return loaded.select("file_name", "line_no", F.posexplode("_raw").alias("_i", "_s")).select(
        "file_name", "line_no", F.element_at(names, F.col("_i") + 1).alias("field"),
        _clean_field(F.col("_s")).try_cast("double").alias("value"))


def typed_long_values(typed: DataFrame) -> DataFrame:
    """The long form of a written typed table."""
    arr = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("value")) for n in FIELDS])
    return typed.select("file_name", "line_no", F.explode(arr).alias("_s")).select(
        "file_name", "line_no", "_s.field", "_s.value")


def load(lines: DataFrame, out_dir: str, mode: str = "overwrite") -> dict[str, str]:
    """Write the typed table of loaded lines and the quarantine of rejected ones."""
    paths = {"frames": f"{out_dir}/frames", "quarantine": f"{out_dir}/quarantine"}
    parsed = checkpointed(parse_lines(lines))
    typed_frames(loaded(parsed)).write.mode(mode).parquet(paths["frames"])
    rejected(parsed).write.mode(mode).parquet(paths["quarantine"])
    return paths
