"""Reading extracts: Parquet tables, delimited text files and their encodings.

Extracts are read lazily with a declared schema; nothing is inferred. When a
job needs "the first stored row", the reader adds the storage position
(``_file``, ``_pos``) at the scan, where Spark still knows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks.operators.dedup import ORDER_COLUMNS
from ledgerworks.schemas import TableSpec


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Column names trimmed and lower-cased, as extract headers arrive in any case."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def conform(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Bind columns by lower-cased name and cast to the declared types.

    A declared column missing from ``df`` becomes NULL; with ``strict`` an
    undeclared column is an error. Position columns pass through.
    """
    by_lower = {c.lower(): c for c in df.columns}
    declared = {f.name.lower() for f in schema.fields}
    unknown = [c for c in by_lower if c not in declared and c not in ORDER_COLUMNS]
    if strict and unknown:
        raise ValueError(f"columns not in the declared schema: {sorted(unknown)}")
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        cols.append((F.col(src).cast(f.dataType) if src else F.lit(None).cast(f.dataType)).alias(f.name))
    cols += [F.col(c) for c in ORDER_COLUMNS if c in df.columns]
    return df.select(*cols)


def _with_parquet_order(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.struct(F.lit(0).cast("long").alias("block"),
                              F.col("_metadata.row_index").alias("row")).alias("_pos"))


def read_table(spark: SparkSession, source_dir: str, name: str, spec: TableSpec | None = None,
               with_order: bool = False) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``, conformed to ``spec`` when given."""
    df = spark.read.parquet(table_path(source_dir, name))
    if with_order:
        df = _with_parquet_order(df)
    return conform(df, spec.row_schema) if spec is not None else df


# Encodings whose Python name Spark does not accept as is.
ENCODING_ALIASES = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "iso8859-1": "ISO-8859-1"}


def charset_of(encoding: str) -> tuple[str, bool]:
    """The charset that Spark reads or writes an encoding in, and whether its text then needs mapping to windows-1251."""
    name = ENCODING_ALIASES.get(encoding.lower(), encoding)
    cyrillic = name.lower().replace("-", "") in ("cp1251", "windows1251")
    return "ISO-8859-1" if cyrillic else name, cyrillic


def _cp1251_upper_half() -> tuple[str, str]:
    """Byte-for-byte map of the upper half of windows-1251, from Python's codec.

    Read as ISO-8859-1, byte b arrives as chr(b); translating to the cp1251
    character needs no session setting. The one undefined byte (0x98) maps
    to U+FFFD.
    """
    raw = bytes(range(0x80, 0x100))
    return raw.decode("latin-1"), raw.decode("cp1251", errors="replace")


def decode_cp1251(col: Column) -> Column:
    src, dst = _cp1251_upper_half()
    return F.translate(col, src, dst)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
             encoding: str = "UTF-8", with_order: bool = False, strict: bool = True) -> DataFrame:
    """Read a delimited file with a header in any letter case, all columns as text.

    Columns are then matched by lower-cased name and cast to ``schema``.
    ``encoding`` may be a Java charset, ``latin-1`` or ``cp1251``.
    """
    charset, cyrillic = charset_of(encoding)
    reader = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
              .option("escape", '"').option("inferSchema", False).option("enforceSchema", False)
              .option("encoding", charset))
    df = reader.csv(path)
    if cyrillic:
        df = df.select(*[decode_cp1251(F.col(c)).alias(c) for c in df.columns])
    df = lowercase_columns(df)
    df = df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in df.columns])
    if with_order:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.struct(F.col("_metadata.file_block_start").alias("block"),
                                F.monotonically_increasing_id().alias("row")).alias("_pos"))
    return conform(df, schema, strict=strict)


def plain_text(col: Column, data_type: T.DataType) -> Column:
    """Render a value as text for a delimited file: ISO dates, plain decimals."""
    if isinstance(data_type, T.DecimalType):
        # All decimals and no exponent, whatever the session makes of a cast: 0 is not 0E-8.
        return F.translate(F.format_number(col, data_type.scale), ",", "")
    if isinstance(data_type, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def encode_cp1251(col: Column) -> Column:
    """Text that has the bytes of windows-1251 when it is written as ISO-8859-1; other characters become '?'."""
    latin, cyrillic = _cp1251_upper_half()
    return F.translate(F.regexp_replace(col, f"[^\\x00-\\x7F{cyrillic}]", "?"), cyrillic, latin)


def write_csv(df: DataFrame, path: str, sep: str = ";", mode: str = "error", encoding: str = "UTF-8") -> None:
    """Write a header line and one line per row; NULL is an empty field, and text keeps its outer spaces.

    ``encoding`` may be a Java charset, ``latin-1`` or ``cp1251``; characters it lacks become '?'.
    """
    charset, cyrillic = charset_of(encoding)
    cols = [plain_text(F.col(f.name), f.dataType) for f in df.schema.fields]
    df = df.select(*((encode_cp1251(c) if cyrillic else c).alias(f.name) for c, f in zip(cols, df.schema.fields)))
    (df.write.mode(mode).option("header", True).option("sep", sep).option("encoding", charset)
       .option("quote", '"').option("escape", '"').option("nullValue", "").option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
