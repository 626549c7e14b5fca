"""Loading extracts into the typed detail tables.

Per table: read with the declared schema, deduplicate (whole row, or the
first stored row per key for exchange rates), check NOT NULL, length and key
constraints, then append (postings) or upsert by key (everything else).
A batch that breaks a constraint is not written and the load fails. Each
load run is recorded in the run log.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks import schemas as S
from ledgerworks.functions.codes import normalize_code
from ledgerworks.operators.dedup import distinct_with_copies, first_per_key
from ledgerworks.plans.deals import parse_product_dates
from ledgerworks.plans.inputs import read
from ledgerworks.plans.quality import row_checks, rows_sharing_keys
from ledgerworks.session import matching_paths
from ledgerworks.sources.extracts import read_csv
from ledgerworks.sources.warehouse import Warehouse


class ConstraintError(ValueError):
    """An extract breaks a constraint of its target table; nothing was written."""


@dataclass(frozen=True)
class LoadPolicy:
    """How one extract reaches its table: file layout, dedup rule and write policy."""

    spec: S.TableSpec
    first_per_key: bool = False
    append: bool = False
    replace: bool = False
    sep: str = ";"
    encoding: str = "UTF-8"
    code_columns: tuple[str, ...] = ()


# Write policy of every extract: postings and deals are appended, rates keep
# the first row per key, products replace their table, everything else is
# deduplicated and upserted by key. Currency codes may arrive as '643.0'.
POLICIES = {
    "ft_posting_f": LoadPolicy(S.FT_POSTING_F, append=True),
    "md_account_d": LoadPolicy(S.MD_ACCOUNT_D),
    "ft_balance_f": LoadPolicy(S.FT_BALANCE_F),
    "md_currency_d": LoadPolicy(S.MD_CURRENCY_D, encoding="ISO-8859-1", code_columns=("currency_code",)),
    "md_exchange_rate_d": LoadPolicy(S.MD_EXCHANGE_RATE_D, first_per_key=True),
    "md_ledger_account_s": LoadPolicy(S.MD_LEDGER_ACCOUNT_S),
    "deal_info": LoadPolicy(S.DEAL_INFO, append=True, sep=",", encoding="latin-1"),
    "product": LoadPolicy(S.PRODUCT, replace=True, sep=",", encoding="cp1251"),
}

# File stems that name another table.
FILE_TABLES = {"product_info": "product"}


COPIES = "_copies"


def prepare(extract: DataFrame, policy: LoadPolicy) -> DataFrame:
    """Normalise codes and deduplicate an extract the way its table is loaded.

    Each kept row carries ``_copies``, the number of extract rows it stands
    for, so the rows read are known without a second scan of the extract.
    """
    for c in policy.code_columns:
        extract = extract.withColumn(c, normalize_code(F.col(c)))
    if policy.spec.name == "product":
        return distinct_with_copies(parse_product_dates(extract), COPIES)
    if policy.first_per_key:
        return first_per_key(extract, list(policy.spec.key), copies=COPIES)
    return distinct_with_copies(extract, COPIES)


def staged_and_checked(wh: Warehouse, prepared: DataFrame, policy: LoadPolicy) -> tuple[DataFrame, int, int]:
    """The stored batch and the rows read and kept; ``ConstraintError`` lists every violated rule.

    Rows are counted and checked while they are written. Only repeated keys
    take a pass of their own, over the stored key columns.
    """
    spec, seen = policy.spec, Observation()
    checks = row_checks(spec)
    counts = [count.alias(f"{rule}({column})") for rule, column, count in checks]
    batch = wh.staged(prepared.observe(seen, F.sum(COPIES).alias("read"), F.count(F.lit(1)).alias("kept"), *counts))
    found = seen.get
    read_rows, kept_rows = found.pop("read") or 0, found.pop("kept")
    if spec.key and not policy.first_per_key:
        found[f"key({','.join(spec.key)})"] = rows_sharing_keys(batch, spec).first()[0]
    broken = [f"{rule}={rows}" for rule, rows in found.items() if rows]
    if broken:
        raise ConstraintError(f"{spec.name}: {', '.join(broken)}")
    return batch.drop(COPIES), read_rows, kept_rows


def load_batches(wh: Warehouse, extracts: dict[str, DataFrame]) -> DataFrame:
    """Load several extracts in one logged run; returns rows read and written per table.

    Every batch is prepared, staged and checked before any table is
    written, so a violation anywhere writes nothing.
    """
    staged = {}
    counts = []
    with wh.logged_run("insert", ",".join(extracts), "load extracts"):
        for name, extract in extracts.items():
            policy = POLICIES[name]
            staged[name], *rows = staged_and_checked(wh, prepare(extract, policy), policy)
            counts.append((name, *rows))
        for name, batch in staged.items():
            policy = POLICIES[name]
            if policy.append:
                wh.append(policy.spec, batch)
            elif policy.replace:
                wh.full_refresh(policy.spec, batch)
            else:
                wh.upsert(policy.spec, batch)
    schema = "table_name string, rows_read bigint, rows_written bigint"
    return wh.spark.createDataFrame(counts, schema)


def read_csv_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """An extract file in the layout its loader expects (header in any case)."""
    policy = POLICIES[name]
    schema = S.PRODUCT_EXTRACT if policy.spec.name == "product" else policy.spec.row_schema
    return read_csv(spark, path, schema, sep=policy.sep, encoding=policy.encoding,
                    with_order=policy.first_per_key)


def extract_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Table name -> path of every ``<table>.csv`` in ``folder``, a file or a folder of part files.

    A file that belongs to no table, or a second one for the same table, is
    an error: leaving it out would lose rows unseen.
    """
    found = {}
    for path in matching_paths(spark, f"{folder}/*.csv"):
        stem = path.rsplit("/", 1)[-1][: -len(".csv")].lower()
        name = FILE_TABLES.get(stem, stem)
        if name not in POLICIES:
            raise ValueError(f"no table takes {path}")
        if name in found:
            raise ValueError(f"{path} and {found[name]} both belong to {name}")
        found[name] = path
    return found


def load_directory(wh: Warehouse, folder: str) -> DataFrame:
    """Load every extract file of a folder into its table, in one checked, logged run.

    Each file goes to the table named by its stem, with that table's
    delimiter, encoding, dedup rule and write policy. Returns rows read and
    written per table.
    """
    files = extract_files(wh.spark, folder)
    return load_batches(wh, {name: read_csv_extract(wh.spark, path, name) for name, path in sorted(files.items())})


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: values present, different ones, and for text the last in code point order. Reads the table once."""
    def row(field) -> Column:
        column = F.col(field.name)
        last = F.max(column) if field.dataType == T.StringType() else F.lit(None).cast("string")
        return F.struct(F.lit(field.name).alias("column_name"), F.count(column).alias("filled"),
                        F.count_distinct(column).alias("distinct_values"), last.alias("last_text"))

    rows = table.agg(F.array(*(row(field) for field in table.schema.fields)).alias("columns"))
    return rows.select(F.lit(name).alias("table_name"), F.inline("columns"))


def load_and_profile(wh: Warehouse, folder: str) -> DataFrame:
    """Load a folder of extracts, then profile every column of the tables it went to."""
    loaded = [r.table_name for r in load_directory(wh, folder).collect()]
    return reduce(DataFrame.unionByName, (column_profile(wh.table(POLICIES[name].spec), name) for name in loaded))


def _extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read(spark, source_dir, name, with_order=POLICIES[name].first_per_key)


def _load_one(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = Warehouse.scratch(spark, "load")
    load_batches(wh, {name: _extract(spark, source_dir, name)})
    return wh.table(POLICIES[name].spec)


def load_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the posting extract (repeats dropped within it) to an empty postings table."""
    return _load_one(spark, source_dir, "ft_posting_f")


def load_account_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert account versions after dedup and constraint checks."""
    return _load_one(spark, source_dir, "md_account_d")


def load_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert exchange rates, keeping the first stored row of each date and currency."""
    return _load_one(spark, source_dir, "md_exchange_rate_d")


def load_ledger_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the chart of ledger accounts (all 28 columns); shows key, dates, chapter and name."""
    return _load_one(spark, source_dir, "md_ledger_account_s").select(
        "ledger_account", "start_date", "end_date", "chapter", "characteristic", "ledger_account_name")


def load_balance_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the balance snapshot extract."""
    return _load_one(spark, source_dir, "ft_balance_f")


LEDGER_EXTRACT_NAMES = ("ft_posting_f", "md_account_d", "ft_balance_f", "md_exchange_rate_d", "md_ledger_account_s")


def load_ledger_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the five ledger extracts into empty detail tables; rows read and written per extract."""
    wh = Warehouse.scratch(spark, "load")
    return load_batches(wh, {n: _extract(spark, source_dir, n) for n in LEDGER_EXTRACT_NAMES})


def create_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create every layer and table, and list the columns that the catalog then holds."""
    wh = Warehouse.scratch(spark, "create")
    wh.create_tables()
    columns = [(wh.database(spec.layer), spec.name, place, field.name, field.dataType.simpleString(),
                field.name in spec.partition_by)
               for spec in wh.specs.values() for place, field in enumerate(spark.table(wh.name(spec)).schema.fields)]
    return spark.createDataFrame(columns, "database string, table_name string, position int, column_name string, "
                                          "data_type string, is_partition boolean")
