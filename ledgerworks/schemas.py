"""Declared schemas, keys and column widths of every warehouse table."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

MONEY = T.DecimalType(23, 8)
RATE = T.DecimalType(14, 8)
SUM_MONEY = T.DecimalType(38, 8)


_SIMPLE_TYPES = {"date": T.DateType(), "bigint": T.LongType(), "int": T.IntegerType(),
                 "string": T.StringType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
                 "double": T.DoubleType()}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _schema(spec: str) -> T.StructType:
    """A StructType from ``"name type, name type, ..."`` (usable before a session exists)."""
    fields = []
    for item in spec.replace(", ", ",").replace(",8)", ";8)").split(","):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name.strip("`"), _type(type_name.strip().replace(";", ","))))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """What a warehouse table looks like and how loads treat it."""

    layer: str
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    # (bucket column, source column, number of buckets): a partition column
    # derived as a hash bucket of the source, so rewrites can be limited to
    # the buckets of the rows that changed.
    bucket: tuple[str, str, int] | None = None

    @property
    def columns(self) -> list[str]:
        """Columns users see (a derived bucket column is storage detail)."""
        return self.row_schema.names

    @property
    def row_schema(self) -> T.StructType:
        """The columns users see, with their types."""
        hidden = {self.bucket[0]} if self.bucket else set()
        return T.StructType([f for f in self.schema.fields if f.name not in hidden])

    def in_buckets(self, source: str, count: int) -> TableSpec:
        """The same table, stored by a hash of ``source``, so that a batch meets only rows that can share its keys."""
        column = f"{source}_bucket"
        return replace(self, schema=T.StructType([*self.schema.fields, T.StructField(column, T.IntegerType())]),
                       partition_by=(column,), bucket=(column, source, count))


FT_POSTING_F = TableSpec(
    "ds", "ft_posting_f",
    _schema("oper_date date, credit_account_rk bigint, debet_account_rk bigint, "
            "credit_amount decimal(23,8), debet_amount decimal(23,8)"),
    not_null=("oper_date", "credit_account_rk", "debet_account_rk"),
    partition_by=("oper_date",),
)

MD_ACCOUNT_D = TableSpec(
    "ds", "md_account_d",
    _schema("data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
            "char_type string, currency_rk bigint, currency_code string"),
    key=("data_actual_date", "account_rk"),
    not_null=("data_actual_date", "data_actual_end_date", "account_rk", "account_number", "char_type",
              "currency_rk", "currency_code"),
    lengths={"account_number": 20, "char_type": 1, "currency_code": 3},
)

FT_BALANCE_F = TableSpec(
    "ds", "ft_balance_f",
    _schema("on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(23,8)"),
    key=("on_date", "account_rk"),
    not_null=("on_date", "account_rk"),
    partition_by=("on_date",),
)

MD_CURRENCY_D = TableSpec(
    "ds", "md_currency_d",
    _schema("currency_rk bigint, data_actual_date date, data_actual_end_date date, currency_code string, "
            "code_iso_char string"),
    key=("currency_rk", "data_actual_date"),
    not_null=("currency_rk", "data_actual_date"),
    lengths={"currency_code": 3, "code_iso_char": 3},
)

MD_EXCHANGE_RATE_D = TableSpec(
    "ds", "md_exchange_rate_d",
    _schema("data_actual_date date, data_actual_end_date date, currency_rk bigint, "
            "reduced_cource decimal(14,8), code_iso_num string"),
    key=("data_actual_date", "currency_rk"),
    not_null=("data_actual_date", "currency_rk"),
)

MD_LEDGER_ACCOUNT_S = TableSpec(
    "ds", "md_ledger_account_s",
    _schema("chapter string, chapter_name string, section_number int, section_name string, "
            "subsection_name string, ledger1_account int, ledger1_account_name string, ledger_account int, "
            "ledger_account_name string, characteristic string, is_resident int, is_reserve int, "
            "is_reserved int, is_loan int, is_reserved_assets int, is_overdue int, is_interest int, "
            "pair_account string, start_date date, end_date date, is_rub_only int, main_term string, "
            "main_term_measure string, max_term string, max_term_measure string, "
            "ledger_acc_full_name_transmit string, is_revaluation string, is_correct string"),
    key=("ledger_account", "start_date"),
    not_null=("ledger_account", "start_date"),
    # Declared widths of the chart's text columns.
    lengths={"chapter": 1, "chapter_name": 16, "section_name": 22, "subsection_name": 21,
             "ledger1_account_name": 47, "ledger_account_name": 153, "characteristic": 1,
             "pair_account": 5, "main_term": 1, "main_term_measure": 1, "max_term": 1,
             "max_term_measure": 1, "ledger_acc_full_name_transmit": 1, "is_revaluation": 1,
             "is_correct": 1},
)

DM_ACCOUNT_TURNOVER_F = TableSpec(
    "dm", "dm_account_turnover_f",
    _schema("account_rk bigint, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), "
            "debet_amount decimal(23,8), debet_amount_rub decimal(23,8), on_date date"),
    partition_by=("on_date",),
)

DM_ACCOUNT_BALANCE_F = TableSpec(
    "dm", "dm_account_balance_f",
    _schema("account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8), on_date date"),
    partition_by=("on_date",),
)

F101_COLUMNS = ("from_date date, to_date date, chapter string, ledger_account string, characteristic string, "
                "balance_in_rub decimal(23,8), balance_in_val decimal(23,8), balance_in_total decimal(23,8), "
                "turn_deb_rub decimal(23,8), turn_deb_val decimal(23,8), turn_deb_total decimal(23,8), "
                "turn_cre_rub decimal(23,8), turn_cre_val decimal(23,8), turn_cre_total decimal(23,8), "
                "balance_out_rub decimal(23,8), balance_out_val decimal(23,8), balance_out_total decimal(23,8)")
F101_SCHEMA = _schema(F101_COLUMNS)

# The report table is sliced by period; the period columns go last because
# Spark stores partition columns after the data columns.
DM_F101_ROUND_F = TableSpec(
    "dm", "dm_f101_round_f",
    T.StructType([f for f in F101_SCHEMA.fields if f.name not in ("from_date", "to_date")]
                 + [F101_SCHEMA["from_date"], F101_SCHEMA["to_date"]]),
    lengths={"chapter": 1, "ledger_account": 5, "characteristic": 1},
    partition_by=("from_date", "to_date"),
)

DM_F101_ROUND_F_V2 = TableSpec("dm", "dm_f101_round_f_v2", F101_SCHEMA)

LOG_TABLE = TableSpec(
    "logs", "log_table",
    _schema("id string, event string, event_time timestamp, username string, query_text string, "
            "`database` string, action string, `table` string, slice_start date, slice_end date"),
)

DEAL_INFO = TableSpec(
    "rd", "deal_info",
    _schema("deal_rk bigint, deal_num string, deal_name string, deal_sum decimal(23,8), client_rk bigint, "
            "agreement_rk bigint, deal_start_date date, department_rk bigint, product_rk bigint, "
            "deal_type_cd string, effective_from_date date, effective_to_date date"),
).in_buckets("deal_rk", 32)  # the count belongs to the stored table

LOAN_HOLIDAY = TableSpec(
    "rd", "loan_holiday",
    _schema("deal_rk bigint, loan_holiday_type_cd string, loan_holiday_start_date date, "
            "loan_holiday_finish_date date, loan_holiday_fact_finish_date date, loan_holiday_finish_flg boolean, "
            "loan_holiday_last_possible_date date, effective_from_date date, effective_to_date date"),
)

PRODUCT = TableSpec(
    "rd", "product",
    _schema("product_rk bigint, product_name string, effective_from_date date, effective_to_date date"),
)

PRODUCT_EXTRACT = _schema("product_rk bigint, product_name string, effective_from_date string, "
                          "effective_to_date string")

CLIENT = TableSpec(
    "dm", "client",
    _schema("client_rk bigint, effective_from_date date, effective_to_date date, client_name string, "
            "client_type_cd string, inn string, department_rk bigint"),
)

ACCOUNT = TableSpec("rd", "account", _schema("account_rk bigint, department_rk bigint, currency_cd string"),
                    key=("account_rk",))

ACCOUNT_BALANCE = TableSpec(
    "rd", "account_balance",
    _schema("account_rk bigint, effective_date date, account_in_sum decimal(23,8), account_out_sum decimal(23,8)"),
    key=("account_rk", "effective_date"),
    not_null=("account_rk", "effective_date"),
)

DICT_CURRENCY = TableSpec("dm", "dict_currency", _schema("currency_cd string, currency_name string"),
                          key=("currency_cd",))

LOAN_HOLIDAY_INFO = TableSpec(
    "dm", "loan_holiday_info",
    _schema("deal_rk bigint, effective_from_date date, effective_to_date date, agreement_rk bigint, "
            "client_rk bigint, department_rk bigint, product_rk bigint, product_name string, "
            "deal_type_cd string, deal_start_date date, deal_name string, deal_number string, "
            "deal_sum decimal(23,8), loan_holiday_type_cd string, loan_holiday_start_date date, "
            "loan_holiday_finish_date date, loan_holiday_fact_finish_date date, "
            "loan_holiday_finish_flg boolean, loan_holiday_last_possible_date date"),
)

ACCOUNT_BALANCE_TURNOVER = TableSpec(
    "dm", "account_balance_turnover",
    _schema("account_rk bigint, currency_name string, department_rk bigint, effective_date date, "
            "account_in_sum decimal(23,8), account_out_sum decimal(23,8)"),
)

LEDGER_EXTRACTS = (FT_POSTING_F, MD_ACCOUNT_D, FT_BALANCE_F, MD_EXCHANGE_RATE_D, MD_LEDGER_ACCOUNT_S)

ALL_TABLES = (FT_POSTING_F, MD_ACCOUNT_D, FT_BALANCE_F, MD_CURRENCY_D, MD_EXCHANGE_RATE_D, MD_LEDGER_ACCOUNT_S,
              DM_ACCOUNT_TURNOVER_F, DM_ACCOUNT_BALANCE_F, DM_F101_ROUND_F, DM_F101_ROUND_F_V2, LOG_TABLE,
              DEAL_INFO, LOAN_HOLIDAY, PRODUCT, CLIENT, ACCOUNT, ACCOUNT_BALANCE, DICT_CURRENCY,
              LOAN_HOLIDAY_INFO, ACCOUNT_BALANCE_TURNOVER)

BY_NAME = {spec.name: spec for spec in ALL_TABLES}
