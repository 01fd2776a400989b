"""Primary key, not-null and length constraints. Files do not enforce them, so jobs validate before writing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    when,
)

from loadbay.operators.scaling import materialize_lookup
from loadbay.schemas import DAY_KEY, MAX_METRIC_ID_LENGTH, TRANSACTION_KEY


@dataclass(frozen=True)
class NotNull:
    """Require a column to be non-null."""

    name: str
    column: str

    def is_broken(self) -> Column:
        """Return a predicate that matches rows violating the rule."""
        return col(self.column).isNull()


@dataclass(frozen=True)
class MaxLength:
    """Limit a string column to `limit` Unicode code points. Nulls are allowed."""

    name: str
    column: str
    limit: int

    def is_broken(self) -> Column:
        """Return a predicate that matches rows violating the rule."""
        return length(self.column) > self.limit


@dataclass(frozen=True)
class UniqueKey:
    """Forbid duplicate keys, even on identical rows. Keys containing nulls are left to `NotNull`."""

    name: str
    columns: Sequence[str]


class TableContract:
    """A table's validation rules, in reporting order. Exactly one must be a `UniqueKey`."""

    def __init__(self, *rules: NotNull | MaxLength | UniqueKey):
        (self.key,) = [rule for rule in rules if isinstance(rule, UniqueKey)]
        self.row_rules = [rule for rule in rules if rule is not self.key]
        self.rule_names = [rule.name for rule in rules]
        self.widths = {
            rule.column: rule.limit for rule in rules if isinstance(rule, MaxLength)
        }

    def without_lengths(self) -> TableContract:
        """Return the contract without its `MaxLength` rules, for tables with unbounded string columns."""
        return TableContract(
            self.key,
            *[rule for rule in self.row_rules if not isinstance(rule, MaxLength)],
        )


# Length limits match the column widths of the warehouse's database tables.
TRANSACTION_CONTRACT = TableContract(
    NotNull("null_id", "id"),
    UniqueKey("duplicate_id", TRANSACTION_KEY),
    NotNull("null_customer", "customer_id"),
    MaxLength("long_status", "last_status", 20),
    MaxLength("long_origin", "pos_origin", 50),
    MaxLength("long_destination", "pos_destination", 50),
)
DAILY_CONTRACT = TableContract(
    NotNull("null_id", "id"),
    NotNull("null_date", "runtime_date"),
    UniqueKey("duplicate_day", DAY_KEY),
    MaxLength("long_id", "id", MAX_METRIC_ID_LENGTH),
)
RAW_NAME_RULE = MaxLength("long_name", "file_name", 255)


def check_table_contract(
    df: DataFrame, contract: TableContract, per: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows`, a violation count per rule, and `passed` for each `per` group, or overall if `per` is empty.

    The unique key rule counts duplicated keys; all other rules count rows. Rows are partially aggregated by key before
    the shuffle, so neither a large group nor a hot key ends up in a single task.
    """
    key_counts_df = df.groupBy(*per, *contract.key.columns).agg(
        count("*").alias("copies"),
        *[count_if(rule.is_broken()).alias(rule.name) for rule in contract.row_rules],
    )
    violation_counts = {
        rule.name: _sum_or_zero(rule.name) for rule in contract.row_rules
    }
    violation_counts[contract.key.name] = count_if(_is_duplicate_key(contract.key))
    summary_df = key_counts_df.groupBy(*per).agg(
        _sum_or_zero("copies").alias("n_rows"),
        *[violation_counts[name].alias(name) for name in contract.rule_names],
    )
    return summary_df.withColumn("passed", sum(map(col, contract.rule_names)) == 0)


def find_violations(df: DataFrame, contract: TableContract) -> dict[str, int]:
    """Return the violation count for each failed rule. An empty result means the data can be loaded."""
    counts = check_table_contract(df, contract).first()
    return {name: counts[name] for name in contract.rule_names if counts[name]}


def with_violated_rules(
    df: DataFrame,
    contract: TableContract,
    per: Sequence[str] = (),
    output_col: str = "reasons",
) -> DataFrame:
    """Add the comma-separated names of the rules each row violates, or an empty string for a valid row."""
    keys = [*per, *contract.key.columns]
    duplicates_df = (
        df.groupBy(keys)
        .agg(count("*").alias("copies"))
        .filter(_is_duplicate_key(contract.key))
    )
    violations = {rule.name: rule.is_broken() for rule in contract.row_rules}
    violations[contract.key.name] = col("copies").isNotNull()
    names = concat_ws(
        ",", *[when(violations[name], name) for name in contract.rule_names]
    )
    return df.join(materialize_lookup(duplicates_df).for_join, keys, "left").select(
        *df.columns, names.alias(output_col)
    )


def _is_duplicate_key(key: UniqueKey) -> Column:
    is_duplicate = col("copies") > 1
    for name in key.columns:
        is_duplicate &= col(name).isNotNull()
    return is_duplicate


def _sum_or_zero(count_col: str) -> Column:
    return coalesce(F.sum(count_col), lit(0))
