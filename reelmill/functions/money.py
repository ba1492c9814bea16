"""Read budgets written as free text, such as ``$4 000 000`` or ``61 000 000 руб.``, and add up takings."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    try_element_at,
    when,
)
from pyspark.sql.types import DecimalType

# Maps the currency symbols used in budgets to currency codes. Amounts without a symbol are in USD.
CURRENCY_SYMBOLS = {
    "": "USD",
    "$": "USD",
    "€": "EUR",
    "¥": "JPY",
    "£": "GBP",
    "руб.": "RUB",
}

# Currencies that are obsolete or have no exchange rate. Budgets in these are excluded from the profit ranking.
EXCLUDED_CURRENCIES = tuple(
    "UAH COP RUR IRR TWD VEB FIM FRF DEM ATS ITL ARS NGN CLP BGL ESP JMD IEP BEF".split()
)

# Box office columns that make up a film's total gross, all in USD.
GROSS_COLUMNS = ("budget.grossWorld", "budget.grossRu", "budget.grossUsa")

MONEY_TYPE = DecimalType(38, 8)
MAX_AMOUNT_DIGITS = 18


def parse_budget_currency(budget: Column) -> Column:
    """Extract the currency by stripping digits and ASCII spaces, then mapping known symbols to currency codes."""
    raw_currency = regexp_replace(budget, "[0-9 ]+", "")
    symbol_to_code = map_from_arrays(
        lit(list(CURRENCY_SYMBOLS)), lit(list(CURRENCY_SYMBOLS.values()))
    )
    return coalesce(try_element_at(symbol_to_code, raw_currency), raw_currency)


def parse_budget_amount(budget: Column) -> Column:
    """Parse all digits of a budget as one bigint; null if there are none or more than ``MAX_AMOUNT_DIGITS``."""
    digits = regexp_replace(budget, "[^0-9]+", "")
    return when(length(digits).between(1, MAX_AMOUNT_DIGITS), digits.try_cast("bigint"))


def convert_to_usd(amount: Column, usd_per_unit: Column) -> Column:
    """Convert to USD with exact decimal arithmetic; single-precision floats lose whole dollars on large budgets."""
    return (amount.cast(DecimalType(MAX_AMOUNT_DIGITS, 0)) * usd_per_unit).cast(
        MONEY_TYPE
    )


def has_gross(columns: Sequence[str] = GROSS_COLUMNS) -> Column:
    """Check whether any gross column is non-null. Zero counts as a known value."""
    return coalesce(*columns).isNotNull()


def total_gross(columns: Sequence[str] = GROSS_COLUMNS) -> Column:
    """Sum the gross columns as decimals to avoid overflow, treating nulls as zero."""
    return reduce(
        operator.add,
        [coalesce(column, lit(0)).cast("decimal(19,0)") for column in columns],
    )
