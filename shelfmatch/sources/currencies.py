"""Default currency reference data for deployments without their own currency table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions.money import MAX_DECIMALS
from shelfmatch.sources.local import create_local_df
from shelfmatch.sources.tables import SCHEMAS


def load_iso_currencies(spark: SparkSession) -> DataFrame:
    """Load ISO 4217 currencies from the JVM, excluding units of account not used in prices."""
    available = spark._jvm.java.util.Currency.getAvailableCurrencies()
    rows = sorted(
        (currency.getCurrencyCode(), currency.getDefaultFractionDigits())
        for currency in available
    )
    supported = [
        (code, decimals) for code, decimals in rows if 0 <= decimals <= MAX_DECIMALS
    ]
    return create_local_df(spark, supported, SCHEMAS["currencies"])
