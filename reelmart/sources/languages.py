"""Fallback language lookup table for deliveries that do not include one."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.schemas import LANGUAGE_CODES


def load_iso_language_codes(spark: SparkSession) -> DataFrame:
    """Load all ISO 639-1 codes and their English names from the JVM's locale data."""
    locale = spark._jvm.java.util.Locale
    english = locale.ENGLISH
    rows = [
        (code, locale(code).getDisplayLanguage(english))
        for code in locale.getISOLanguages()
    ]
    return spark.createDataFrame(rows, LANGUAGE_CODES)
