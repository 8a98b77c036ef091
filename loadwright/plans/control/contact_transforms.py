"""Registered transforms that contact cleaning chains can reference by name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadwright.functions.text import ascii_upper
from loadwright.operators.frames import drop_null_records
from loadwright.operators.transforms import TransformRegistry

CONTACT_TRANSFORMS = TransformRegistry()

HOME_COUNTRY = "US"


@CONTACT_TRANSFORMS.register("drop_null_email", category="filter")
def drop_null_email(contacts: DataFrame) -> DataFrame:
    """Drop contacts without an email address."""
    return drop_null_records(contacts, ["email"])


@CONTACT_TRANSFORMS.register("require_fax", category="filter")
def require_fax(contacts: DataFrame) -> DataFrame:
    """Drop contacts without a fax number."""
    return drop_null_records(contacts, ["fax"])


@CONTACT_TRANSFORMS.register("upper_country", category="normalise")
def upper_country(contacts: DataFrame) -> DataFrame:
    """Convert country codes to uppercase."""
    return contacts.withColumn("country_code", ascii_upper(col("country_code")))


@CONTACT_TRANSFORMS.register("fill_country", category="normalise")
def fill_country(contacts: DataFrame) -> DataFrame:
    """Fill null country codes with ``HOME_COUNTRY``."""
    return contacts.fillna({"country_code": HOME_COUNTRY})
