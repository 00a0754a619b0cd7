"""Jobs that cleanse the legacy payment feed (``payment_fields``), one field or all at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import cleansing as C
from feedloom.operators.near_ids import misspelt_ids
from feedloom.sources.tables import read_table


def _one(spark: SparkSession, folder: str, column: str, expr) -> DataFrame:
    feed = read_table(spark, folder, "payment_fields")
    return feed.select("record_id", expr(F.col(column)).alias("value"))


def trim_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Observations without outer spaces."""
    return _one(spark, folder, "des_observacion", C.trim_spaces)


def scrub_text(spark: SparkSession, folder: str) -> DataFrame:
    """Observations scrubbed of legacy junk."""
    return _one(spark, folder, "des_observacion", C.scrub_text)


def remove_commas(spark: SparkSession, folder: str) -> DataFrame:
    """Observations without commas."""
    return _one(spark, folder, "des_observacion", C.remove_commas)


def remove_token(spark: SparkSession, folder: str, token: str = "0353") -> DataFrame:
    """Ids without the token."""
    return _one(spark, folder, "cve_nss", lambda c: C.remove_token(c, token))


def default_missing_id(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with missing markers defaulted."""
    return _one(spark, folder, "cve_nss", C.default_missing_id)


def default_missing_folio(spark: SparkSession, folder: str) -> DataFrame:
    """Folios with missing markers defaulted."""
    return _one(spark, folder, "folio_incapacidad", C.default_missing_folio)


def default_missing_date(spark: SparkSession, folder: str) -> DataFrame:
    """Movement dates with missing markers defaulted."""
    return _one(spark, folder, "fec_movto_incidencia", C.default_missing_date)


def default_invalid_date(spark: SparkSession, folder: str) -> DataFrame:
    """Discount start dates kept when real, else defaulted."""
    return _one(spark, folder, "fec_ini_desc_info", C.default_invalid_date)


def implied_decimal(spark: SparkSession, folder: str, scales=(1, 2, 5, 6)) -> DataFrame:
    """Payment amounts read at several implied scales."""
    feed = read_table(spark, folder, "payment_fields")
    return feed.select("record_id", *[C.implied_decimal(F.col("imp_pago"), s).alias(f"value_{s}") for s in scales])


def decode_base62(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded values decoded from base 62."""
    return _one(spark, folder, "val_codificado", C.decode_base62)


def digits_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Day counts kept when all digits, else '0'."""
    return _one(spark, folder, "num_dias", C.digits_or_zero)


def recode_value(spark: SparkSession, folder: str, old: str = "0", new: str = "99") -> DataFrame:
    """Type codes with ``old`` recoded to ``new``."""
    return _one(spark, folder, "cve_tipo", lambda c: C.recode_value(c, old, new))


def add_prefix(spark: SparkSession, folder: str, prefix: str = "RSUA") -> DataFrame:
    """File names with the prefix prepended."""
    return _one(spark, folder, "nom_archivo", lambda c: C.add_prefix(c, prefix))


def normalize_name(spark: SparkSession, folder: str) -> DataFrame:
    """File names normalised."""
    return _one(spark, folder, "nom_archivo", C.normalize_name)


def extract_between(spark: SparkSession, folder: str, start: str = "[", end: str = "]") -> DataFrame:
    """The code between the marks of every message."""
    return _one(spark, folder, "des_mensaje", lambda c: C.extract_between(c, start, end))


# Each payment field and the cleansing it receives in the full pass.
PAYMENT_CLEANSING: dict[str, tuple[str, object]] = {
    "cve_nss": ("cve_nss", C.default_missing_id),
    "folio_incapacidad": ("folio_incapacidad", C.default_missing_folio),
    "fec_movto_incidencia": ("fec_movto_incidencia", C.default_missing_date),
    "fec_ini_desc_info": ("fec_ini_desc_info", C.default_invalid_date),
    "imp_pago": ("imp_pago", lambda c: C.implied_decimal(c, 2)),
    "val_codificado": ("val_codificado", C.decode_base62),
    "num_dias": ("num_dias", C.digits_or_zero),
    "cve_tipo": ("cve_tipo", C.recode_value),
    "des_observacion": ("des_observacion", C.scrub_text),
    "nom_archivo": ("nom_archivo", C.normalize_name),
    "error_code": ("des_mensaje", C.extract_between),
}


def cleanse_columns(
    df: DataFrame, plan: dict[str, tuple[str, object]] = PAYMENT_CLEANSING, keep=("record_id",)
) -> DataFrame:
    """Every planned output column from its source column, in one projection."""
    exprs: list[Column] = [fn(F.col(src)).alias(out) for out, (src, fn) in plan.items()]
    return df.select(*keep, *exprs)


def cleanse_payment_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every legacy payment field cleansed in one pass over the feed."""
    return cleanse_columns(read_table(spark, folder, "payment_fields"))


def misspelt_payment_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Payment ids one typing error away from another."""
    return misspelt_ids(read_table(spark, folder, "payment_fields"))
