"""Facts carried by a batch-file key ``raw/ano=YYYY/mes=MM/dia=DD/lote_<epoch>_<i>.json``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_DIRS = r"ano=([0-9]{4})/mes=([0-9]{2})/dia=([0-9]{2})/"
_BATCH_NAME = r"lote_([0-9]+)_([0-9]+)\.json$"


def _group(key: Column, pattern: str, idx: int) -> Column:
    return F.nullif(F.regexp_extract(key, pattern, idx), F.lit(""))


def folder_year(key: Column) -> Column:
    """Text of the ``ano=`` folder, as stored; NULL when the key has no date folders."""
    return _group(key, _DATE_DIRS, 1)


def folder_month(key: Column) -> Column:
    """Text of the ``mes=`` folder, as stored."""
    return _group(key, _DATE_DIRS, 2)


def folder_day(key: Column) -> Column:
    """Text of the ``dia=`` folder, as stored."""
    return _group(key, _DATE_DIRS, 3)


def ingestion_date(key: Column) -> Column:
    """The ingestion date named by the key's date folders; NULL when absent or impossible."""
    return F.to_date(
        F.try_make_timestamp_ntz(
            folder_year(key).try_cast("int"),
            folder_month(key).try_cast("int"),
            folder_day(key).try_cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        )
    )


def ingestion_month(key: Column) -> Column:
    """``'YYYY-MM'`` of the ingestion date."""
    return F.date_format(ingestion_date(key), "yyyy-MM")


def batch_epoch(key: Column) -> Column:
    """The ``<epoch>`` of ``lote_<epoch>_<i>.json``: seconds on the producer's clock."""
    return _group(key, _BATCH_NAME, 1).try_cast("bigint")


def batch_index(key: Column) -> Column:
    """The ``<i>`` of ``lote_<epoch>_<i>.json``: the file's place in its run."""
    return _group(key, _BATCH_NAME, 2).try_cast("bigint")


def is_data_file(key: Column) -> Column:
    """A landed object holds records only when its key ends in ``.json``."""
    return key.endswith(".json")
