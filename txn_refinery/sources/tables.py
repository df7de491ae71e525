"""Input tables kept as one Parquet file or folder per table under a common root."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and column choices push down into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bronze_records(spark: SparkSession, root: str) -> DataFrame:
    """Bronze records already landed, one row per JSON object, with the file it came in."""
    return read_table(spark, root, "transacoes_brutas")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of batch files under the bronze root: ``caminho``, ``modificado_em``, ``conteudo``."""
    return read_table(spark, root, "lotes_json")


def states(spark: SparkSession, root: str) -> DataFrame:
    """The 27 Brazilian states: ``uf``, ``nome``, ``regiao``."""
    return read_table(spark, root, "estados")
