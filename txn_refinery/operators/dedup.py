"""Repeated ids, repeated records and re-landed files.

Records compare on the nine record fields with NULL equal to NULL; Spark normalises NaN in
grouping keys, so NaN equals NaN as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txn_refinery.functions.keys import batch_epoch, batch_index
from txn_refinery.schema import RECORD_FIELDS


def dedup_exact_records(df: DataFrame) -> DataFrame:
    """One row per distinct record, whichever files it was landed in."""
    return df.select(*RECORD_FIELDS).distinct()


#: Fields that break ties between versions equal on epoch, index, event text and amount.
TIE_BREAK_FIELDS = ("cliente_nome", "cliente_cpf", "cartao", "cidade", "estado", "parcelas")


def version_order(key: str = "arquivo") -> F.Column:
    """Newest-version sort key: batch epoch, batch index, event text, amount (NULL lowest),
    then the remaining fields, so that the choice never depends on row order."""
    return F.struct(
        batch_epoch(F.col(key)).alias("e"),
        batch_index(F.col(key)).alias("i"),
        F.col("data_evento").alias("t"),
        F.col("valor").alias("v"),
        *[F.col(c) for c in TIE_BREAK_FIELDS],
    )


def dedup_latest_by_id(df: DataFrame, key: str = "arquivo") -> DataFrame:
    """The newest version of each non-NULL id, all columns kept.

    ``max_by`` runs as a partial aggregate, so each task sends one candidate per id to the shuffle.
    """
    columns = [c for c in df.columns]
    latest = (
        df.where(F.col("id_transacao").isNotNull())
        .groupBy("id_transacao")
        .agg(F.max_by(F.struct(*columns), version_order(key)).alias("_row"))
    )
    return latest.select("_row.*")


def duplicate_ids_report(df: DataFrame, key: str = "arquivo") -> DataFrame:
    """Ids on two or more rows, with their copies, distinct files and distinct versions.

    Ids are counted first, so that only the rows of repeated ones take part in the distinct counts.
    """
    record = F.struct(*RECORD_FIELDS)
    copies = df.where(F.col("id_transacao").isNotNull()).groupBy("id_transacao").agg(F.count(F.lit(1)).alias("copias")).where("copias >= 2")
    return (
        df.join(copies, "id_transacao")
        .groupBy("id_transacao", "copias")
        .agg(F.count_distinct(key).alias("arquivos"), F.count_distinct(record).alias("versoes"))
    )


def _row_hash(seed: int) -> F.Column:
    # 31-bit row hashes: their per-file sums cannot overflow a long below 2**32 rows per file
    # the hash passes over NULLs, so each field's NULL flag is hashed too
    flags = [F.col(c).isNull() for c in RECORD_FIELDS]
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in RECORD_FIELDS], *flags), F.lit(2**31))


def relanded_files_report(df: DataFrame, key: str = "arquivo") -> DataFrame:
    """Files whose records repeat, as a multiset, those of an earlier file (by epoch, then index).

    A file's content is summarised by its row count and three independent sums of 31-bit row
    hashes, an order-free multiset fingerprint. Only those per-file summaries are shuffled.
    """
    per_file = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("registros"),
        F.sum(_row_hash(17)).alias("_h1"),
        F.sum(_row_hash(9173)).alias("_h2"),
        F.sum(_row_hash(52361)).alias("_h3"),
    )
    order = [batch_epoch(F.col(key)), batch_index(F.col(key)), F.col(key)]
    w = Window.partitionBy("registros", "_h1", "_h2", "_h3").orderBy(*order)
    return (
        per_file.withColumn("copia_de", F.first(key).over(w))
        .where(F.col("copia_de") != F.col(key))
        .select(key, "copia_de", "registros")
    )


def duplicate_uploads_report(files: DataFrame) -> DataFrame:
    """Keys whose non-empty body equals, byte for byte, the body of an earlier file.

    Files are ordered by modification time, then key; a key listed twice is one file. Bodies
    are grouped by their SHA-256 and length, so only fixed-size digests are shuffled. The first file
    of each body is an aggregate joined back, so a body uploaded very often is split over tasks.
    """
    listing = (
        files.where(F.length("conteudo") > 0)
        .select("caminho", "modificado_em", F.sha2("conteudo", 256).alias("_d"), F.length("conteudo").alias("_n"))
        .dropDuplicates(["caminho"])
    )
    first = listing.groupBy("_d", "_n").agg(F.min_by("caminho", F.struct("modificado_em", "caminho")).alias("copia_de"))
    return (
        listing.join(first, ["_d", "_n"])
        .where(F.col("copia_de") != F.col("caminho"))
        .select("caminho", "copia_de")
    )
