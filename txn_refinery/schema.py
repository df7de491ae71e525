"""Column names and schemas of the bronze record."""

from pyspark.sql import types as T

#: The eight fields every producer sends, in the order of a bronze record.
BRONZE_FIELDS = (
    "id_transacao",
    "data_evento",
    "valor",
    "cliente_nome",
    "cliente_cpf",
    "cartao",
    "cidade",
    "estado",
)

#: A bronze record: the eight fields plus ``parcelas``, which newer producers add.
RECORD_FIELDS = BRONZE_FIELDS + ("parcelas",)

#: Text fields of a record; ``valor`` is a double and ``parcelas`` a whole number.
TEXT_FIELDS = tuple(f for f in RECORD_FIELDS if f not in ("valor", "parcelas"))

#: Columns a silver row carries, in order.
SILVER_COLUMNS = (
    "id_transacao",
    "data_evento",
    "valor",
    "cliente_nome",
    "cidade",
    "estado",
    "parcelas",
    "cpf_mascarado",
    "cartao_tokenizado",
    "data_processamento",
)

#: Folder partition columns of the bronze layout ``raw/ano=YYYY/mes=MM/dia=DD/``.
DATE_FOLDERS = ("ano", "mes", "dia")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.DoubleType() if name == "valor" else T.LongType() if name == "parcelas" else T.StringType(),
            True,
        )
        for name in RECORD_FIELDS
    ]
)

#: A landed bronze folder read back with its zero-padded date folders as text.
LANDED_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields) + [T.StructField(name, T.StringType(), True) for name in DATE_FOLDERS]
)
