"""Keyed tokens that stand for customer and card numbers."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLOCK = 64  # bytes of a SHA-256 block


class Tokenizer:
    """HMAC-SHA-256 of text values under one secret key, as 64 hex digits, from built-in functions.

    Equal values have equal tokens under one key. Without the key nobody can compute a token, so trying
    all numbers doesn't reveal which one it stands for. Plans and logs don't show the key: queries
    read it from a one-row table instead of holding it as a constant.
    """

    def __init__(self, spark: SparkSession, secret: bytes):
        if not secret:
            raise ValueError("the secret key is empty")
        if len(secret) > _BLOCK:
            raise ValueError(f"the secret key is longer than {_BLOCK} bytes")
        key = secret.ljust(_BLOCK, b"\0")
        inner, outer = (bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))
        self._key = spark.createDataFrame([(inner, outer)], "de_dentro binary, de_fora binary")

    def token(self, value: Column) -> Column:
        """The token of a text value; NULL for NULL."""
        inner, outer = (self._key.select(c).scalar() for c in self._key.columns)
        digest = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
        return F.sha2(F.concat(outer, digest), 256)
