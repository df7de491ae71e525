"""Masks for taxpayer (CPF) and card numbers.

The default masks reproduce the silver stage: they fail open, leaving values that do not match
their pattern in clear. The strict masks fail closed and never show more than the check digits
of a CPF or the last four digits of a card.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txn_refinery.functions.text import digits_only

#: Every dotted nine-digit CPF body, anywhere in the value, and what replaces it.
TAX_ID_PATTERN = r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}"
TAX_ID_MASK = "***.***.***"

#: Twelve leading card digits, and what replaces them (three starred groups and a space).
CARD_PATTERN = r"^[0-9]{12}"
CARD_MASK = "**** **** **** "


def mask_tax_id(c: Column) -> Column:
    """Replace each ``ddd.ddd.ddd`` run with ``***.***.***``; everything else stays."""
    return F.regexp_replace(c, TAX_ID_PATTERN, TAX_ID_MASK)


def mask_card(c: Column) -> Column:
    """Replace 12 leading digits with ``'**** **** **** '``; everything else stays."""
    return F.regexp_replace(c, CARD_PATTERN, CARD_MASK)


def mask_tax_id_strict(c: Column) -> Column:
    """Show only the two check digits of an 11-digit CPF; hide any other non-NULL value."""
    d = digits_only(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.length(d) == 11, F.concat(F.lit("***.***.***-"), F.substring(d, 10, 2)))
        .otherwise(F.lit("***.***.***-**"))
    )


def mask_card_strict(c: Column) -> Column:
    """Show only the last four digits of a 12-to-19-digit card; hide any other non-NULL value."""
    d = digits_only(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.length(d).between(12, 19), F.concat(F.lit(CARD_MASK), F.substring(d, -4, 4)))
        .otherwise(F.lit("**** **** **** ****"))
    )


#: The silver stage's rules: source column -> (masked column, mask).
DEFAULT_RULES = {
    "cliente_cpf": ("cpf_mascarado", mask_tax_id),
    "cartao": ("cartao_tokenizado", mask_card),
}

#: The same columns under the fail-closed masks.
STRICT_RULES = {
    "cliente_cpf": ("cpf_mascarado", mask_tax_id_strict),
    "cartao": ("cartao_tokenizado", mask_card_strict),
}
