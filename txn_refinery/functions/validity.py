"""Format and check-digit classes of taxpayer and card numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txn_refinery.functions.text import strip_space


def _digit(d: Column, pos: int) -> Column:
    return F.substring(d, pos, 1).cast("int")


def _cpf_check(d: Column, count: int) -> Column:
    # Weighted sum of the first `count` digits with weights count+1 .. 2, then 11 - sum mod 11,
    # or 0 when the remainder is below 2.
    total = sum(_digit(d, i) * (count + 2 - i) for i in range(1, count + 1))
    rem = total % 11
    return F.when(rem < 2, F.lit(0)).otherwise(11 - rem)


def cpf_check_digits_ok(d: Column) -> Column:
    """True when 11 digits carry both CPF check digits and are not all the same digit."""
    all_same = d.rlike(r"^([0-9])\1{10}$")
    return (~all_same) & (_cpf_check(d, 9) == _digit(d, 10)) & (_cpf_check(d, 10) == _digit(d, 11))


def tax_id_class(c: Column) -> Column:
    """'ausente', 'formato_invalido', 'digito_invalido' or 'valido'."""
    t = F.trim(c)
    d = F.regexp_replace(t, r"[.\-]", "")
    well_formed = t.rlike(r"^[0-9]{11}$") | t.rlike(r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}$")
    return (
        F.when(c.isNull() | (F.length(strip_space(c)) == 0), F.lit("ausente"))
        .when(~well_formed, F.lit("formato_invalido"))
        .when(~cpf_check_digits_ok(d), F.lit("digito_invalido"))
        .otherwise(F.lit("valido"))
    )


def card_class(c: Column) -> Column:
    """'ausente', 'formato_invalido', 'luhn_invalido' or 'valido'."""
    d = F.regexp_replace(c, r"[ \-]", "")
    return (
        F.when(c.isNull() | (F.length(strip_space(c)) == 0), F.lit("ausente"))
        .when(~d.rlike(r"^[0-9]{12,19}$"), F.lit("formato_invalido"))
        .when(~F.call_function("luhn_check", d), F.lit("luhn_invalido"))
        .otherwise(F.lit("valido"))
    )
