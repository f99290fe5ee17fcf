"""Personal-data expressions for the CPF (Brazil's 11-digit taxpayer number)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import col_

# Fixed prefix of a statically masked CPF; the last two characters follow it.
CPF_MASK_PREFIX = "***.***.***-"
# The role allowed to see CPFs unmasked under role-based masking.
AUDITOR_ROLE = "AUDITOR"


def mask_static(c: str | Column, unmask: bool = False) -> Column:
    """'***.***.***-' plus the last 2 characters; NULL stays NULL.

    With ``unmask`` the value passes through unchanged (a deployment switch).
    """
    value = col_(c)
    if unmask:
        return value
    return F.concat(F.lit(CPF_MASK_PREFIX), F.right(value, F.lit(2)))


def mask_by_role(c: str | Column, role: str, allowed: tuple[str, ...] = (AUDITOR_ROLE,)) -> Column:
    """The allowed roles see the value; any other role sees each ASCII digit as '*'.

    This shapes values for a given role; it is not access control.
    """
    value = col_(c)
    if role in allowed:
        return value
    return F.regexp_replace(value, "[0-9]", "*")


def cpf_digits(c: str | Column) -> Column:
    """The CPF with its '.' and '-' separators removed."""
    return F.regexp_replace(col_(c), r"[.\-]", "")


def _weighted_check(digits: Column, n: int) -> Column:
    """Check digit over the first n digits with weights n+1 down to 2.

    Each CPF check digit is (weighted sum * 10 mod 11) mod 10.
    """
    total = F.lit(0)
    for i in range(n):
        total = total + F.substring(digits, i + 1, 1).try_cast("int") * F.lit(n + 1 - i)
    return F.pmod(total * F.lit(10), F.lit(11)) % F.lit(10)


def with_cpf_check(df: DataFrame, cpf_col: str, expected: str = "expected_check",
                   valid: str = "is_valid") -> DataFrame:
    """Add the expected check digits of a CPF column and whether the stored CPF is valid.

    The first digit weighs the nine digits 10 down to 2; the second weighs
    the nine digits and the first check digit 11 down to 2.  The expected
    digits are NULL unless the first nine characters (after removing
    separators) are ASCII digits; validity needs exactly 11 digits ending
    in the expected pair, and is NULL for a NULL CPF.  Intermediate values
    are separate projections, so each is computed once per row.
    """
    staged = df.withColumn("_cpf_d", cpf_digits(cpf_col))
    staged = staged.withColumn("_cpf_1", _weighted_check(F.col("_cpf_d"), 9))
    first9 = F.substring("_cpf_d", 1, 9)
    staged = staged.withColumn("_cpf_2", _weighted_check(F.concat(first9, F.col("_cpf_1").cast("string")), 10))
    check = F.when(first9.rlike("^[0-9]{9}$"), F.concat(F.col("_cpf_1").cast("string"), F.col("_cpf_2").cast("string")))
    staged = staged.withColumn(expected, check)
    ok = F.col("_cpf_d").rlike(r"^[0-9]{11}\z") & (F.substring("_cpf_d", 10, 2) == F.col(expected))
    staged = staged.withColumn(valid, F.when(F.col(cpf_col).isNotNull(), F.coalesce(ok, F.lit(False))))
    return staged.drop("_cpf_d", "_cpf_1", "_cpf_2")
