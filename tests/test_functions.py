"""Scalar rules against known input and output vectors and plain-Python versions."""

from pyspark.sql import functions as F

from tessera.functions import features as ft
from tessera.functions.privacy import mask_by_role, mask_static, with_cpf_check
from tessera.streaming.events import mask_payload_cpf


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


def test_price_bucket_vectors(spark):
    cases = {25.0: "LOW", 49.99: "LOW", 50.0: "MEDIUM", 199.99: "MEDIUM", 200.0: "HIGH",
             499.99: "HIGH", 500.0: "PREMIUM", 1000.0: "PREMIUM", None: "UNKNOWN"}
    for price, want in cases.items():
        assert _one(spark, ft.fn_price_bucket, price, "double") == want
    assert _one(spark, ft.job_price_bucket, None, "double") == "PREMIUM"


def test_normalize_vectors(spark):
    df = spark.createDataFrame([(150.0,), (50.0,), (250.0,), (None,), (300.0,)], "p double")
    got = [r.n for r in df.select(ft.fn_normalize_price("p", 50.0, 250.0).alias("n")).collect()]
    assert got == [0.5, 0.0, 1.0, None, 1.25]
    assert _one(spark, lambda c: ft.fn_normalize_price(c, 10.0, 10.0), 3.0, "double") == 0.5


def test_round_half_even_matches_python(spark):
    values = [0.03125, 0.00005, 1.00005, 2.5e-5, 7.5e-5, -0.03125, 0.12345, 123456.78905]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(ft.round_half_even(F.col("x"), 4).alias("y")).collect()]
    assert got == [round(v, 4) for v in values]


def test_category_flag_sku_and_complexity(spark):
    rows = [(" Pet Shop ", "PROD-001", "Produto Teste"), ("pet shop", "ITEM-12345", "  Espacos\t"),
            ("Pet-Shop", "ABC123", ""), ("", "PROD-ABC", None), (None, "", "  "),
            (None, None, "x"), ("x", "SKU-99999999999", "a b")]
    df = spark.createDataFrame(rows, "c string, s string, n string")
    out = df.select(ft.fn_category_flag("c", " Pet Shop ").alias("f"), ft.sku_suffix("s").alias("k"),
                    ft.fn_name_complexity("n").alias("m")).collect()
    assert [r.f for r in out] == [1, 1, 0, 0, 0, 0, 0]
    assert [r.k for r in out] == [1, 12345, 123, None, None, None, None]
    assert [r.m for r in out] == [13, 7, 0, 0, 0, 1, 3]


def _python_cpf_check(cpf):
    if cpf is None:
        return None, None
    d = cpf.replace(".", "").replace("-", "")
    first = d[:9]
    if len(first) < 9 or not all(ch in "0123456789" for ch in first):
        return None, False
    nums = [int(ch) for ch in first]
    d1 = (sum(n * w for n, w in zip(nums, range(10, 1, -1))) * 10 % 11) % 10
    d2 = (sum(n * w for n, w in zip(nums + [d1], range(11, 1, -1))) * 10 % 11) % 10
    exp = f"{d1}{d2}"
    valid = len(d) == 11 and all(ch in "0123456789" for ch in d) and d[9:] == exp
    return exp, valid


def test_cpf_check_digits_match_python(spark):
    # made-up CPF-like values for the test, valid and invalid
    values = ["52998224725", "529.982.247-25", "52998224700", "1234", None, "abc.def.ghi-jk", "111444777350",
              "11144477735", " 11144477735"]
    df = spark.createDataFrame([(v,) for v in values], "cpf string")
    out = with_cpf_check(df, "cpf").collect()
    for row in out:
        exp, valid = _python_cpf_check(row.cpf)
        assert (row.expected_check, row.is_valid) == (exp, valid), row


def test_masks(spark):
    # made-up CPF values for the test
    df = spark.createDataFrame([("12345678901",), ("123.456.789-01",), ("7",), (None,)], "cpf string")
    static = [r.m for r in df.select(mask_static("cpf").alias("m")).collect()]
    assert static == ["***.***.***-01", "***.***.***-01", "***.***.***-7", None]
    assert [r.m for r in df.select(mask_static("cpf", unmask=True).alias("m")).collect()][0] == "12345678901"
    role = [r.m for r in df.select(mask_by_role("cpf", "ANALYST").alias("m")).collect()]
    assert role == ["***********", "***.***.***-**", "*", None]
    assert [r.m for r in df.select(mask_by_role("cpf", "AUDITOR").alias("m")).collect()][1] == "123.456.789-01"


def test_payload_cpf_masking(spark):
    # made-up customer payloads for the test
    payloads = ['{"cpf":"94913982512","nome":"A"}', '{"cpf":12345678901,"x":1}', '{"cpf":null}', '{"nome":"cpf"}']
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = [r.m for r in df.select(mask_payload_cpf(F.col("p")).alias("m")).collect()]
    assert got == ['{"cpf":"***.***.***-12","nome":"A"}', '{"cpf":"***.***.***-01","x":1}', '{"cpf":null}',
                   '{"nome":"cpf"}']
