import pytest
from postsift.operators import costs


def test_price_examples(spark):
    from decimal import Decimal

    calls = spark.createDataFrame(
        [(1, "k", "first_check", "lite-2407", 1000, 1, None), (2, "k", "dedup", "max-2408", 800, 100, None),
         (3, "k", "dedup", "unknown", 10, 10, None), (4, "k", "dedup", "max-2408", None, None, None)],
        "call_id bigint, row_key string, stage string, model string, prompt_tokens bigint, "
        "completion_tokens bigint, called_at timestamp")
    prices = spark.createDataFrame(
        [("lite-2407", Decimal("0.00000015"), Decimal("0.00000060")),
         ("max-2408", Decimal("0.00000250"), Decimal("0.00001000"))],
        "model string, prompt_usd decimal(12,8), output_usd decimal(12,8)")
    got = {r.call_id: (r.usd, r.local) for r in costs.cost_per_call(calls, prices).collect()}
    assert got[1] == (Decimal("0.00015"), Decimal("0.013"))
    assert got[2] == (Decimal("0.00300"), Decimal("0.255"))
    assert got[3] == (None, None) and got[4] == (None, None)
