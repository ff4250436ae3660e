from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditlens.functions.expressions import money_scale, scaled_sgd, to_number
from creditlens.operators.accuracy import accuracy_ratio


def test_money_is_neither_cut_nor_too_large(spark):
    most = Decimal("9999999999999999.99")
    rows = [(Decimal("100.00"), "EUR"), (most, "USD"), (most, "USD")]
    amounts = spark.createDataFrame(rows, "amount decimal(18,2), currency string")
    rates = {"EUR": "1.6055", "USD": "1.35"}
    got = {r.currency: r.total for r in amounts.groupBy("currency").agg(
        F.sum(scaled_sgd("amount", "currency", rates)).alias("total")).collect()}
    assert got == {"EUR": Decimal("160.55") * money_scale(), "USD": 2 * most * Decimal("1.35") * money_scale()}
    with pytest.raises(ValueError):
        scaled_sgd("amount", "currency", {"EUR": "1.60551"})


def test_only_decimal_numbers_are_read(spark):
    wanted = {"12": 12.0, " -1.5 ": -1.5, "+.5": 0.5, "1e3": 1000.0, "7.": 7.0, "12d": None, "3f": None, "0x1p3": None,
              "NaN": None, "Infinity": None, "-": None, "": None, "1,000": None, "1e999": None}
    rows = spark.createDataFrame([(t,) for t in wanted], "text string").select("text", to_number("text").alias("n"))
    assert {r.text: r.n for r in rows.collect()} == wanted


def test_empty_population_gives_one_row(spark):
    empty = spark.createDataFrame([], "x double, def_ind int")
    assert [tuple(r) for r in accuracy_ratio(empty, "x").collect()] == [(None, 0, 0, 0)]
