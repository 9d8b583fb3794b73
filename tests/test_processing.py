"""Rule processors: output fields, NULLs and delimiters."""

from __future__ import annotations

import pytest

from tessera.operators.processing import RuleProcessor


def test_rules_join_fields_and_print_null_as_empty(spark):
    records = spark.createDataFrame([("1", "700", None), ("2", None, "x")], "id STRING, amount STRING, note STRING")
    rules = RuleProcessor((("id", "id"), ("amount", "amount"), ("double", "try_cast(amount AS INT) * 2"),
                           ("note", "upper(note)")), output_delimiter=";")
    rules.validate(spark, records.columns)
    assert sorted(r.value for r in rules.apply(records).collect()) == ["1;700;1400;", "2;;;X"]


def test_rules_are_checked_against_the_header(spark):
    with pytest.raises(ValueError):
        RuleProcessor(()).validate()
    with pytest.raises(ValueError):
        RuleProcessor((("x", ""),)).validate()
    with pytest.raises(ValueError, match="invalid rule"):
        RuleProcessor((("x", "no_such_column"),)).validate(spark, ["id"])
    with pytest.raises(ValueError, match="invalid rule"):
        RuleProcessor((("x", "id +"),)).validate(spark, ["id"])
    RuleProcessor((("x", "concat(id, '!')"),)).validate(spark, ["id"])
