"""Record processors: turn every record of a headed table into one output line.

Two kinds of processor share one interface: they are given the header names and
the field delimiter once, then produce one output string per record.

``RuleProcessor``
    Output fields are Spark SQL expressions over the header names, joined by a
    delimiter. The rules compile into the plan, so processing stays in the JVM
    with whole-stage code generation.

Python processors
    Any class with ``open(header, delimiter)`` and ``process(lines)`` (a pandas
    Series of raw lines in, a Series of output strings out). They run through
    ``mapInPandas`` on Arrow batches; each task opens its processor once, not
    once per row, so processors must not keep state between records.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.session import ship_package


class RecordProcessor(Protocol):
    def open(self, header: Sequence[str], delimiter: str) -> None: ...

    def process(self, lines: pd.Series) -> pd.Series: ...


@dataclass(frozen=True)
class RuleProcessor:
    """Output fields as ``(name, SQL expression)`` pairs, joined by ``output_delimiter``.

    A NULL field prints as an empty string.
    """

    fields: tuple[tuple[str, str], ...]
    output_delimiter: str = "\t"

    def validate(self, spark: SparkSession | None = None, columns: Sequence[str] | None = None) -> None:
        """Check the rules without running a job.

        Every field needs a name and an expression. Given a session and the
        header's column names, every expression is also parsed and resolved
        against those columns, so a syntax error or an unknown name fails here.
        """
        if not self.fields:
            raise ValueError("a rule processor needs at least one output field")
        for name, expr in self.fields:
            if not name or not expr:
                raise ValueError("every output field needs a name and an expression")
        if spark is not None and columns is not None:
            schema = StructType([StructField(c, StringType()) for c in columns])
            try:
                spark.createDataFrame([], schema).select(self.output()).schema
            except (ParseException, AnalysisException) as ex:
                raise ValueError(f"invalid rule: {ex}") from ex

    def output(self) -> Column:
        parts = [F.coalesce(F.expr(expr).cast("string"), F.lit("")) for _, expr in self.fields]
        return F.concat_ws(self.output_delimiter, *parts)

    def apply(self, records: DataFrame) -> DataFrame:
        """``value``: one output line per record of ``records`` (columns named by the header)."""
        return records.select(self.output().alias("value"))


def load_processor_class(dotted: str) -> Callable[..., RecordProcessor]:
    """The class named ``package.module:Class`` (or ``package.module.Class``)."""
    module, _, name = dotted.partition(":") if ":" in dotted else dotted.rpartition(".")
    cls = getattr(importlib.import_module(module), name, None)
    if cls is None:
        raise ValueError(f"no processor class {dotted!r}")
    return cls


def apply_python_processor(
    lines: DataFrame,
    factory: Callable[[], RecordProcessor],
    header: Sequence[str],
    delimiter: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run a Python processor over the ``value`` column of ``lines``; one output line per input line.

    ``factory`` builds the processor inside each task (it is shipped with the
    task's closure, so it must be picklable). The columns in ``keep`` stay beside the output.
    """
    ship_package(lines.sparkSession)
    names, keep = list(header), list(keep)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = factory()
        processor.open(names, delimiter)
        for batch in batches:
            out = processor.process(batch["value"])
            yield batch[keep].assign(value=out.astype(object).where(out.notna(), ""))

    given = lines.select(*keep, "value")
    return given.mapInPandas(run, given.schema)
