"""Configured request processing: one result line per record of a headed request folder.

A job is described by one XML file::

    <processor>
      <input>/deliveries/requests</input>
      <output>/results/requests-2025-01</output>
      <delimiter>\\t</delimiter>                 <!-- optional, tab by default -->
      <rules output-delimiter="\\t">             <!-- SQL over the header names -->
        <field name="id">id</field>
        <field name="band">...</field>
      </rules>
      <!-- or, instead of <rules>, a Python processor with its own model file: -->
      <python class="package.module:Class" model="/models/scorecard.json"/>
    </processor>

The configuration is read and checked before any Spark job starts. The input's
single header line names the columns the rules use; it is removed, blank lines
are dropped, and the results are written as text with no header.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_all, strip_cr
from tessera.operators.processing import RuleProcessor, apply_python_processor, load_processor_class
from tessera.sources.files import read_small_file
from tessera.sources.headed import Header, find_header, find_header_in_folder, headed_records, without_header
from tessera.sources.lines import read_lines

BAND_THRESHOLD = 500


def band_rules(threshold: int) -> RuleProcessor:
    """The lending decision rule: the request id, then ``high`` or ``low``.

    ``high`` is for amounts that, with leading and trailing spaces removed, are whole
    numbers of ASCII digits that fit BIGINT and are at least ``threshold``.
    """
    amount = "trim(BOTH ' ' FROM amount)"
    whole = f"{amount} RLIKE '^[+-]?[0-9]+\\\\z' AND try_cast({amount} AS BIGINT)"
    return RuleProcessor((("id", "id"), ("band", f"CASE WHEN {whole} >= {threshold} THEN 'high' ELSE 'low' END")))


BAND_RULES = band_rules(BAND_THRESHOLD)


# The scorecard processor shipped with the library, and its example model.
SCORECARD_CLASS = "tessera.operators.scorecard:ScorecardProcessor"


def packaged_model(name: str) -> str:
    """Path of a model file shipped in ``tessera/plans/models``."""
    from importlib import resources

    return str(resources.files("tessera.plans").joinpath("models", name))


class ConfigError(ValueError):
    """The job configuration is unreadable or incomplete."""


@dataclass(frozen=True)
class PythonProcessorSpec:
    """A Python processor class and, optionally, the path of its own model file.

    A class with a model is built as ``cls(model_text)``; without, as ``cls()``.
    """

    class_name: str
    model: str | None = None

    def factory(self, spark: SparkSession | None = None):
        """A picklable builder of the processor, run once per task.

        The model file is read once on the driver (from any file system the
        cluster reads) and broadcast to the executors.
        """
        cls = load_processor_class(self.class_name)
        if not self.model:
            return cls
        if spark is None:
            with open(self.model, encoding="utf-8") as f:
                return partial(cls, f.read())
        text = read_small_file(spark, self.model)
        shared = spark.sparkContext.broadcast(text)
        return partial(_with_broadcast_model, cls, shared)


def _with_broadcast_model(cls, shared):
    return cls(shared.value)


@dataclass(frozen=True)
class ProcessorConfig:
    input_path: str
    output_path: str
    delimiter: str = "\t"
    rules: RuleProcessor | None = None
    python: PythonProcessorSpec | None = None

    def validate(self, spark: SparkSession | None = None, check_output: bool = True) -> None:
        if not self.input_path or not self.output_path:
            raise ConfigError("the configuration must name an input and an output folder")
        if not self.delimiter:
            raise ConfigError("the delimiter must not be empty")
        if (self.rules is None) == (self.python is None):
            raise ConfigError("the configuration must give exactly one of <rules> or <python>")
        try:
            if self.rules is not None:
                self.rules.validate()
            else:
                load_processor_class(self.python.class_name)
        except ConfigError:
            raise
        except Exception as ex:
            raise ConfigError(f"invalid processing: {ex}") from ex
        if spark is not None:
            jvm = spark.sparkContext._jvm
            conf = spark.sparkContext._jsc.hadoopConfiguration()
            inp = jvm.org.apache.hadoop.fs.Path(self.input_path)
            out = jvm.org.apache.hadoop.fs.Path(self.output_path)
            if not inp.getFileSystem(conf).exists(inp):
                raise ConfigError(f"input folder {self.input_path!r} does not exist")
            if check_output and out.getFileSystem(conf).exists(out):
                raise ConfigError(f"output folder {self.output_path!r} already exists")
            if self.python is not None and self.python.model:
                model = jvm.org.apache.hadoop.fs.Path(self.python.model)
                if not model.getFileSystem(conf).exists(model):
                    raise ConfigError(f"model file {self.python.model!r} not found")


def _unescape(text: str) -> str:
    return text.replace("\\t", "\t").replace("\\n", "\n")


def _config_text(path: str, spark: SparkSession | None) -> str:
    if spark is None:
        with open(path, encoding="utf-8") as f:
            return f.read()
    return read_small_file(spark, path)


def read_config(path: str, spark: SparkSession | None = None, check_output: bool = True) -> ProcessorConfig:
    """Parse and check an XML job configuration; raises ``ConfigError``.

    With a session the file may live on any file system the cluster reads
    (no Spark job runs), the input folder must exist and the output folder
    must not. Rule expressions are resolved
    later, against the header.
    """
    try:
        root = ET.fromstring(_config_text(path, spark))
    except Exception as ex:
        raise ConfigError(f"cannot read configuration {path!r}: {ex}") from ex
    inp = (root.findtext("input") or "").strip()
    out = (root.findtext("output") or "").strip()
    delimiter = _unescape(root.findtext("delimiter") or "\\t")
    rules = None
    rules_el = root.find("rules")
    if rules_el is not None:
        fields = tuple((f.get("name", ""), (f.text or "").strip()) for f in rules_el.findall("field"))
        rules = RuleProcessor(fields, _unescape(rules_el.get("output-delimiter", "\\t")))
    python = None
    py_el = root.find("python")
    if py_el is not None:
        python = PythonProcessorSpec(py_el.get("class", ""), py_el.get("model"))
    config = ProcessorConfig(inp, out, delimiter, rules, python)
    config.validate(spark, check_output)
    return config


def processed_lines(lines: DataFrame, config_rules: RuleProcessor | None = None, delimiter: str = "\t",
                    python: PythonProcessorSpec | None = None, header: Header | None = None) -> DataFrame:
    """``value``: one result line per data line of a headed table of lines.

    The header is looked up in ``lines`` unless given. Raises
    ``EmptyInputError`` when there is no line at all.
    """
    header = header or find_header(lines, delimiter)
    if python is not None:
        data = without_header(lines, header).withColumn("value", strip_cr("value")).where(F.col("value") != "")
        return apply_python_processor(data, python.factory(lines.sparkSession), header.names, delimiter)
    rules = config_rules or BAND_RULES
    return rules.apply(headed_records(lines, header, delimiter))


def compare_processors(lines: DataFrame, old: RuleProcessor | PythonProcessorSpec, new: RuleProcessor | PythonProcessorSpec,
                       delimiter: str = "\t", header: Header | None = None) -> DataFrame:
    """``source_file, line_no, old_value, new_value`` of the data lines for which two processors give different result lines.

    Both run over the same rows one after the other, so nothing is joined. Raises
    ``EmptyInputError`` when there is no line at all.
    """
    header = header or find_header(lines, delimiter)
    data = without_header(lines, header).select(F.col("source_file").alias("_file"), F.col("line_no").alias("_line"), strip_cr("value").alias("_text"))
    data = data.where(F.col("_text") != "")
    for processor, name in ((old, "_old"), (new, "_new")):
        if isinstance(processor, PythonProcessorSpec):
            done = apply_python_processor(data.withColumn("value", F.col("_text")), processor.factory(lines.sparkSession), header.names, delimiter, data.columns)
            data = done.withColumnRenamed("value", name)
        else:
            fields = split_all("_text", delimiter)
            named = data.select("*", *(F.get(fields, i).alias(column) for i, column in enumerate(header.names)))
            data = named.select(*data.columns, processor.output().alias(name))
    return data.where(F.col("_old") != F.col("_new")).toDF("source_file", "line_no", "_text", "old_value", "new_value").drop("_text")


def compare_request_configs(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """The requests whose result a new job configuration would change, over the input folder of the current one.

    Both configurations are checked before any job starts, their rules against the header, too.
    """
    old, new = (read_config(path, spark, check_output=False) for path in (old_path, new_path))
    header = find_header_in_folder(spark, old.input_path, old.delimiter)
    for config in (old, new):
        if config.rules is not None:
            config.rules.validate(spark, header.names)
    return compare_processors(read_lines(spark, old.input_path), old.rules or old.python, new.rules or new.python, old.delimiter, header)


def bands_by_month(lines: DataFrame, delimiter: str = "\t") -> DataFrame:
    """``month, segment, n_requests, n_high``: how many requests each UTC month and segment brought, and how many were ``high``.

    The month is that of ``applied_at`` in epoch seconds, null if it isn't one to ten digits.
    """
    records = headed_records(lines, find_header(lines, delimiter), delimiter)
    days = F.when(F.col("applied_at").rlike(r"^[0-9]{1,10}\z"), F.floor(F.col("applied_at").try_cast("bigint") / 86400).cast("int"))
    month = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM")
    high = F.expr(dict(BAND_RULES.fields)["band"]) == "high"
    return records.groupBy(month.alias("month"), "segment").agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(high).alias("n_high"))


def process_requests(spark: SparkSession, config_path: str) -> str:
    """Run the job a configuration file describes; returns the output folder.

    The configuration is checked first. Then the header is read from the first
    file alone (an empty input fails here) and the rules are resolved against
    its names, so a bad rule fails before the processing job starts. Only then
    are results written.
    """
    config = read_config(config_path, spark)
    header = find_header_in_folder(spark, config.input_path, config.delimiter)
    if config.rules is not None:
        try:
            config.rules.validate(spark, header.names)
        except ValueError as ex:
            raise ConfigError(str(ex)) from ex
    lines = read_lines(spark, config.input_path)
    out = processed_lines(lines, config.rules, config.delimiter, config.python, header=header)
    out.write.mode("errorifexists").text(config.output_path)
    return config.output_path
