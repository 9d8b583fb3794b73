"""Configured request processing: configuration checks, header handling and processors."""

from __future__ import annotations

import json
import os
import re

import pytest

from tessera.operators.scorecard import NUMBER
from tessera.plans.requests import SCORECARD_CLASS, ConfigError, packaged_model, process_requests, read_config
from tessera.sources import EmptyInputError

from helpers import read_part_lines, write_files

# Made-up request files.
A = ["id\tamount\tsegment", "1\t100\tA", "2\t\tB", "id\tamount\tsegment", "", '3\t900\t"C"']
B = ["4\t50\tA", "5\t700\tB", "6\t 500 \tA", "7\t+600\tA", "8\t500.0\tA", "9\t٥٠٠\tA", "10\t99999999999999999999\tA"]

BAND_CONFIG = """<processor>
  <input>{inp}</input>
  <output>{out}</output>
  <delimiter>\\t</delimiter>
  <rules output-delimiter="\\t">
    <field name="id">id</field>
    <field name="band">CASE WHEN trim(BOTH ' ' FROM amount) RLIKE '^[+-]?[0-9]+$'
       AND try_cast(trim(BOTH ' ' FROM amount) AS BIGINT) &gt;= 500 THEN 'high' ELSE 'low' END</field>
  </rules>
</processor>
"""


def config(scratch, text, name="job.xml"):
    path = os.path.join(scratch, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def all_lines(folder):
    return sorted(line for part in read_part_lines(folder) for line in part)


def test_band_job_end_to_end(spark, scratch):
    inp = write_files(os.path.join(scratch, "in"), {"a.tsv": A, "b.tsv": B})
    out = os.path.join(scratch, "out")
    process_requests(spark, config(scratch, BAND_CONFIG.format(inp=inp, out=out)))
    assert all_lines(out) == sorted([
        "1\tlow", "2\tlow", "id\tlow", "3\thigh", "4\tlow", "5\thigh", "6\thigh", "7\thigh",
        "8\tlow", "9\tlow", "10\tlow"])


def test_bad_configuration_fails_before_any_job(spark, scratch):
    with pytest.raises(ConfigError):
        read_config(config(scratch, "<processor><input>x</input>"))
    with pytest.raises(ConfigError):
        read_config(config(scratch, "<processor><input>x</input><output>y</output></processor>"))
    inp = write_files(os.path.join(scratch, "in"), {"a.tsv": A})
    out = os.path.join(scratch, "o")
    bad_rule = BAND_CONFIG.format(inp=inp, out=out).replace("CASE WHEN", "CASE WHEN (((")
    with pytest.raises(ConfigError):
        process_requests(spark, config(scratch, bad_rule, "bad.xml"))
    unknown = BAND_CONFIG.format(inp=inp, out=out).replace("<field name=\"id\">id</field>", "<field name=\"id\">ident</field>")
    with pytest.raises(ConfigError, match="ident"):
        process_requests(spark, config(scratch, unknown, "unknown.xml"))
    assert not os.path.exists(out)
    missing_input = BAND_CONFIG.format(inp=os.path.join(scratch, "nope"), out=os.path.join(scratch, "o"))
    with pytest.raises(ConfigError):
        process_requests(spark, config(scratch, missing_input))


def test_empty_input_fails_before_output(spark, scratch):
    inp = write_files(os.path.join(scratch, "in"), {"a.tsv": []})
    out = os.path.join(scratch, "out")
    with pytest.raises(EmptyInputError):
        process_requests(spark, config(scratch, BAND_CONFIG.format(inp=inp, out=out)))
    assert not os.path.exists(out)


def score_by_hand(line, header, model):
    """The scorecard computed line by line in plain Python."""
    parts = line.split("\t")
    field = {name: (parts[i] if i < len(parts) else None) for i, name in enumerate(header)}
    score = model["base_points"]
    for c in model["characteristics"]:
        raw = field[c["field"]]
        if c["type"] == "number":
            text = None if raw is None else raw.strip(" ")
            v = float(text) if text is not None and re.fullmatch(NUMBER, text) else None
            if v is None:
                score += c["missing_points"]
            else:
                score += next(b["points"] for b in c["bins"] if "below" not in b or v < b["below"])
        else:
            key = (raw or "").strip(' "').lower()
            score += c["points"].get(key, c["default_points"])
    decision = next(c["decision"] for c in model["cutoffs"] if score >= c.get("min_score", float("-inf")))
    return f"{field['id']}\t{round(score)}\t{decision}"


def test_scorecard_processor_matches_hand_scoring(spark, scratch):
    model_path = packaged_model("request_scorecard.json")
    with open(model_path, encoding="utf-8") as f:
        model = json.load(f)
    # Made-up requests, including odd amounts, terms and segments.
    header = ["id", "amount", "term_months", "segment", "channel"]
    rows = ["1\t100\t12\tretail\tweb", "2\t\t60\tSMB\tbranch", "8\t５００\t12\tretail\tweb", "9\t1_000\t12\tx\ty", '3\t 900 \t36\t"private"\tapp',
            "4\t-5\t120\tcorporate\tphone", "5\tn/a\t\tother\tpartner", "6\t7000", "7\t1e3\t24\tretail\tweb"]
    inp = write_files(os.path.join(scratch, "in"), {"a.tsv": ["\t".join(header)] + rows})
    out = os.path.join(scratch, "out")
    text = f"""<processor><input>{inp}</input><output>{out}</output>
      <python class="{SCORECARD_CLASS}" model="{model_path}"/></processor>"""
    process_requests(spark, config(scratch, text))
    assert all_lines(out) == sorted(score_by_hand(r, header, model) for r in rows)


def test_missing_model_file_is_a_config_error(spark, scratch):
    inp = write_files(os.path.join(scratch, "in"), {"a.tsv": A})
    text = f"""<processor><input>{inp}</input><output>{os.path.join(scratch, "o")}</output>
      <python class="{SCORECARD_CLASS}" model="{os.path.join(scratch, "none.json")}"/></processor>"""
    with pytest.raises(ConfigError):
        process_requests(spark, config(scratch, text))


def test_custom_processor_query_matches_hand_scoring_on_the_request_table(spark):
    import pyarrow.parquet as pq

    from helpers import data_dir
    from tessera.plans.catalog import process_requests_custom_processor

    folder = data_dir("sf0.001")
    rows = sorted(
        (r["source_file"], r["line_no"], r["value"])
        for r in pq.read_table(os.path.join(folder, "request_lines.parquet")).to_pylist()
    )
    header = rows[0][2].rstrip("\r").split("\t")
    data = [v.rstrip("\r") if v.endswith("\r") else v for _, _, v in rows[1:]]
    with open(packaged_model("request_scorecard.json"), encoding="utf-8") as f:
        model = json.load(f)
    want = sorted(score_by_hand(v, header, model) for v in data if v != "")
    got = sorted(r.value for r in process_requests_custom_processor(spark, folder).collect())
    assert got == want


def test_large_file_reading_gives_the_same_results(spark, scratch):
    inp = write_files(os.path.join(scratch, "in"), {"a.tsv": A, "b.tsv": B})
    outs = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for limit in (1 << 30, 16):
        out = os.path.join(scratch, f"out-{limit}")
        cfg = config(scratch, BAND_CONFIG.format(inp=inp, out=out), f"{limit}.xml")
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(limit))
        try:
            process_requests(spark, cfg)
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        outs.append(all_lines(out))
    assert outs[0] == outs[1] and len(outs[0]) == 11


def test_scorecard_scores_a_file_of_short_lines_only(spark):
    import pandas as pd

    from tessera.operators.scorecard import ScorecardProcessor
    from tessera.plans.requests import packaged_model

    with open(packaged_model("request_scorecard.json"), encoding="utf-8") as f:
        processor = ScorecardProcessor(f.read())
    processor.open(["id", "amount", "term_months", "segment", "channel", "applied_at", "note"], "\t")
    assert processor.process(pd.Series(["2\t500"])).iloc[0].startswith("2\t")


def test_processors_of_both_kinds_are_compared_line_by_line(spark, scratch):
    from tessera.plans.requests import SCORECARD_CLASS, PythonProcessorSpec, band_rules, compare_processors, compare_request_configs, packaged_model

    # Made-up requests.
    header = "id\tamount\tterm_months\tsegment\tchannel"
    folder = write_files(os.path.join(scratch, "in"), {"a.tsv": [header, "1\t700\t12\tretail\tweb", "", header, "2\t100\t12\tretail\tweb\r", "1\t700"]})
    from tessera.sources.lines import read_lines

    lines, card = read_lines(spark, folder), PythonProcessorSpec(SCORECARD_CLASS, packaged_model("request_scorecard.json"))
    rules, strict = band_rules(500), band_rules(1000)
    assert {tuple(r) for r in compare_processors(lines, rules, strict).collect()} == {("a.tsv", n, "1\thigh", "1\tlow") for n in (2, 6)}
    assert compare_processors(lines, rules, rules).count() == compare_processors(lines, card, card).count() == 0
    there = {(r.line_no, r.old_value, r.new_value) for r in compare_processors(lines, rules, card).collect()}
    back = {(r.line_no, r.new_value, r.old_value) for r in compare_processors(lines, card, rules).collect()}
    assert there == back and len(there) == 4

    configs = []
    for i, threshold in enumerate((500, 1000)):
        fields = "".join(f"<field name='{n}'>{e.replace('<', '&lt;').replace('>', '&gt;')}</field>" for n, e in band_rules(threshold).fields)
        configs.append(os.path.join(scratch, f"{i}.xml"))
        with open(configs[-1], "w", encoding="utf-8") as f:
            f.write(f"<processor><input>{folder}</input><output>{scratch}/out</output><rules>{fields}</rules></processor>")
    assert compare_request_configs(spark, *configs).count() == 2
