"""A points scorecard: a record processor configured by its own JSON model file.

The model lists characteristics; each maps one header field to points, by
numeric bins or by category. The points add up to a score, and ordered
cut-offs turn the score into a decision. The output line is the id field, the
score and the decision, joined by the input delimiter. Scoring is vectorised
over each Arrow batch with pandas; the processor keeps no state between
records.

Model layout::

    {
      "id_field": "id",
      "base_points": 0,
      "characteristics": [
        {"field": "amount", "type": "number", "missing_points": 0,
         "bins": [{"below": 250, "points": 35}, {"below": 1000, "points": 20}, {"points": 5}]},
        {"field": "segment", "type": "category", "default_points": 0,
         "points": {"retail": 10, "smb": 15}}
      ],
      "cutoffs": [{"min_score": 60, "decision": "approve"},
                  {"min_score": 40, "decision": "review"},
                  {"decision": "decline"}]
    }

Numbers are read after trimming spaces and must be written in ASCII: an
optional sign, digits with an optional decimal part, and an optional
exponent (``+500``, ``559.50``, ``1e3``). Anything else, including digits of
other scripts, scores the characteristic's ``missing_points``. Categories
compare after trimming spaces and double quotes and lower-casing.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pandas as pd

# An ASCII decimal number, optionally signed, with an optional exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


class ScorecardProcessor:
    def __init__(self, model_text: str):
        self.model = json.loads(model_text)
        if not self.model.get("characteristics") or not self.model.get("cutoffs"):
            raise ValueError("a scorecard model needs characteristics and cutoffs")

    def open(self, header: Sequence[str], delimiter: str) -> None:
        self.delimiter = delimiter
        names = list(header)
        wanted = [self.model.get("id_field", names[0])] + [c["field"] for c in self.model["characteristics"]]
        missing = [w for w in wanted if w not in names]
        if missing:
            raise ValueError(f"fields {missing} are not in the header {names}")
        self.index = {name: names.index(name) for name in wanted}

    def _field(self, parts: pd.Series, name: str) -> pd.Series:
        return parts.str[self.index[name]].astype(object)  # all missing would be numbers

    def _points(self, parts: pd.Series, spec: dict) -> np.ndarray:
        raw = self._field(parts, spec["field"])
        if spec["type"] == "number":
            text = raw.str.strip(" ")
            numeric = text.where(text.str.fullmatch(NUMBER, na=False))
            values = pd.to_numeric(numeric, errors="coerce").to_numpy(dtype="float64")
            points = np.full(len(values), float(spec.get("missing_points", 0)))
            unset = ~np.isnan(values)
            for b in spec["bins"]:
                hit = unset & (values < b["below"]) if "below" in b else unset
                points[hit] = b["points"]
                unset &= ~hit
            return points
        keys = raw.fillna("").str.strip(' "').str.lower()
        table = {str(k).lower(): v for k, v in spec["points"].items()}
        points = pd.to_numeric(keys.map(table), errors="coerce")
        return points.fillna(spec.get("default_points", 0)).to_numpy(dtype="float64")

    def process(self, lines: pd.Series) -> pd.Series:
        parts = lines.str.split(self.delimiter, regex=False)
        score = np.full(len(lines), float(self.model.get("base_points", 0)))
        for spec in self.model["characteristics"]:
            score += self._points(parts, spec)
        decision = np.full(len(lines), "", dtype=object)
        undecided = np.ones(len(lines), dtype=bool)
        for c in self.model["cutoffs"]:
            hit = undecided & (score >= c.get("min_score", -np.inf))
            decision[hit] = c["decision"]
            undecided &= ~hit
        ids = self._field(parts, self.model.get("id_field", "id")).fillna("")
        scores = pd.Series(score, index=lines.index).round().astype("int64").astype(str)
        return ids + self.delimiter + scores + self.delimiter + pd.Series(decision, index=lines.index)
