"""Plain-Python implementations of the feed semantics, for brute-force comparisons."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import numpy as np

from spamsift.functions.text import english_stop_words

WHITESPACE = " \t\n\x0b\x0c\r"


class _Object(list):
    """A parsed JSON object as its ordered (name, value) pairs."""


def _pairs(pairs):
    return _Object(pairs)


def _text(value) -> str:
    if value is None:
        return "None"
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _plain(value):
    if isinstance(value, _Object):
        return {k: _plain(v) for k, v in value}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def classify(value: str | None):
    """(reason, members) of one line; members maps name -> (feature0, feature1, feature2)."""
    if value is None or value.strip(WHITESPACE) == "":
        return "blank", None
    try:
        root = json.loads(value, object_pairs_hook=_pairs, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(root, _Object):
        return "not_object", None
    if any(not isinstance(member, _Object) for _, member in root):
        return "bad_member", None
    members = {}
    for name, record in root:
        fields = dict((k, _plain(v)) for k, v in record)
        members[name] = tuple(_text(fields.get(f)) for f in ("feature0", "feature1", "feature2"))
    return None, members


def _reject_constant(name):
    raise ValueError(name)


def distinct_lines(rows):
    seen = {}
    for row in rows:
        seen.setdefault(row["line_id"], row)
    return list(seen.values())


def messages(rows):
    """{(line_id, msg_key): (batch_time, feed, feature0, feature1, feature2)} over distinct lines."""
    out = {}
    for row in distinct_lines(rows):
        reason, members = classify(row["value"])
        if reason is None:
            for name, fields in members.items():
                out[(row["line_id"], name)] = (row["batch_time"], row["feed"], *fields)
    return out


def tokenize(text: str) -> list[str]:
    """Lower-case and split at each whitespace character; trailing empty tokens dropped."""
    if text == "":
        return [""]
    parts = re.split("[ \t\n\x0b\x0c\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def logistic_optimum(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Weights and intercept minimising half the squared weights plus c times the log loss, by damped Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    penalty = np.r_[np.ones(x.shape[1] - 1), 0.0]
    loss = lambda w: 0.5 * (penalty * w * w).sum() + c * np.logaddexp(0, -(2 * y - 1) * (x @ w)).sum()
    w = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = penalty * w + c * x.T @ (p - y)
        step = np.linalg.solve(np.diag(penalty + 1e-12) + c * (x.T * (p * (1 - p))) @ x, slope)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-9:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-9:
            break
    return w


def vectors(texts: list[str], vocabulary_texts: list[str]) -> np.ndarray:
    """TF-IDF over the vocabulary of ``vocabulary_texts``, then the length."""
    stop = set(english_stop_words())
    split = lambda text: [t for t in tokenize(text) if t not in stop]
    documents = Counter(t for text in vocabulary_texts for t in set(split(text)))
    places = {t: i for i, t in enumerate(sorted(documents))}
    x = np.zeros((len(texts), len(places) + 1))
    for row, text in enumerate(texts):
        for t in split(text):
            if t in places:
                x[row, places[t]] += math.log((len(vocabulary_texts) + 1) / (documents[t] + 1))
        x[row, -1] = len(text)
    return x
