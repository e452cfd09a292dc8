"""A quality score for texts by attention over their passages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from starforge.llm.language import bounded_sample

PASSAGE_BYTES = 1024
_CLASSES = 9


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 8, dtype=np.int64)  # beyond ASCII
    classes[:128] = 7  # symbols
    for number, members in enumerate((b" \t", b"\n\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz",
                                      b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?")):
        classes[list(members)] = number
    return classes


BYTE_CLASSES = _byte_classes()
FEATURES = _CLASSES * _CLASSES + 3


def passage_features(text: str | None) -> np.ndarray:
    """One row for each passage of the whole text: how often each kind of byte
    follows each other kind, and how varied, how long and how many its words are."""
    raw = (text or "").encode()
    passages = max(-(-len(raw) // PASSAGE_BYTES), 1)
    kinds = BYTE_CLASSES[np.frombuffer(raw, dtype=np.uint8)]
    width = _CLASSES * _CLASSES
    pairs = kinds[:-1] * _CLASSES + kinds[1:] + np.arange(max(len(kinds) - 1, 0)) // PASSAGE_BYTES * width
    out = np.zeros((passages, FEATURES), dtype=np.float32)
    counts = np.bincount(pairs, minlength=passages * width).reshape(passages, width)
    out[:, :width] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    for i in range(passages):
        words = raw[i * PASSAGE_BYTES:(i + 1) * PASSAGE_BYTES].split()
        if words:
            out[i, width:] = len(set(words)) / len(words), len(words) / 200, PASSAGE_BYTES / len(words) / 20
    return out


@dataclass
class QualityModel:
    """Passage encoder, gated attention and output layer."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``starts``: the first passage of each text; every text has one."""
        w, sizes = self.weights, np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        seen, gate = np.tanh(h @ w["see"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (seen * gate) @ w["attend"]
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        text = np.add.reduceat(weight[:, None] * h, starts)
        p = 1 / (1 + np.exp(-np.clip(text @ w["out"] + w["out_bias"], -30, 30)))
        return {"h": h, "seen": seen, "gate": gate, "weight": weight, "text": text, "p": p, "sizes": sizes}

    def gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, starts)
        error = (f["p"] - y) * importance / importance.sum()
        to_text = np.repeat(error[:, None] * w["out"], f["sizes"], axis=0)
        to_weight = (to_text * f["h"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(f["weight"] * to_weight, starts), f["sizes"])
        to_energy = f["weight"] * (to_weight - mean)
        to_both = to_energy[:, None] * w["attend"]
        to_seen = to_both * f["gate"] * (1 - f["seen"] ** 2)
        to_gate = to_both * f["seen"] * f["gate"] * (1 - f["gate"])
        to_h = f["weight"][:, None] * to_text + to_seen @ w["see"].T + to_gate @ w["gate"].T
        to_input = to_h * (1 - f["h"] ** 2)
        return {"encode": x.T @ to_input, "encode_bias": to_input.sum(axis=0), "see": f["h"].T @ to_seen,
                "gate": f["h"].T @ to_gate, "attend": (f["seen"] * f["gate"]).T @ to_energy,
                "out": f["text"].T @ error, "out_bias": error.sum(keepdims=True)}


def train(x: np.ndarray, starts: np.ndarray, y: np.ndarray, steps: int = 300, size: int = 24, attention: int = 12,
          rate: float = 0.02, decay: float = 1e-4, seed: int = 5) -> QualityModel:
    """Fit by Adam over all given texts; both labels weigh the same in total."""
    draw = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], size), "encode_bias": (size,), "see": (size, attention),
              "gate": (size, attention), "attend": (attention,), "out": (size,), "out_bias": (1,)}
    model = QualityModel({k: draw.normal(0, 1 / np.sqrt(s[0]), s) if "bias" not in k else np.zeros(s)
                          for k, s in shapes.items()})
    importance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    mean = {k: np.zeros(s) for k, s in shapes.items()}
    square = {k: np.zeros(s) for k, s in shapes.items()}
    for step in range(1, steps + 1):
        for k, g in model.gradients(x, starts, y, importance).items():
            g = g + decay * model.weights[k]
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            model.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def learn_quality(labelled: DataFrame, documents: int = 8_000) -> QualityModel:
    """Fit on rows with ``doc_id``, ``text`` and ``quality`` (0 or 1).

    At most about ``documents`` rows are used, each with all its passages, so
    that the fit is bounded however large the table is: what is collected of them
    is about a third as large as their texts.  Without any label the model gives 0.5.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [passage_features(text).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "passages": rows})

    sample = bounded_sample(labelled.where("quality is not null").select("doc_id", "text", "quality"), documents)
    rows = sample.mapInPandas(run, "doc_id long, quality int, passages binary").toPandas().sort_values("doc_id")
    if rows.empty:
        return QualityModel({"encode": np.zeros((FEATURES, 1)), "encode_bias": np.zeros(1), "see": np.zeros((1, 1)),
                             "gate": np.zeros((1, 1)), "attend": np.zeros(1), "out": np.zeros(1), "out_bias": np.zeros(1)})
    bags = [np.frombuffer(p, dtype=np.float32).reshape(-1, FEATURES) for p in rows["passages"]]
    starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
    return train(np.concatenate(bags).astype(np.float64), starts, rows["quality"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole ``text`` from 0 to 1: ``doc_id``, ``score`` and
    ``predicted`` (1 from 0.5 on).  Null and empty texts are one passage without
    bytes and are scored like any other.  Each input row gives one row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([model.forward(passage_features(t), np.array([0]))["p"][0] for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, score double, predicted int")
