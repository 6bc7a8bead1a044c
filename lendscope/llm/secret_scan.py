"""Finding passwords, keys and tokens in texts by rules and by a small character network.

Rules find secrets whose form or name gives them away. Any other long run of letters, digits and
signs is a candidate, which a convolutional network judges by its own characters and those around
it. The network learns from labelled findings, those of the rules unless others are given. Half of
the time it sees them in the surroundings of another finding, so that it also knows a secret that
nothing announces.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tables import read, store, texts

#: Pattern, the group whose length counts, and its least length, by kind.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = [*RULES, "learned"]
#: A longer run is judged in stretches of 64 characters; what is left of it joins the last one.
CANDIDATES = re.compile(r"[A-Za-z0-9+/_=-]{16,64}(?:[A-Za-z0-9+/_=-]{1,15}(?![A-Za-z0-9+/_=-]))?")
BEFORE, LONGEST, AFTER = 24, 79, 8
FOUND = ("array<struct<start: long, end: long, before: string, value: string, after: string, label: int>>")


@dataclass(frozen=True)
class Settings:
    """All findings are learned from, in at most ``parts`` parts of ``share`` or more; a quarter of them
    only calibrates the scores and sets the threshold, which keeps at least ``recall`` of the secrets."""
    share: int = 8_000
    parts: int = 32
    recall: float = 0.95
    width: int = 5
    filters: int = 32
    passes: int = 8
    rate: float = 0.01


def by_rules(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of each finding, in order."""
    return sorted((found.start(), kind, found.end()) for kind, (pattern, group, least) in enumerate(RULES.values())
                  for found in pattern.finditer(text) if len(found[group]) >= least)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Long runs with their surroundings; ``label`` is 1 where a rule has found a secret."""
    out, at = [], 0
    for found in CANDIDATES.finditer(text):
        start, end = found.span()
        while at < len(known) and known[at][2] <= start:
            at += 1
        out.append({"start": start, "end": end, "before": text[max(0, start - BEFORE):start], "value": found[0],
                    "after": text[end:end + AFTER], "label": int(any(x < end and start < y for x, _, y in known[at:at + 4]))})
    return out


def codes(before: pd.Series, value: pd.Series, after: pd.Series) -> np.ndarray:
    """Each finding as a row of codes: 0 for nothing, 1-127 around the value, 128-255 inside it."""
    rows = np.zeros((len(value), BEFORE + LONGEST + AFTER), np.uint8)
    for row, *parts in zip(rows, before, value, after):
        x, y, z = (np.frombuffer(part.encode("ascii", "replace"), np.uint8) % 128 for part in parts)
        row[BEFORE - len(x):BEFORE] = x
        row[BEFORE:BEFORE + len(y)] = y + 128
        row[BEFORE + len(y):BEFORE + len(y) + len(z)] = z
    return rows


class Network:
    """Filters over neighbouring characters; the strongest answer of each filter is weighed."""

    def __init__(self, filters: np.ndarray, weights: np.ndarray):
        self.filters, self.weights = filters, weights

    def answers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter to each row, and where it was given."""
        width = len(self.filters)
        every = sum(self.filters[i][rows[:, i:rows.shape[1] - width + 1 + i]] for i in range(width))
        place = every.argmax(axis=1)
        return np.maximum(np.take_along_axis(every, place[:, None], 1)[:, 0], 0), place

    def totals(self, rows: np.ndarray) -> np.ndarray:
        if not len(rows):
            return np.zeros(0)
        return np.concatenate([self.answers(rows[i:i + 256])[0] @ self.weights[:-1] + self.weights[-1]
                               for i in range(0, len(rows), 256)])


def chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


class Learner:
    """A network that learns by gradient steps with per-weight rates (Adam)."""

    def __init__(self, settings: Settings):
        self.draw, self.step, self.rate = np.random.default_rng(7), 0, settings.rate
        self.network = Network(self.draw.normal(0, 0.1, (settings.width, 256, settings.filters)), np.zeros(settings.filters + 1))
        self.network.weights[:-1] = self.draw.normal(0, 0.1, settings.filters)
        self.moments = [np.zeros_like(own) for own in (self.network.filters, self.network.weights) for _ in range(2)]

    def arrays(self) -> list[np.ndarray]:
        return [self.network.filters, self.network.weights, *self.moments]

    def see(self, rows: np.ndarray, labels: np.ndarray) -> None:
        """One pass over the rows."""
        network, draw, (width, _, filters) = self.network, self.draw, self.network.filters.shape
        held = [(network.filters, *self.moments[:2]), (network.weights, *self.moments[2:])]
        for own in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // 128)):
            batch, label = rows[own].copy(), labels[own]
            moved = draw.random(len(batch)) < 0.5
            batch[moved[:, None] & (batch < 128)] = 0
            batch[moved, :BEFORE] = rows[draw.permutation(own)][moved, :BEFORE]
            shown_large = (draw.random(len(batch)) < 0.4)[:, None] & (batch >= 128 + 97) & (batch <= 128 + 122)
            batch[shown_large] -= 32
            strongest, place = network.answers(batch)
            slope = (chance(strongest @ network.weights[:-1] + network.weights[-1]) - label) / len(batch)
            back = slope[:, None] * network.weights[:-1] * (strongest > 0)
            slopes = np.zeros_like(network.filters), np.append(slope @ strongest, slope.sum())
            for i in range(width):
                np.add.at(slopes[0][i], (np.take_along_axis(batch, place + i, 1), np.arange(filters)), back)
            self.step += 1
            for (values, mean, square), found in zip(held, slopes):
                mean += 0.1 * (found - mean)
                square += 0.001 * (found * found - square)
                values -= self.rate * (mean / (1 - 0.9 ** self.step)) / (np.sqrt(square / (1 - 0.999 ** self.step)) + 1e-8)


def calibrate(totals: np.ndarray, labels: np.ndarray, recall: float, counts: np.ndarray | None = None) -> tuple[float, float, float]:
    """Slope and offset that turn totals into probabilities, and the threshold for these.

    That is 0.5, or as much lower as it takes to keep the ``recall``. Each total counts once, or as
    often as ``counts`` says.
    """
    counts = np.ones(len(totals), np.int64) if counts is None else counts
    slope, offset = 1.0, 0.0
    x = np.stack([totals, np.ones_like(totals)], axis=1)
    # Targets a little inside 0 and 1 keep the curve finite when all findings are told apart.
    bad, good = (labels * counts).sum(), ((1 - labels) * counts).sum()
    target = np.where(labels == 1, (bad + 1) / (bad + 2), 1 / (good + 2))
    for _ in range(20):
        p = chance(x @ (slope, offset))
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        slope, offset = (slope, offset) - np.linalg.solve(curve, x.T @ (counts * (p - target)) + 1e-3 * np.array([slope - 1, offset]))
    secrets = chance(slope * totals[labels == 1] + offset)
    order = np.argsort(secrets)
    lost = np.searchsorted(counts[labels == 1][order].cumsum(), int((1 - recall) * bad), side="right")
    return slope, offset, min(0.5, float(secrets[order[lost]]))


def learn(findings: DataFrame, settings: Settings = Settings()) -> dict | None:
    """The network and its threshold from rows with ``before``, ``value``, ``after`` and ``label``.

    None if there are fewer than eight findings of either label: then nothing can be learned.
    """
    sizes = {row["label"]: row["count"] for row in findings.groupBy("label").count().collect()}
    if min(sizes.get(0, 0), sizes.get(1, 0)) < 8:
        return None
    parts = min(settings.parts, -(-(sizes[0] + sizes[1]) // settings.share))
    dealt = (findings.withColumn("order", F.xxhash64("before", "value", "after")).withColumn("part", F.pmod("order", F.lit(parts)))
             .repartition(parts, "part").sortWithinPartitions("label", "order", "value", "before", "after")
             .select("before", "value", "after", "label").checkpoint())
    spark, learner = findings.sparkSession, Learner(settings)

    def coded(frames: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A part's findings and labels, and which of them only calibrate."""
        found = [(codes(x["before"], x["value"], x["after"]), x["label"].to_numpy(np.int64)) for x in frames]
        rows, labels = map(np.concatenate, zip(*found)) if found else (np.zeros((0, 0), np.uint8), np.zeros(0, np.int64))
        return rows, labels, np.arange(len(rows)) % 4 == 3

    # Every part goes on from the same network; what they have learned is averaged after each pass.
    for _ in range(settings.passes):
        shared = spark.sparkContext.broadcast(learner)

        def teach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows, labels, last = coded(frames)
            if len(rows):
                own = pickle.loads(pickle.dumps(shared.value))
                own.see(rows[~last], labels[~last])
                yield pd.DataFrame({"findings": [len(rows)], "learner": [pickle.dumps(own)]})

        taught = dealt.mapInPandas(teach, "findings long, learner binary").collect()  # one row a part
        learners, weights = [pickle.loads(row["learner"]) for row in taught], [row["findings"] for row in taught]
        learner = learners[0]
        for own, *others in zip(*[x.arrays() for x in learners]):
            own[...] = np.average([own, *others], axis=0, weights=weights) if others else own
    network = learner.network

    def judged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, labels, last = coded(frames)
        yield pd.DataFrame({"total": np.floor(network.totals(rows[last]) * 1000) / 1000, "label": labels[last]})

    # Totals are counted in steps of a thousandth, so their number does not grow with the findings.
    held = dealt.mapInPandas(judged, "total double, label long").groupBy("total", "label").count().orderBy("total", "label").toPandas()
    slope, offset, threshold = calibrate(held["total"].to_numpy(), held["label"].to_numpy(), settings.recall, held["count"].to_numpy())
    return {"network": network, "slope": slope, "offset": offset, "threshold": threshold}


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None, settings: Settings = Settings()) -> DataFrame:
    """One row per document with all secrets in its text.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the findings of each rule;
    ``base_sha256``, a digest of these as ``kind:start:end`` joined by commas; and ``spans``, the same
    list with those that the network adds as ``learned``. Positions count characters from 0, ends are
    exclusive. ``findings`` are labelled examples (see ``learn``); by default the rules label them. A
    null text is an empty one. Rows that repeat an id, or have none, are all scanned.
    """
    own = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                known, found = [], []
                for text in rows.column(1):
                    known.append(by_rules(text := text.as_py()))
                    found.append(candidates(text, known[-1]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([[list(x) for x in spans] for spans in known], pa.list_(pa.list_(pa.int64()))),
                     pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("before", pa.string()),
                                                         ("value", pa.string()), ("after", pa.string()), ("label", pa.int32())])))],
                    ["doc_id", "known", "found"])

    searched = store(texts(docs).mapInArrow(search, f"doc_id {own}, known array<array<long>>, found {FOUND}"), "secret-candidates")
    if findings is None:
        findings = searched.select(F.inline("found")).select("before", "value", "after", "label")
    model = docs.sparkSession.sparkContext.broadcast(learn(findings, settings))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [list(map(tuple, spans)) for spans in batch.column(1).to_pylist()]
            found = pd.DataFrame([(row, *run.values()) for row, runs in enumerate(batch.column(2).to_pylist()) for run in runs if not run["label"]],
                                 columns=["row", "start", "end", "before", "value", "after", "label"])
            added: list[list] = [[] for _ in known]
            if model.value and len(found):
                total = model.value["network"].totals(codes(found["before"], found["value"], found["after"]))
                secret = chance(model.value["slope"] * total + model.value["offset"]) >= model.value["threshold"]
                for row, start, end in found.loc[secret, ["row", "start", "end"]].itertuples(index=False):
                    if added[row] and added[row][-1][2] == start:  # the next stretch of one run
                        start = added[row].pop()[0]
                    added[row].append((start, len(RULES), end))

            def said(spans: list[tuple[int, int, int]]) -> str:
                return ",".join([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans])

            counts = [[sum(kind == own for _, own, _ in spans) for spans in known] for kind in range(len(RULES))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(count, pa.int64()) for count in counts],
                 pa.array([hashlib.sha256(said(spans).encode()).hexdigest() for spans in known], pa.string()),
                 pa.array([said(sorted(x + y)) for x, y in zip(known, added)], pa.string())],
                ["doc_id", *[f"n_{kind}" for kind in RULES], "base_sha256", "spans"])

    return searched.mapInArrow(judge, f"doc_id {own}, {', '.join(f'n_{kind} long' for kind in RULES)}, "
                                      "base_sha256 string, spans string")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_secrets(read(spark, data_dir, "documents"))
