"""Language identification by a small recurrent network over bytes.

A gated recurrent network reads the UTF-8 bytes of a text forwards and
backwards, labels every position, and a document's probabilities are the mean
over its positions. It is trained here, by backpropagation through time, on a
bounded sample of labelled documents; every document is read in full when its
language is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.sources.tables import read_table

STEPS = 96  # bytes that are read from an empty state, in either direction
LANES = 1024  # such stretches that are read side by side
PAD = 256  # stands after the end of a text
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.multiply(x, 0.5, out=x)
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class ByteTagger:
    """A bidirectional gated recurrent network; direction 0 reads forwards, 1 backwards.

    ``table`` (2, 3H, 257) holds what each byte adds to the gates, ``inner``
    (2, 3H, H) what the state adds, ``outer`` (L, 2H) and ``bias`` (L, 1) turn
    both states at a position into scores of the languages.
    """

    languages: list[str]
    table: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], hidden: int, seed: int = 0) -> ByteTagger:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        return cls(languages, draw(0.3, 2, 3 * hidden, 257), draw(hidden ** -0.5, 2, 3 * hidden, hidden),
                   draw(0.1, len(languages), 2 * hidden), draw(0.0, len(languages), 1))

    def parameters(self) -> list[np.ndarray]:
        return [self.table, self.inner, self.outer, self.bias]

    def _read(self, both: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (T, 2, H, B) after each step; ``both`` (T, 2, B) are the bytes as each direction meets them."""
        h = self.inner.shape[2]
        states = np.zeros((len(both) + 1, 2, h, both.shape[2]), np.float32)
        by_byte = np.ascontiguousarray(self.table.transpose(0, 2, 1))
        inputs = np.empty((2, 3 * h, both.shape[2]), np.float32)
        for t, codes in enumerate(both.astype(np.intp)):
            for d in (0, 1):
                inputs[d] = by_byte[d].take(codes[d], axis=0).T
            before = states[t]
            added = self.inner @ before
            gates = _sigmoid(inputs[:, :2 * h] + added[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(inputs[:, 2 * h:] + reset * added[:, 2 * h:])
            states[t + 1] = new + update * (before - new)
            if keep is not None:
                keep.append((update, reset, new, added[:, 2 * h:]))
        return states

    def _positions(self, states: np.ndarray) -> np.ndarray:
        """Both directions' states at each position: (T, 2H, B)."""
        return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)

    @staticmethod
    def _directions(codes: np.ndarray) -> np.ndarray:
        return np.stack([codes, codes[::-1]], axis=1)

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities (T, L, B) of the languages at every position of ``codes`` (T, B)."""
        return self._softmax(self._positions(self._read(self._directions(codes))))

    def _softmax(self, positions: np.ndarray) -> np.ndarray:
        scores = self.outer @ positions + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient for each parameter."""
        h, both, kept = self.inner.shape[2], self._directions(codes), []
        states = self._read(both, kept)
        positions = self._positions(states)
        error = self._softmax(positions)
        inside = (codes != PAD)[:, None, :]
        count = max(1, inside.sum())
        lanes = np.arange(codes.shape[1])
        loss = -float((np.log(error[:, labels, lanes] + 1e-9) * inside[:, 0]).sum()) / count
        error[:, labels, lanes] -= 1
        error *= inside / count
        outer = np.einsum("tlb,thb->lh", error, positions)
        bias = error.sum(axis=(0, 2))[:, None]
        back = self.outer.T @ error
        arriving = np.stack([back[:, :h], back[::-1, h:]], axis=1)
        table, inner, carried = np.zeros_like(self.table), np.zeros_like(self.inner), np.float32(0)
        into = np.empty((len(codes), *self.table.shape[:2], codes.shape[1]), np.float32)
        for t in reversed(range(len(codes))):
            update, reset, new, recalled = kept[t]
            before, d = states[t], arriving[t] + carried
            d_new = d * (1 - update) * (1 - new * new)
            d_update = d * (before - new) * update * (1 - update)
            d_reset = d_new * recalled * reset * (1 - reset)
            into[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_added = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            inner += d_added @ before.transpose(0, 2, 1)
            carried = d * update + self.inner.transpose(0, 2, 1) @ d_added
        for k in (0, 1):
            order = np.argsort(both[:, k].ravel(), kind="stable")
            used, first = np.unique(both[:, k].ravel()[order], return_index=True)
            each = into[:, k].transpose(1, 0, 2).reshape(table.shape[1], -1)
            table[k][:, used] = np.add.reduceat(each[:, order], first, axis=1)
        return loss, [table, inner, outer, bias]

    def train(self, codes: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 128, rate: float = 0.01,
              seed: int = 0) -> float:
        """Fit to ``codes`` (T, N), each lane in the language ``labels`` (N) says, by Adam; the last mean loss."""
        rng, step, losses = np.random.default_rng(seed), 0, [0.0]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parameters()]
        for epoch in range(epochs):
            order, losses = rng.permutation(codes.shape[1]), []
            for at in range(0, len(order), batch):
                some, step = order[at:at + batch], step + 1
                loss, slopes = self.gradients(codes[:, some], labels[some])
                losses.append(loss)
                norm = np.sqrt(sum(float((g * g).sum()) for g in slopes))
                for p, g, (m, v) in zip(self.parameters(), slopes, moments):
                    g = g * min(1.0, 1.0 / (norm + 1e-9))
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return float(np.mean(losses))

    def documents(self, texts: list[str]) -> np.ndarray:
        """The mean probabilities (documents, L) over all positions of each text."""
        totals = np.zeros((len(texts), len(self.languages)))
        raw = [np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8) for t in texts]
        parts = [(n, at) for n, b in enumerate(raw) for at in range(0, len(b), STEPS)]
        for k in range(0, len(parts), LANES):
            some = parts[k:k + LANES]
            codes = np.full((len(some), STEPS), PAD, np.int16)
            for lane, (n, at) in enumerate(some):
                own = raw[n][at:at + STEPS]
                codes[lane, :len(own)] = own
            codes = np.ascontiguousarray(codes.T)
            sums = np.einsum("tlb,tb->bl", self.label(codes), (codes != PAD).astype(np.float32))
            np.add.at(totals, [n for n, _ in some], sums)
        return totals / np.maximum(1, [len(b) for b in raw])[:, None]


def is_held_out(key: Column) -> Column:
    """Whether a document is kept from training: by its id, one in five; without an id, always."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(True))


def learn(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", per_language: int = 300,
          excerpts: int = 6, hidden: int = 8, epochs: int = 12) -> ByteTagger | None:
    """A network trained on ``per_language`` documents of each language; None if no document has a label.

    Documents are drawn by a hash of their id from those that aren't held
    out, and ``excerpts`` stretches spread over each are used. So the sample
    is bounded by these figures whatever the size of ``docs``. Only the last
    draw of each language goes to the executors, so no text is shuffled.
    """
    labelled = docs.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text"),
                           F.xxhash64(F.lit("sample"), key).alias("draw"), is_held_out(F.col(key)).alias("held_out"))
    labelled = labelled.where("language IS NOT NULL AND NOT held_out")
    drawn = labelled.select("language", "draw").withColumn(
        "n", F.row_number().over(Window.partitionBy("language").orderBy("draw"))).where(F.col("n") <= per_language)
    last = drawn.groupBy("language").agg(F.max("draw").alias("last"))
    place = lambda k: (k * F.char_length("text") / excerpts).cast("int") + 1
    stretches = F.transform(F.sequence(F.lit(0), F.lit(excerpts - 1)), lambda k: F.substring("text", place(k), F.lit(STEPS)))
    rows = (labelled.join(F.broadcast(last), "language").where(F.col("draw") <= F.col("last"))
            .select("language", F.explode(F.array_distinct(stretches)).alias("text")).where("text != ''")
            .orderBy("language", "text").collect())
    if not rows:
        return None
    languages = sorted({r.language for r in rows})
    codes = np.full((len(rows), STEPS), PAD, np.int16)
    for lane, r in enumerate(rows):
        own = np.frombuffer(r.text.encode("utf-8", "surrogatepass")[:STEPS], np.uint8)
        codes[lane, :len(own)] = own
    network = ByteTagger.fresh(languages, hidden)
    network.train(np.ascontiguousarray(codes.T), np.array([languages.index(r.language) for r in rows]), epochs)
    return network


def identify(docs: DataFrame, network: ByteTagger | None, text: str = "text") -> DataFrame:
    """``doc, language, score``: each row of ``docs`` as a struct, its language and that language's probability.

    A NULL text, or one without a letter, is ``und`` with score 0, and so is
    every text if there is no ``network``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"language": UNKNOWN, "score": 0.0}, index=texts.index)
        written = np.flatnonzero([t is not None and any(map(str.isalpha, t)) for t in texts])
        if shared.value is not None and len(written):
            means = shared.value.documents([texts.iloc[k] for k in written])
            found.iloc[written, 0] = np.array(shared.value.languages, object)[means.argmax(axis=1)]
            found.iloc[written, 1] = means.max(axis=1).clip(0, 1)
        return found

    return docs.select(F.struct("*").alias("doc"), predict(F.col(text)).alias("found")).select(
        "doc", F.col("found.language").alias("language"), F.col("found.score").alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs.select("doc_id", "text"), learn(docs))
    return found.select("doc.doc_id", is_held_out(F.col("doc.doc_id")).alias("held_out"),
                        F.col("language").alias("lang_pred"), "score")
