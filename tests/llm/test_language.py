"""The byte network: its gradients against finite differences, and its accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from visitlens.llm.language import PAD, ByteTagger, document_languages, identify, learn
from visitlens.sources.tables import read_table


def test_gradients():
    rng = np.random.default_rng(1)
    network = ByteTagger.fresh(["a", "b", "c"], 3)
    for name in ("table", "inner", "outer", "bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    codes = rng.integers(0, 6, (7, 4))
    codes[5:, 1] = PAD
    labels = np.array([0, 2, 1, 2])
    _, slopes = network.gradients(codes, labels)
    for values, slope in zip(network.parameters(), slopes):
        for _ in range(12):
            at = tuple(rng.integers(0, n) for n in values.shape)
            if values.shape[-1] == 257:
                at = (*at[:2], rng.integers(0, 6))
            old, losses = values[at], []
            for step in (1e-2, -1e-2):
                values[at] = old + step
                losses.append(network.gradients(codes, labels)[0])
            values[at] = old
            assert abs((losses[0] - losses[1]) / 2e-2 - slope[at]) < 2e-3


def test_held_out_accuracy(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    found = document_languages(spark, f"{data_root}/sf0.01")
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts(spark):
    labelled = [(k, f"{'zwei drei' if k % 2 else 'uno dos'} {k}", "de" if k % 2 else "es") for k in range(80)]
    docs = spark.createDataFrame(labelled, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 ½ --", 5), (None, "zwei drei " * 20_000, 5)],
                                "doc_id long, text string, score int")
    found = {r.doc.doc_id: (r.language, r.score) for r in identify(odd, learn(docs, epochs=30)).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[None][0] == "de" and 0.5 < found[None][1] <= 1
    assert learn(docs.where("lang IS NULL")) is None
    assert {r.language for r in identify(odd, None).collect()} == {"und"}
    assert identify(odd.where("doc_id < 0"), None).count() == 0
