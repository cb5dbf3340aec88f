"""Toxicity scores by non-negative learning from positive and unlabelled text.

Only confirmed toxic documents are taken as examples; all other text counts as unlabelled,
a mixture of both classes in which a known share (the class prior) is toxic. The risk of
calling clean text toxic is estimated as that of the unlabelled text less the toxic part
of it. Where that estimate falls below zero the model has begun to learn single examples
by heart, and the step is taken back.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import keep

SIGNS = bytes(32 if chr(i) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else i for i in range(256))


def words(text: str | None) -> set[bytes]:
    """Distinct words in lower case, without punctuation, and their stems of four and five bytes.

    A stem ends in `*`; it tells inflected and compound forms that no example has.
    """
    found = set((text or "").lower().encode().translate(SIGNS).split())
    return found | {w[:4] + b"*" for w in found if len(w) > 4} | {w[:5] + b"*" for w in found if len(w) > 5}


@dataclass
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Between 0 and 1, higher for toxic text; an empty text has the bias alone."""
        found = sorted(words(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(map(self.weights.__getitem__, found)), -500, 500))))

    def scores(self, text: Column | str) -> Column:
        """`score` of a text column."""
        model = self

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([model.score(x) for x in batch], dtype=float)
        return score(text)


def fit_weights(toxic: list[np.ndarray], unlabelled: list[np.ndarray], n_words: int, prior: float,
                steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model over word numbers, by full-batch Adam."""
    docs = [*toxic, *unlabelled]
    sizes = np.array([len(d) for d in docs])
    at, word = np.repeat(np.arange(len(docs)), sizes), np.concatenate([*docs, np.zeros(0, int)]).astype(int)
    known = np.arange(len(docs)) < len(toxic)
    n_toxic, n_other = max(1, known.sum()), max(1, (~known).sum())
    w, first, second = (np.zeros(n_words + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z = np.bincount(at, w[word], len(docs)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        as_clean = np.logaddexp(0, z)  # loss if the document is called clean
        clean_risk = as_clean[~known].sum() / n_other - prior * as_clean[known].sum() / n_toxic
        clean = np.where(known, -prior * p / n_toxic, p / n_other)
        slope = np.where(known, prior * (p - 1) / n_toxic, 0) + clean if clean_risk >= 0 else -clean
        gradient = np.append(np.bincount(word, slope[at], n_words), slope.sum()) + decay * np.append(w[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, n_words: int = 20_000,
          min_docs: int = 3, min_z: float = 6.0) -> ToxicityModel:
    """Fit a model to the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) marks with 1.

    At most about `sample` toxic and as many unlabelled documents are used, chosen by a
    hash of their ids. The model knows the `n_words` words that set the two apart most,
    each in at least `min_docs` toxic ones and by `min_z` standard errors, which chance hardly
    reaches among millions of words. So words of a rare language or topic count as well. Of equal texts one is used. The class prior is the toxic share of
    `labels`. Without toxic examples all scores are the same and low.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_toxic, n_labelled = labels.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count("*")).first()
    n_docs = docs.count()
    prior = min(0.5, max(n_toxic, 1) / max(n_labelled, 2))

    def within(n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < int(min(1.0, sample / max(n, 1)) * (1 << 20))

    text = docs.select("doc_id", "text")
    examples = labels.where((F.col("toxic") == 1) & within(n_toxic)).select("doc_id")
    toxic = text.join(F.broadcast(examples), "doc_id", "left_semi")  # about `sample` ids at most
    examples = keep(toxic.withColumn("known", F.lit(True)).union(text.where(within(n_docs)).withColumn("known", F.lit(False)))
                    .dropDuplicates(["text", "known"]))

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {True: Counter(), False: Counter()}
        for rows in batches:
            for x, known in zip(rows["text"], rows["known"], strict=True):
                counts[known].update(words(x))
        for known, seen in counts.items():
            yield pd.DataFrame({"word": list(seen), "toxic": [n * known for n in seen.values()],
                                "other": [n * (not known) for n in seen.values()]})

    n_known, n_other = examples.agg(F.count(F.when(F.col("known"), 1)), F.count(F.when(~F.col("known"), 1))).first()
    if not n_known:
        return ToxicityModel({}, float(np.log(0.01 / 0.99)))
    both = (F.col("toxic") + F.col("other")) / F.lit(n_known + n_other)
    error = F.sqrt(both * (1 - both) * (1 / n_known + 1 / max(n_other, 1)) + 1e-12)
    apart = F.abs(F.col("toxic") / n_known - F.col("other") / max(n_other, 1)) / error
    found = (examples.mapInPandas(tally, "word binary, toxic long, other long").groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where((F.col("toxic") >= min_docs) & (apart >= min_z))
             .orderBy(apart.desc(), "word").limit(n_words).collect())
    number = {bytes(r["word"]): i for i, r in enumerate(found)}

    def numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "known": rows["known"],
                                "words": [sorted(number[w] for w in words(x) & number.keys()) for x in rows["text"]]})

    rows = examples.mapInPandas(numbers, "doc_id long, known boolean, words array<int>").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["words"]))
    of = {k: [np.array(r["words"], int) for r in rows if r["known"] == k] for k in (True, False)}
    weights, bias = fit_weights(of[True], of[False], len(number), prior)
    return ToxicityModel({w: float(weights[i]) for w, i in number.items()}, bias)
