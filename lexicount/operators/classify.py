"""Multinomial naive Bayes over word counts, as DataFrame joins.

A document is scored for class c as

    ln P(c) + sum over its words w of cnt(d, w) * ln P(w | c)

with Laplace smoothing. The sum splits into a part over (class, word)
pairs seen in training, which is a join of the document's count rows with
the sparse class-word table and a grouped sum, and a part that depends on
the document's token total only. No document is ever turned into a vector,
so a huge document is just many rows, spread over tasks.

Cross-validation: each labelled document carries a fold; the model for
fold f is trained on the other folds by subtracting fold f's class-word
counts from the totals, so all fold models come from one aggregation.
Unlabelled documents use the model trained on every labelled document.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.runtime import small_side, staged

log = logging.getLogger(__name__)

ALL = -1  # model id of the model trained on every labelled document


@dataclass
class NaiveBayesResult:
    predictions: DataFrame  # doc, label, predicted
    model: DataFrame        # class, word, cnt of the all-labels model
    priors: DataFrame       # class, n_docs


def naive_bayes(doc_counts: DataFrame, docs: DataFrame, n_folds: int = 5, alpha: float = 1.0,
                classes: list[str] | None = None) -> NaiveBayesResult:
    """Predict a class for every document of `docs`.

    doc_counts: doc, word, cnt. docs: doc, label (null when unknown), fold
    (0..n_folds-1). Labelled documents are predicted by the model of the
    other folds, unlabelled ones by the model of all labelled documents.
    `classes` restricts the labels that are learned (others count as
    unknown for training).
    """
    labelled = docs.where(F.col("label").isNotNull())
    if classes is not None:
        labelled = labelled.where(F.col("label").isin(classes))
    train = doc_counts.join(labelled.select("doc", F.col("label").alias("class"), "fold"), "doc")
    by_fold = train.groupBy("class", "word", "fold").agg(F.sum("cnt").alias("n"))
    total = by_fold.groupBy("class", "word").agg(
        F.sum("n").alias("n_all"), F.map_from_entries(F.collect_list(F.struct("fold", "n"))).alias("per_fold")
    )
    models = F.explode(F.array(*[F.lit(m) for m in [ALL, *range(n_folds)]])).alias("model")
    model_words = total.select("class", "word", "n_all", "per_fold", models).select(
        "model", "class", "word",
        (F.col("n_all") - F.when(F.col("model") == ALL, F.lit(0)).otherwise(
            F.coalesce(F.element_at("per_fold", F.col("model")), F.lit(0)))).alias("cw"),
    ).where(F.col("cw") > 0)
    model_words = staged(model_words, "class-words")
    vocabulary = staged(model_words.select("model", "word").distinct(), "model-vocabulary")

    # Per model: class totals, vocabulary size and document priors.
    class_tot = model_words.groupBy("model", "class").agg(F.sum("cw").alias("tot"))
    vocab = vocabulary.groupBy("model").agg(F.count(F.lit(1)).alias("n_vocab"))
    lab_docs = labelled.select("fold", F.col("label").alias("class"))
    fold_docs = lab_docs.groupBy("class", "fold").agg(F.count(F.lit(1)).alias("k"))
    priors_all = fold_docs.groupBy("class").agg(F.sum("k").alias("k_all"), F.map_from_entries(
        F.collect_list(F.struct("fold", "k"))).alias("k_fold"))
    prior = priors_all.select("class", "k_all", "k_fold", models).select(
        "model", "class",
        (F.col("k_all") - F.when(F.col("model") == ALL, F.lit(0)).otherwise(
            F.coalesce(F.element_at("k_fold", F.col("model")), F.lit(0)))).alias("k"),
    ).where(F.col("k") > 0)
    n_model_docs = prior.groupBy("model").agg(F.sum("k").alias("n_train"))
    per_class = (
        class_tot.join(vocab, "model").join(prior, ["model", "class"]).join(n_model_docs, "model")
        .select("model", "class", (F.log(F.col("k") / F.col("n_train"))).alias("log_prior"),
                F.log(F.col("tot") + F.lit(alpha) * F.col("n_vocab")).alias("log_denom"))
    ).checkpoint(eager=True)

    # Each document is scored by one model: its held-out fold, or ALL.
    assign = docs.select(
        "doc", "label",
        F.when(F.col("label").isNotNull() & (F.lit(classes is None) | F.col("label").isin(classes or [])),
               F.col("fold")).otherwise(F.lit(ALL)).alias("model"),
    )
    rows = doc_counts.join(assign.select("doc", "model"), "doc")
    in_vocab = rows.join(small_side(vocabulary), ["model", "word"], "left_semi")
    n_in_vocab = in_vocab.groupBy("doc", "model").agg(F.sum("cnt").alias("n_tok"))
    seen = in_vocab.join(small_side(model_words), ["model", "word"]).groupBy("doc", "model", "class").agg(
        F.sum(F.col("cnt") * (F.log(F.col("cw") + F.lit(alpha)) - F.log(F.lit(alpha)))).alias("seen")
    )
    scored = (
        n_in_vocab.join(per_class, "model")
        .join(seen, ["doc", "model", "class"], "left")
        .select("doc", "class", (
            F.col("log_prior") + F.coalesce("seen", F.lit(0.0))
            + F.col("n_tok") * (F.log(F.lit(alpha)) - F.col("log_denom"))).alias("score"))
    )
    best = scored.groupBy("doc").agg(F.min(F.struct((-F.col("score")).alias("neg"), "class")).alias("b"))
    # Documents with no word in the vocabulary fall back to the prior alone.
    fallback = per_class.groupBy("model").agg(
        F.min(F.struct((-F.col("log_prior")).alias("neg"), "class")).alias("p"))
    preds = (
        assign.join(best, "doc", "left").join(fallback, "model", "left")
        .select("doc", "label", F.coalesce(F.col("b.class"), F.col("p.class")).alias("predicted"))
    )
    model = model_words.where(F.col("model") == ALL).select("class", "word", F.col("cw").alias("cnt"))
    priors = prior.where(F.col("model") == ALL).select("class", F.col("k").alias("n_docs"))
    return NaiveBayesResult(preds, model, priors)


def held_out_accuracy(predictions: DataFrame, min_tokens: DataFrame | None = None) -> float | None:
    """Share of labelled documents predicted right (optionally only the
    documents listed in min_tokens)."""
    p = predictions.where(F.col("label").isNotNull())
    if min_tokens is not None:
        p = p.join(min_tokens, "doc", "left_semi")
    row = p.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()
    return None if row is None else row[0]


def save_model(result: NaiveBayesResult, path: str, accuracy: float | None) -> None:
    """Write the all-labels model (class-word counts and priors) and the
    held-out accuracy under `path`."""
    result.model.write.mode("errorifexists").parquet(f"{path}/class_words")
    result.priors.write.mode("errorifexists").parquet(f"{path}/priors")
    spark = result.model.sparkSession
    spark.createDataFrame([(json.dumps({"held_out_accuracy": accuracy}),)], "value string").coalesce(1).write.text(
        f"{path}/metrics")
    log.info("naive Bayes model saved to %s, held-out accuracy %s", path, accuracy)
