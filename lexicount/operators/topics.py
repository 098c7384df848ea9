"""Document vectors over all words, topic models and clusters.

MLlib's LDA and KMeans train on one sparse vector per document. Every word has
a place in the vector, given by its hash, and words that share a place add up,
so the vectors have a fixed width and no word and no document is left out.
Vector assembly turns a document's (index, value) list into a SparseVector,
one call per document.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicount.operators.stats import document_frequency, scalar
from lexicount.runtime import small_side, staged

# Places in a document vector.
FEATURES = 1 << 15


def place_of(word: Column | str) -> Column:
    """The word's index in the document vectors."""
    return F.pmod(F.xxhash64(word), F.lit(FEATURES)).cast("int")


def _to_vector(entries):
    entries = sorted(entries, key=lambda e: e[0])
    return SparseVector(FEATURES, [e[0] for e in entries], [float(e[1]) for e in entries])


def doc_vectors(weights: DataFrame, doc: str = "file_name") -> DataFrame:
    """doc, features: one sparse vector per document from (doc, word, w)."""
    places = weights.groupBy(doc, place_of("word").alias("idx")).agg(F.sum("w").alias("w"))
    entries = places.groupBy(doc).agg(F.collect_list(F.struct("idx", "w")).alias("e"))
    return entries.select(doc, F.udf(_to_vector, VectorUDT())("e").alias("features"))


def _top_words(places: DataFrame, words: DataFrame, group: str, k: int) -> DataFrame:
    """group, rank, word, weight: the k heaviest words of each group. A place's
    weight (group, idx, weight) is shared among its words by their own
    weights (word, w)."""
    placed = words.withColumn("idx", place_of("word"))
    shares = placed.join(placed.groupBy("idx").agg(F.sum("w").alias("total")), "idx").where("total > 0")
    best = Window.partitionBy(group).orderBy(F.col("weight").desc(), F.col("word"))
    weighed = shares.join(F.broadcast(places), "idx").select(
        group, "word", (F.col("weight") * F.col("w") / F.col("total")).alias("weight"))
    ranked = weighed.withColumn("rank", F.row_number().over(best).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "word", "weight")


def topic_model(doc_counts: DataFrame, k: int = 8, max_iter: int = 30, top_words: int = 10, seed: int = 7,
                doc: str = "file_name"):
    """Fit LDA; return (doc_topics, topic_words, model).

    doc_topics: doc, topic, weight (one row per document and topic).
    topic_words: topic, rank, word, weight.
    """
    vectors = doc_vectors(doc_counts.select(doc, "word", F.col("cnt").cast("double").alias("w")), doc)
    vectors = vectors.checkpoint(eager=True)
    model = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online").fit(vectors)
    mix = model.transform(vectors).select(
        doc, F.posexplode(vector_to_array(F.col("topicDistribution"))).alias("topic", "weight")
    )
    places = model.describeTopics(FEATURES).select(
        "topic", F.explode(F.arrays_zip("termIndices", "termWeights")).alias("t")
    ).select("topic", F.col("t.termIndices").alias("idx"), F.col("t.termWeights").alias("weight"))
    words = doc_counts.groupBy("word").agg(F.sum("cnt").cast("double").alias("w"))
    return mix, _top_words(places, words, "topic", top_words), model


def clusters(doc_counts: DataFrame, k: int = 6, max_iter: int = 30, seed: int = 7, top_terms: int = 5,
             doc: str = "file_name"):
    """KMeans over L2-normalised tf-idf vectors; return (assignments, model).

    assignments: doc, cluster, cluster_size, top_terms (the terms with the
    largest centroid weights).
    """
    n_docs = scalar(doc_counts.agg(F.count_distinct(doc)))
    frequencies = small_side(staged(document_frequency(doc_counts, doc).select("word", "df"), "word-documents"))
    tfidf = F.col("cnt").cast("double") * F.log(F.lit(float(n_docs) + 1.0) / (F.col("df") + F.lit(1.0)))
    weights = doc_counts.join(frequencies, "word").select(doc, "word", tfidf.alias("raw"))
    norms = weights.groupBy(doc).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    share = F.when(F.col("norm") > 0, F.col("raw") / F.col("norm")).otherwise(F.lit(0.0))
    weights = staged(weights.join(norms, doc).select(doc, "word", share.alias("w")), "word-weights")
    vectors = doc_vectors(weights, doc).checkpoint(eager=True)
    k = max(1, min(k, n_docs))
    model = KMeans(k=k, maxIter=max_iter, seed=seed).fit(vectors)
    assigned = model.transform(vectors).select(doc, F.col("prediction").cast("bigint").alias("cluster"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    centers = doc_counts.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster bigint, center array<double>"
    )
    places = centers.select("cluster", F.posexplode("center").alias("idx", "weight")).where("weight > 0")
    words = weights.groupBy("word").agg(F.sum("w").alias("w"))
    top = _top_words(places, words, "cluster", top_terms).groupBy("cluster").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("t"))
    top = top.select("cluster", F.col("t.word").alias("top_terms"))
    return assigned.join(sizes, "cluster").join(top, "cluster", "left").select(
        doc, "cluster", "cluster_size", "top_terms"), model
