"""Unsupervised topic modeling to find recurring schemes in enforcement articles."""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewalk.enforcement.records import get_latest_fetches, page_text
from carewalk.functions.text import distinct_words
from carewalk.operators.learning import save_model
from carewalk.operators.parallelism import spread
from carewalk.sources.scratch import materialize, store
from carewalk.sources.table import publish

_NUM_TOP_WORDS = 8
# Stems of legal procedure terms, which indicate the stage of a case rather than its scheme.
_PROCEDURAL_PATTERN = re.compile(
    "accus|admit|agree|alleg|arrest|charg|convict|counts|court|custod|face|guilt|impos|indict|judge|jury|penalt|plea|"
    "prison|probation|resolv|restitution|sentenc|settl|supervis|term|unseal"
)
_PROCEDURAL_WEIGHT = 0.05
# Effective count of a full-weight word, so that a page's few informative words outweigh the LDA priors.
_FULL_WEIGHT = 4


def discover_topics(
    articles: DataFrame,
    output_dir: str,
    n_topics: int = 20,
    max_iter: int = 8,
    slots: int = 1 << 14,
    seed: int = 0,
) -> DataFrame:
    """Return each page's topic distribution (`topic_mix`) and dominant `topic`, with that topic's share and top words.

    Fits latent Dirichlet allocation (LDA) in `max_iter` full passes over all words in the lowercased titles and
    contents. Procedural words and words whose document frequency exceeds the mean pages per topic are downweighted,
    and each gets a dedicated feature. All other words, however rare, are hashed into `slots` features at full weight.
    Pages without words get nulls. Writes the topics to `output_dir/topics`, alongside the model.
    """
    spark = articles.sparkSession
    pages = get_latest_fetches(
        articles.select(
            "page_url", "fetched_at", distinct_words(page_text()).alias("terms")
        )
    )
    pages = materialize(spread(pages.drop("fetched_at"), ["page_url"]))
    doc_freqs = materialize(
        pages.select(F.explode("terms").alias("term")).groupBy("term").count()
    )

    topic_words = []
    distribution = F.lit(None).cast("array<double>")
    if n_terms := doc_freqs.count():
        word_weights = _compute_word_weights(
            doc_freqs, topic_size=pages.count() / n_topics
        )
        hasher = HashingTF(
            inputCol="telling", outputCol="hashed", numFeatures=slots, binary=True
        )
        stages = _build_feature_stages(
            hasher,
            word_weights,
            heaviest=1 if n_terms > len(word_weights) else max(word_weights.values()),
        )
        pages = PipelineModel(stages).transform(pages)
        lda_model = LDA(
            k=n_topics,
            maxIter=max_iter,
            subsamplingRate=1.0,
            learningOffset=0.01,
            seed=seed,
        ).fit(pages)
        scored_pages = lda_model.transform(pages).withColumn(
            "mix", vector_to_array("topicDistribution")
        )
        pages = store(scored_pages.select("page_url", "telling", "mix"), "mixes")
        distribution = F.col("mix")
        term_slots = _map_terms_to_slots(doc_freqs, stages)
        topic_words = _get_top_words(
            lda_model, pages, term_slots, dict(enumerate(word_weights, start=slots))
        )
        used_slots = len(word_weights) + term_slots.select("slot").distinct().count()
        save_model(
            spark,
            PipelineModel([*stages, lda_model]),
            output_dir,
            "used_slots",
            used_slots,
        )

    words = F.lit(topic_words).cast("array<array<string>>")
    publish(
        spark.range(1, numPartitions=1).select(
            F.posexplode(words).alias("topic", "words")
        ),
        f"{output_dir}/topics",
    )
    share = F.array_max("mix")
    topic = F.when(share > 0, F.array_position("mix", share).cast("int") - 1)
    return pages.select("page_url", distribution.alias("mix")).select(
        "page_url",
        topic.alias("topic"),
        F.when(share > 0, share).alias("topic_share"),
        F.get(words, topic).alias("topic_words"),
        F.when(share > 0, F.col("mix")).alias("topic_mix"),
    )


def _compute_word_weights(doc_freqs: DataFrame, topic_size: float) -> dict[str, float]:
    """Compute reduced weights for procedural and frequent words.

    The number of frequent words collected is at most the topic count times the mean number of words per page.
    """
    downweighted = doc_freqs.filter(
        (F.col("count") > topic_size)
        | F.col("term").rlike(f"^({_PROCEDURAL_PATTERN.pattern})")
    )
    return {
        word: (_PROCEDURAL_WEIGHT if _PROCEDURAL_PATTERN.match(word) else 1)
        * math.exp(-math.log(max(doc_freq / topic_size, 1)) ** 2)
        for word, doc_freq in sorted(downweighted.collect())
    }


def _build_feature_stages(
    hasher: HashingTF, word_weights: dict[str, float], heaviest: float
) -> list[Transformer]:
    """Build the stages that vectorize `terms` into `features`: hashed slots followed by the downweighted words."""
    # Spark rejects an empty vocabulary, so fall back to a placeholder term.
    word_weights = word_weights or {"": 0.0}
    weights = np.append(np.ones(hasher.getNumFeatures()), list(word_weights.values()))
    return [
        StopWordsRemover(
            inputCol="terms",
            outputCol="telling",
            stopWords=list(word_weights),
            caseSensitive=True,
        ),
        hasher,
        CountVectorizerModel.from_vocabulary(
            list(word_weights), inputCol="terms", outputCol="damped"
        ),
        VectorAssembler(inputCols=["hashed", "damped"], outputCol="present"),
        ElementwiseProduct(
            scalingVec=_FULL_WEIGHT * weights / heaviest,
            inputCol="present",
            outputCol="features",
        ),
    ]


def _map_terms_to_slots(doc_freqs: DataFrame, stages: list[Transformer]) -> DataFrame:
    """Map each hashed `term` to its feature index (`slot`)."""
    term_features = PipelineModel(stages).transform(
        doc_freqs.withColumn("terms", F.array("term"))
    )
    return term_features.select(
        "term", F.explode(F.unwrap_udt("hashed")["indices"]).alias("slot")
    )


def _get_top_words(
    lda_model: LDAModel,
    pages: DataFrame,
    term_slots: DataFrame,
    downweighted: dict[int, str],
) -> list[list[str]]:
    """Return the highest-weighted words from each topic's top features.

    On a hash collision, the slot's weight is split between its words by their frequency in the topic's pages.
    """
    top_features = lda_model.describeTopics(_NUM_TOP_WORDS).select(
        "topic",
        F.inline(F.arrays_zip("termIndices", "termWeights")).alias("slot", "weight"),
    )
    term_usage = (
        pages.select("mix", F.explode("telling").alias("term"))
        .join(term_slots.join(F.broadcast(top_features), "slot"), "term")
        .groupBy("topic", "slot", "weight", "term")
        .agg(F.sum(F.get("mix", "topic")).alias("use"))
    )
    weight = F.col("weight") * F.try_divide(
        "use", F.sum("use").over(Window.partitionBy("topic", "slot"))
    )
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    )
    ranked_terms = (
        term_usage.filter("use > 0")
        .withColumn("weight", weight)
        .withColumn("rank", rank)
    )
    words = [
        (row.topic, -row.weight, row.term)
        for row in ranked_terms.filter(F.col("rank") <= _NUM_TOP_WORDS).collect()
    ]
    words += [
        (row.topic, -row.weight, downweighted[row.slot])
        for row in top_features.collect()
        if row.slot in downweighted
    ]
    words.sort()
    return [
        [word for word_topic, _, word in words if word_topic == topic][:_NUM_TOP_WORDS]
        for topic in range(lda_model.getK())
    ]
