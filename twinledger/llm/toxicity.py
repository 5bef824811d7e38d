"""Toxicity of documents: boosted trees over a few densities, with calibrated scores."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.boosting import boosted_scores, sample
from twinledger.llm.columns import put_back, set_aside

#: Labelled documents that the model learns from, at most.
TRAINING_ROWS = 20_000
#: Entries of the learned lexicon, at most; those with the most evidence stay. Every word is looked up.
LEXICON_WORDS = 200
#: Lengths at which the start of a longer word can be an entry, for insults that take endings.
STEMS = (5, 7)
#: Evidence that an entry needs: documents labelled 1 that have it, times the log of its excess there.
EVIDENCE = 20
#: Words that address the reader, in the languages of the corpus.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "tu",
                 "te", "toi", "ton", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros")
#: Words to either side of an insult among which an address counts.
NEAR = 4


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def learned_lexicon(train: DataFrame) -> list[str]:
    """Words and stems that are much more common in documents labelled 1 than in the others."""
    totals = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    ones, zeros = totals.get(1, 0), totals.get(0, 0)
    own = F.array_distinct(_words(F.col("text")))
    entries = F.array_distinct(F.concat(own, *[
        F.transform(F.filter(own, lambda w: F.length(w) > n), lambda w: F.concat(F.left(w, F.lit(n)), F.lit("-")))
        for n in STEMS]))
    counts = (train.select("label", F.explode(entries).alias("word"))
              .where("word <> ''").groupBy("word")
              .agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")))
    gain = F.log((F.col("a") + 0.5) / (ones + 1)) - F.log((F.col("b") + 0.5) / (zeros + 1))
    found = (counts.where((F.col("a") * gain > EVIDENCE) & (gain > math.log(4)))
             .orderBy((F.col("a") * gain).desc(), "word").limit(LEXICON_WORDS))
    return [r["word"] for r in found.collect()]


def with_features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """Add the array ``features``: densities of the whole text. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.col("_words")

    whole = [w for w in lexicon if not w.endswith("-")]
    stems = {n: [w[:-1] for w in lexicon if w.endswith("-") and len(w) == n + 1] for n in STEMS}

    def insult(word: Column) -> Column:
        found = word.isin(whole) if whole else F.lit(False)
        for n, own in stems.items():
            if own:
                found = found | ((F.length(word) > n) & F.left(word, F.lit(n)).isin(own))
        return found

    hits = F.filter(words, lambda w: insult(w))
    aimed = F.filter(words, lambda w, i: insult(w) & F.exists(
        F.slice(words, F.greatest(i - NEAR + 1, F.lit(1)), 2 * NEAR + 1),
        lambda x: x.isin(*SECOND_PERSON)))
    n = F.greatest(F.size(words), F.lit(1)).cast("double")
    length = F.greatest(F.length(text), F.lit(1)).cast("double")
    return docs.withColumn("_words", _words(text)).withColumn("features", F.array(
        F.size(hits) / n, F.size(F.array_distinct(hits)).cast("double"), F.size(aimed) / n,
        F.regexp_count(text, F.lit(r"\p{Lu}")) / length,
        F.regexp_count(text, F.lit(r"[!?]")) / n,
        F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")) / length,
        F.regexp_count(text, F.lit(r"\p{L}[0-9@$*!]+\p{L}")) / n, F.log(n))).drop("_words")


def toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, to every row of ``docs``.

    ``labelled`` has ``doc_id``, ``text`` and ``label``, 1 for toxic; rows with a null label are left
    out. At most about TRAINING_ROWS of them are used, chosen by a hash. A null or empty text is
    scored like any other text without insults, and repeated rows alike. Only ``text`` enters the
    score. All other columns stay as they are, but for an own ``score``, which is replaced.
    """
    train = sample(labelled.where("label is not null"), "doc_id", TRAINING_ROWS).persist()
    lexicon = learned_lexicon(train)
    model = boosted_scores(with_features(train, lexicon))
    train.unpersist()
    scored = model(with_features(set_aside(docs, "text"), lexicon))
    return put_back(scored, docs.columns, ("text",), "score")


def labelled_texts(spark, sf_dir: str) -> DataFrame:
    """Labelled documents outside the fifth that is held out for measuring."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return docs.where(~held_out("doc_id")).join(labels, "doc_id")


def held_out(key: str) -> Column:
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table, learned from its ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return toxicity(docs, labelled_texts(spark, sf_dir)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
