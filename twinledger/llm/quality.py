"""Quality of texts: which of two dictionaries compresses them better.

One dictionary is trained on texts labelled good, one on texts labelled bad. A text that shares more
with the good ones gets shorter with their dictionary. The difference of both sizes, divided by the
larger one, is turned into a probability by isotonic regression on labelled texts that the
dictionaries haven't seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.boosting import sample

#: Bytes compressed at a time. A dictionary helps most at the start, so long texts are cut.
PIECE = 2048
#: Bytes of a dictionary.
DICTIONARY = 1 << 15
#: Pieces that each dictionary is trained on, at most; they come from all labelled texts alike.
TRAINING_PIECES = 10_000
#: Labelled texts that the scores are learned from, at most.
TRAINING_ROWS = 40_000


def trained_dictionary(pieces: list[bytes]) -> bytes:
    """A zstandard dictionary of what the pieces have in common."""
    # the trainer refuses fewer bytes than a few dictionaries hold, so little text is repeated
    times = -(-16 * DICTIONARY // max(sum(map(len, pieces)), 1))
    return zstandard.train_dictionary(DICTIONARY, pieces * times).as_bytes()


def size_difference(bad: bytes, good: bytes):
    """Make the column function that gives each text's normalised difference of compressed sizes."""
    @F.arrow_udf("double")
    def difference(texts: pa.Array) -> pa.Array:
        with_bad, with_good = (zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(x), write_content_size=False, write_dict_id=False)
            for x in (bad, good))
        found = np.zeros(len(texts))
        for row, text in enumerate(texts):
            units = memoryview(text.as_buffer() or b"")
            pieces = [units[k:k + PIECE] for k in range(0, len(units), PIECE)]
            a, b = (sum(len(x.compress(piece)) for piece in pieces) for x in (with_bad, with_good))
            found[row] = (a - b) / max(a, b, 1)
        return pa.array(found)
    return difference


def _pieces(train: DataFrame, label: int) -> list[bytes]:
    """Pieces of the texts with this label, about TRAINING_PIECES at most, chosen by a hash."""
    own = train.where(F.col("label") == label)
    total = own.agg(F.sum(F.ceil(F.octet_length("text") / PIECE))).first()[0] or 0
    place = F.pmod(F.xxhash64("doc_id", "k"), F.lit(1 << 30))
    cut = own.select("doc_id", F.encode("text", "UTF-8").alias("units"), F.explode(F.sequence(
        F.lit(0), F.floor((F.octet_length("text") - 1) / PIECE))).alias("k"))
    chosen = cut.where(place < int(min(1.0, TRAINING_PIECES / max(total, 1)) * (1 << 30))).select(
        place.alias("place"), F.substring("units", (F.col("k") * PIECE + 1).cast("int"), F.lit(PIECE)).alias("piece"))
    return [bytes(r["piece"]) for r in sorted(chosen.collect(), key=lambda r: (r["place"], r["piece"]))]


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of about TRAINING_ROWS labelled documents at most, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label``. They are chosen before the texts are looked up, so that no
    text is shuffled.
    """
    chosen = sample(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id", TRAINING_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score``, the probability that a text is good, to every row of ``docs``.

    ``docs`` needs ``text``; its other columns stay as they are, but for an own ``score``, which is
    replaced. Repeated rows are scored alike. ``labelled`` has ``doc_id``, ``text`` and ``label``, 1
    for good and 0 for bad; rows with another label or without text are left out. A fifth of these rows
    calibrates the scores. A null or empty text has no size difference and gets the score that
    belongs to none. If one label is missing, every text gets the other one as its score, and 0.5 if
    nothing is labelled. Whole texts are compressed, however long they are. ``labelled`` is held in
    memory for the time of learning.
    """
    train = labelled.where("label in (0, 1) and text <> ''").select(
        "doc_id", "text", F.col("label").cast("int").alias("label")).persist()
    held = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(5)) == 0
    # both parts need both labels; too few rows for that serve as either part
    parted = train.groupBy("label", held).count().count() == 4
    known, calibrating = (train.where(~held), train.where(held)) if parted else (train, train)
    bad, good = (_pieces(known, x) for x in (0, 1))
    if not bad or not good:
        train.unpersist()
        return docs.withColumn("score", F.lit(1.0 if good else 0.0 if bad else 0.5))
    difference = size_difference(trained_dictionary(bad), trained_dictionary(good))
    level = IsotonicRegression(featuresCol="difference", labelCol="label").fit(
        calibrating.select(difference("text").alias("difference"), F.col("label").cast("double").alias("label")))
    train.unpersist()
    return docs.withColumn("score", _interpolated(difference("text"), level.boundaries.toArray(),
                                                  level.predictions.toArray()))


def _interpolated(value: Column, at: np.ndarray, levels: np.ndarray) -> Column:
    """The level that belongs to a value, on straight lines between the given points."""
    @F.arrow_udf("double")
    def level(values: pa.Array) -> pa.Array:
        return pa.array(np.interp(values.to_numpy(zero_copy_only=False), at, levels))
    return level(value)


def held_out(key: str) -> Column:
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from two thirds of its ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality(docs, labelled_texts(docs, labels.where(~held_out("doc_id")))).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
