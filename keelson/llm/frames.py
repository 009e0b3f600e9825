"""Column and sampling helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import checkpoint_root


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and go on from what was written.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def beside(small: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """A table to join to a larger one: sent to every task if a count shows that it is small.

    A longer one is joined by Spark's own choice, which may deal both sides by key.
    """
    return F.broadcast(small) if small.limit(most_rows + 1).count() <= most_rows else small


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the frame has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key(text: str = "text", *more: str) -> Column:
    """64-bit key of a row's text and further columns; equal rows have equal keys."""
    return F.xxhash64(*more, text)


def below(key: Column, share: float) -> Column:
    """Whether a 64-bit hash falls into the lowest share of all hashes."""
    if share >= 1:
        return F.lit(True)
    return key < F.lit(int(-(2**63) + share * 2**64))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by its id.  A null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled(
    docs: DataFrame, labels: DataFrame, label: str, most_rows: int, train_only: bool = True
) -> DataFrame:
    """About most_rows documents with their label, for fitting a model.

    Returns doc_id, text, label (0 or 1).  The sample is drawn by a hash of doc_id on both
    tables before they meet, so only the sample is shuffled.  Labels that are null or other than
    0 and 1 are left out; an id that repeats counts once.  With train_only, held-out ids are
    left out.
    """
    labels = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if train_only:
        labels = labels.where(~held_out())
    labels = labels.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    share = most_rows / max(1, labels.count())
    drawn = below(F.xxhash64("doc_id", F.lit(17)), share)
    texts = docs.select("doc_id", "text").where(drawn & F.col("doc_id").isNotNull())
    return texts.join(labels.where(drawn), "doc_id").dropDuplicates(["doc_id"])
