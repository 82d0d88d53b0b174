"""From raw documents to shuffled training tokens, in five stages.

Each stage takes the documents that the one before it kept, written to the
shared folder of ``spark.checkpoint.dir`` and read again, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.llm.line_spread import drop_spread_lines
from ingestflow.llm.near_duplicates import near_duplicate_groups
from ingestflow.llm.quality_scores import held_out, learn_quality, score_texts
from ingestflow.llm.sentencepiece_codec import encode_texts, read_model
from ingestflow.llm.source_mixing import draw_texts, mix_sources, word_count
from ingestflow.session import work_path
from ingestflow.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ACCEPTED = 0.3


def _documents(df: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it now is."""
    return df.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def accept_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality score is 0.3 or more, learnt from the labels outside the held-out fifth.

    NULL and empty texts are scored like any other short text.
    """
    model = learn_quality(docs.select("doc_id", "text"), read_table(spark, root, "labels").where(~held_out()))
    return _documents(score_texts(docs.select(*COLUMNS), model).where(F.col("score") >= ACCEPTED))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that three sources share, or two if they are long, beyond their first place."""
    return _documents(drop_spread_lines(docs.select(*COLUMNS)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity of 0.8 or more.

    Rows are told apart by id and text, so an id that stands for two texts can lose
    one and keep the other.  Of rows with equal id and text one stays, also if
    either is NULL.  Other documents without words have no duplicates and stay.
    """
    rows = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row"))
    dropped = near_duplicate_groups(rows, id_col="row").where("not kept").select("row")
    repeat = F.row_number().over(Window.partitionBy("row", "doc_id").orderBy("lang", "source"))
    return rows.join(dropped, "row", "left_anti").withColumn("repeat", repeat).where("repeat = 1").select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document once, and half as many words again shared among the sources by weight.

    Sources weigh 5, 2 and 1 in turn and are repeated at most twice in all.  Copies are rows of their
    own; the last one of a source may be cut to the word.  Rows lie in the shuffled order of their shard.
    """
    sized = docs.select(*COLUMNS, word_count("text").alias("size"))
    return _documents(draw_texts(mix_sources(sized, [5, 2, 1], share=1.5, least=1.0, most=2.0)))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    return encode_texts(docs.select("doc_id", "source", "text"), read_model(), decode=True).select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("quality classifier", accept_quality),
    ("line dedup", remove_shared_lines),
    ("minhash near-dedup", keep_one_of_each),
    ("mixing sources", mix_to_weights),
    ("sentencepiece encoding", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the last one's result."""
    docs = read_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus_stage_{i + 1}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
