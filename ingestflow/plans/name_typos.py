"""Pairs of names that are one typing error apart.

Names are not compared with each other.  Two names that differ by one error
become equal when one character is left out of one of them or of both, so each
name is written down whole and without each of its characters, and equal forms
meet in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.tables import read_table


def _without(name: Column, i: Column) -> Column:
    """``name`` without its character number ``i``; the whole name for 0."""
    return F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))


def _swapped(name: Column, i: Column) -> Column:
    """``name`` with the characters ``i`` and ``i + 1`` exchanged."""
    one = F.lit(1)
    return F.concat(F.substring(name, one, i - 1), F.substring(name, i + 1, one), F.substring(name, i, one), F.substring(name, i + 2, F.char_length(name)))


def _forms(names: DataFrame) -> DataFrame:
    """Each name with the places ``at`` of its different forms: 0 for the whole name, else the character left out."""
    name, one = F.col("name"), F.lit(1)
    # Leaving out any of several equal neighbours gives the same form; the first stands for them.
    starts = F.filter(F.sequence(F.lit(0), F.char_length(name)), lambda i: (i < 2) | (F.substring(name, i, one) != F.substring(name, i - 1, one)))
    return names.select("name", "records", F.explode(starts).alias("at"))


def names_one_error_apart(names: DataFrame) -> DataFrame:
    """name_a, name_b, records_a and records_b for rows of (name, records) with distinct names.

    An error adds, leaves out or replaces one character, or swaps two
    neighbours.  name_a comes first in code point order, and each pair is there once.
    """
    forms = _forms(names)
    a, b, at = F.col("a.name"), F.col("b.name"), F.col("a.at")
    form, other = _without(a, at), _without(b, F.col("b.at"))
    # Rows move without their forms, which are made again where they meet; the hashes only make sorting cheap.
    same_form = (F.xxhash64(form) == F.xxhash64(other)) & (form == other)
    # Swapped neighbours share two forms; only in one of them is the second of the two left out of a.
    one_error = (F.levenshtein(a, b, 1) == 1) | ((at > 1) & (_swapped(a, at - 1) == b))
    # Spark takes the forms for as small as the names and would broadcast them.
    pairs = forms.alias("a").join(forms.alias("b").hint("merge"), same_form & (a < b) & one_error)
    return pairs.select(a.alias("name_a"), b.alias("name_b"), F.col("a.records").alias("records_a"), F.col("b.records").alias("records_b"))


def name_counts(records: DataFrame) -> DataFrame:
    """Each distinct name and its number of records; rows equal in file and place are one record."""
    once = records.where(F.col("name").isNotNull()).groupBy("name", "file_id", "record_index").agg(F.lit(1).alias("one"))
    return once.groupBy("name").agg(F.count("*").alias("records"))


def name_typos_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of person names one typing error apart, with how often each occurs."""
    return names_one_error_apart(name_counts(read_table(spark, root, "person_records")).checkpoint())
