"""Document fingerprints from spot signatures, in DataFrame expressions alone.

A spot is a place after a very common word; its signature is the chain of the next content
words, common words skipped.  Such spots are frequent in running text and rare in lists and
navigation, so the set of signatures follows what a page says.  Texts with few common words
get spots too: the first and last content word, and each one after a word whose hash is
divisible by SPARSE.

Two documents can only be similar if their sets are about equally long.  ``similar_documents``
therefore compares sets of neighbouring length classes only, looks up just the rarest
signatures of each, and computes the Jaccard similarity of those that share one.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most common function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "avec", "dans", "de", "du", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "con", "del", "el", "en", "es", "las", "los", "no", "para", "por", "se", "su", "y",
)
CHAIN_WORDS = 3
SPARSE = 8


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column) -> Column:
    """The different spot signatures of a text, as 64-bit hashes; none for a null or wordless text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    # Common words are 0.  The lowest bit of a content word says whether a spot is there.
    hashes = F.transform(words, lambda word: F.when(word.isin(*COMMON_WORDS), F.lit(0)).otherwise(F.xxhash64(word)))

    def content(own: Column) -> Column:
        before = lambda i: F.get(own, i - 1)
        spot = lambda i: (i == 0) | (i == F.size(own) - 1) | (before(i) % SPARSE == 0)
        return F.filter(F.transform(own, lambda word, i: F.when(word == 0, word).otherwise(
            word.bitwiseAND(F.lit(-2)).bitwiseOR(F.when(spot(i), 1).otherwise(0)))), lambda word: word != 0)

    def chains(own: Column) -> Column:
        after = lambda i: [F.get(own, i + k).bitwiseAND(F.lit(-2)) for k in range(1, CHAIN_WORDS)]
        return F.transform(own, lambda word, i: F.when(word.bitwiseAND(F.lit(1)) == 1, F.xxhash64(word, *after(i))))

    return F.array_distinct(F.array_compact(_bound(_bound(hashes, content), chains)))


def fingerprint(own: Column) -> Column:
    """The number of signatures and a hash of them all: equal for equal sets, whatever their order."""
    return F.concat_ws("-", F.size(own).cast("string"), F.lower(F.lpad(F.hex(F.xxhash64(F.array_sort(own))), 16, "0")))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1; two empty sets are alike."""
    common = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).when(F.least(F.size(a), F.size(b)) == 0, 0.0).otherwise(
        _bound(common, lambda n: n / (total - n)))


def fingerprinted(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``signatures`` and ``fingerprint`` of each row; repeated and null rows included."""
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), signatures(F.col("text")).alias("signatures")
                            ).withColumn("fingerprint", fingerprint(F.col("signatures")))


def similar_documents(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Pairs ``a`` < ``b`` of fingerprints with at least this ``similarity``.

    Equal sets share a fingerprint, so copies are one side of a pair; ``fingerprinted`` says
    which documents they are.  Documents without signatures are in no pair.
    """
    sets = (fingerprinted(documents).where(F.size("signatures") > 0)
            .groupBy("fingerprint").agg(F.first("signatures").alias("signatures")))
    each = sets.select("fingerprint", F.size("signatures").alias("n"), F.explode("signatures").alias("signature"))
    seen = each.groupBy("signature").agg(F.count("*").alias("seen"))
    # Similar sets have more than (1 - similarity) * n signatures in common, so one of the rarest too.
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("seen", "signature"))), 1,
                     (F.first("n") - F.ceil(F.first("n") * similarity - 1e-9) + 1).cast("int"))
    prefix = each.join(seen, "signature").groupBy("fingerprint").agg(F.first("n").alias("n"), rarest.alias("rarest"))
    length_class = F.floor(F.log("n") / -math.log(similarity) + 1e-9)
    left = prefix.select(F.col("fingerprint").alias("a"), F.col("n").alias("a_n"), length_class.alias("class"),
                         F.explode("rarest.signature").alias("signature"))
    right = left.select(F.col("a").alias("b"), F.col("a_n").alias("b_n"), "signature",
                        F.explode(F.array(F.col("class"), F.col("class") - 1, F.col("class") + 1)).alias("class"))
    near = F.least("a_n", "b_n") >= similarity * F.greatest("a_n", "b_n") - 1e-9
    pairs = left.join(right, ["class", "signature"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()
    a = sets.select(F.col("fingerprint").alias("a"), F.col("signatures").alias("a_set"))
    b = sets.select(F.col("fingerprint").alias("b"), F.col("signatures").alias("b_set"))
    return (pairs.join(a, "a").join(b, "b").withColumn("likeness", likeness(F.col("a_set"), F.col("b_set")))
            .where(F.col("likeness") >= similarity).select("a", "b", "likeness"))
