"""Merkle fingerprints of documents.

A text is a tree: clauses make up paragraphs, runs of paragraphs make up
sections, and sections the document. A node's hash covers its children's, so
equal roots mean equal texts, and walking down from differing roots finds the
edited places. The pieces keep every character, separators included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.stored import NO_ID, documents, stored

#: A paragraph: a line with its line break.
PARAGRAPH = r"[^\n]*+\n|[^\n]++"
MARKS = ".,;:!?|。，、；：！？"
#: Any character but marks and line breaks. Most letters are also named, and first, because they then match
#: at once instead of being compared with every mark, which takes several times as long.
INSIDE = rf"[[a-z\x20][\u3003-\uff00][^{MARKS}\n]]"
#: A leaf: a clause with the marks and spaces after it. A clause of over 64 characters also ends
#: after a word in e, n or s or after a frequent Chinese or Japanese particle, so that the text
#: itself decides where, and an edit moves only the ends near it; without any, after 256 characters.
CLAUSE = rf"(?:{INSIDE}{{64,256}}?(?:[ens]\x20|[的是了在のはをに])|{INSIDE}{{1,256}}+)[{MARKS}\s]*+|[{MARKS}\s]++"
#: Paragraphs in a section.
SECTION = 8


def hash_hex(hashes: Column) -> Column:
    return F.substring(F.sha2(F.array_join(hashes, ","), 256), 1, 16)


def leaf_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(CLAUSE), F.lit(0)), lambda x: F.xxhash64(x))


def with_tree(df: DataFrame, text: str, prefix: str) -> DataFrame:
    """Adds ``<prefix>leaves`` (clause hashes in order) and ``<prefix>fingerprint``.

    The fingerprint reads ``root/section.section...``; each part is 16 hex digits.
    """
    lines = df.withColumn("_lines", F.transform(F.regexp_extract_all(F.col(text), F.lit(PARAGRAPH), F.lit(0)), leaf_hashes))
    sections = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("_lines") - 1) / SECTION).cast("int")),
        lambda i: hash_hex(F.transform(F.slice("_lines", i * SECTION + 1, SECTION), hash_hex)),
    )
    rows = lines.withColumn("_sections", F.when(F.size("_lines") > 0, sections).otherwise(F.array().cast("array<string>")))
    root = hash_hex(F.col("_sections"))
    return rows.select(
        *df.columns,
        F.flatten("_lines").alias(f"{prefix}leaves"),
        F.concat_ws("/", root, F.array_join("_sections", ".")).alias(f"{prefix}fingerprint"),
    )


def likeness(a: str, b: str) -> Column:
    """Shared share of two trees' distinct clause hashes; 1 for two empty texts."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint: doc_id, leaves, fingerprint. A null text counts as empty."""
    return with_tree(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "").drop("text")


def hashes_by_level(text: Column) -> Column:
    """The text's paragraphs in sections: array of (hash, paragraphs: array of (hash, leaves: array of (hash, size)))."""
    leaves = F.transform(
        F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)),
        lambda p: F.transform(F.regexp_extract_all(p, F.lit(CLAUSE), F.lit(0)), lambda x: F.struct(F.xxhash64(x).alias("hash"), F.length(x).alias("size"))),
    )
    paragraphs = F.transform(leaves, lambda x: F.struct(hash_hex(x["hash"]).alias("hash"), x.alias("leaves")))
    return F.transform(
        F.filter(F.sequence(F.lit(0), F.size(leaves)), lambda i: (i % SECTION == 0) & (i < F.size(leaves))),
        lambda i: F.struct(hash_hex(F.slice(paragraphs, i + 1, SECTION)["hash"]).alias("hash"), F.slice(paragraphs, i + 1, SECTION).alias("paragraphs")),
    )


def edited_places(pairs: DataFrame) -> DataFrame:
    """Where the texts ``before`` and ``after`` of each row (id, before, after) differ: id, section, paragraph, start, old, new.

    Walks down both trees and goes on only below nodes with differing hashes. Each
    row is one edited paragraph: from ``start``, a character of the paragraph, the
    text ``old`` became ``new``, in whole leaves. Nodes are compared by their place,
    so after an inserted or removed paragraph all later ones count as edited. Equal
    texts give no row, and a null text counts as empty.
    """
    texts = pairs.select("id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("before", "after")))
    trees = texts.select("id", *(hashes_by_level(F.col(c)).alias(c) for c in ("before", "after")))
    sections = trees.select("id", F.posexplode(F.arrays_zip("before", "after")).alias("section", "s")).where(~F.col("s.before.hash").eqNullSafe(F.col("s.after.hash")))
    below = F.arrays_zip(*(F.coalesce(F.col(f"s.{c}.paragraphs"), F.array()).alias(c) for c in ("before", "after")))
    paragraphs = sections.select("id", "section", F.posexplode(below).alias("place", "p")).where(~F.col("p.before.hash").eqNullSafe(F.col("p.after.hash")))
    old, new = (F.coalesce(F.col(f"p.{c}.leaves"), F.array()) for c in ("before", "after"))
    found = paragraphs.select("id", "section", (F.col("section") * SECTION + F.col("place")).alias("paragraph"), old.alias("a"), new.alias("b"))

    def equal_at_start(a: Column, b: Column) -> Column:
        """How many leaves are equal before the first that differs."""
        differs = F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x: ~x["a"].eqNullSafe(x["b"]))
        return F.coalesce(F.nullif(F.array_position(differs, True), F.lit(0)) - 1, F.size(differs)).cast("int")

    found = found.withColumn("head", equal_at_start(F.col("a"), F.col("b")))
    rest = [F.reverse(F.slice(c, F.col("head") + 1, F.size(c))) for c in ("a", "b")]
    found = found.withColumn("tail", equal_at_start(*rest))

    def size(leaves: Column) -> Column:
        return F.aggregate(leaves, F.lit(0), lambda n, x: n + x["size"])

    start = size(F.slice("a", 1, F.col("head")))
    spans = [size(F.slice(c, F.col("head") + 1, F.size(c) - F.col("head") - F.col("tail"))).alias(n) for c, n in (("a", "n_old"), ("b", "n_new"))]
    found = found.select("id", "section", "paragraph", start.alias("start"), *spans).join(texts, "id")
    old, new = (F.get(F.regexp_extract_all(c, F.lit(PARAGRAPH), F.lit(0)), F.col("paragraph")) for c in ("before", "after"))
    cut = [F.coalesce(F.substr(c, F.col("start") + 1, F.col(n)), F.lit("")).alias(name) for c, n, name in ((old, "n_old", "old"), (new, "n_new", "new"))]
    return found.select("id", "section", "paragraph", "start", *cut)


def next_keys(keys: DataFrame) -> DataFrame:
    """For each distinct (id, h), the one after it by descending id; the first follows the last.

    Spark deals the keys to blocks of about equal size, whatever their values, so that
    no task sorts them all. Only one row a block, its first key, is looked at together
    to join the blocks' ends.
    """
    order = [F.col("id").desc(), F.col("h").desc()]
    here = stored(keys.repartitionByRange(*order).withColumn("block", F.spark_partition_id()), "ordered-keys")
    key = F.struct(F.col("id").alias("next_id"), F.col("h").alias("next_h"))
    inside = here.withColumn("inside", F.lead(key).over(Window.partitionBy("block").orderBy(*order)))
    firsts = here.groupBy("block").agg(F.max(key).alias("first_key"))
    blocks = Window.orderBy("block")
    whole = blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("block", F.coalesce(F.lead("first_key").over(blocks), F.first("first_key").over(whole)).alias("beyond"))
    return inside.join(after, "block").select("id", "h", "n_chars", F.coalesce("inside", "beyond").alias("k")).select("id", "h", "n_chars", "k.*")


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, and how alike they are.

    The edit replaces the last third of a text by the start of the next document's
    text, by descending doc_id. Null texts count as empty, null ids come last, and
    repeated ids follow each other in the order of their texts' hashes. Rows that
    repeat id and text get the same result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("h"), text.alias("text"))
    keys = rows.select("id", "h", F.length("text").cast("long").alias("n_chars")).distinct()
    links = stored(next_keys(keys), "document-order")
    wanted = links.select("next_id", "next_h", F.floor(F.col("n_chars") / 3).cast("int").alias("cut"), F.col("id").alias("to_id"), F.col("h").alias("to_h"))
    pieces = rows.join(wanted, (F.col("id") == F.col("next_id")) & (F.col("h") == F.col("next_h"))).select("to_id", "to_h", "cut", "text")
    pieces = with_tree(pieces, "text", "next_").select("to_id", "to_h", F.expr("substring(text, 1, cut)").alias("tail"), "next_leaves")
    pieces = pieces.dropDuplicates(["to_id", "to_h"])  # the next document may be a repeated row
    both = rows.join(pieces, (F.col("id") == F.col("to_id")) & (F.col("h") == F.col("to_h")))
    kept = F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 3) as int))")
    both = both.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        "text",
        F.concat(kept, F.col("tail")).alias("edited"),
        "next_leaves",
    )
    both = with_tree(with_tree(both, "text", ""), "edited", "edited_")
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("leaves", "edited_leaves").alias("near_edited"),
        likeness("leaves", "next_leaves").alias("near_next"),
    )


def fingerprints_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document beside an edited version of it."""
    return compared_with_edits(documents(spark, data_dir))
