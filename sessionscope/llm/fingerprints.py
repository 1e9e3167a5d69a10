"""I-Match fingerprints: hashes of the terms of a document that are neither common nor rare.

Terms whose share of documents lies inside a band form the lexicon. Randomised subsets of the
lexicon keep one term in 2, 4, 8 ...; a document takes the subsets that keep about one or two
of its terms, and hashes the sorted terms that each one keeps. A changed term then spoils few
subsets, and two documents are alike by the share of subsets whose hashes agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscope.llm.texts import BLANKS, texts_of, written


def terms_of(text: Column) -> Column:
    """Distinct 64-bit codes of the lower-cased words."""
    return F.array_distinct(F.transform(F.split(F.lower(text), BLANKS), lambda w: F.xxhash64(w)))


def band_lexicon(docs: DataFrame, rarest: float = 0.002, commonest: float = 0.2) -> DataFrame:
    """Terms held by a share of all documents within the band: (term).

    A document of d distinct terms adds d to the sum of all document frequencies, so there are
    at most (mean d) / ``rarest`` such terms, whatever the number of documents.
    """
    total = docs.count()
    terms = docs.select(terms_of(F.col("text")).alias("terms"))  # a column first, so that rows come from compiled code
    counts = terms.select(F.explode_outer("terms").alias("term")).groupBy("term").count()
    return counts.where(F.col("count").between(max(2.0, rarest * total), max(2.0, commonest * total))).select("term")


def fingerprints(texts: DataFrame, lexicon: DataFrame, subsets: int = 24, key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprints of texts: the key, and ``marks``, a map of rate to hashes of its subsets.

    A text without a term of the lexicon is represented by all of its terms. ``lexicon`` must
    be bounded, as ``band_lexicon`` is: every task holds it.
    """
    terms = texts.select(*key, terms_of(F.col("text")).alias("terms")).select(*key, F.explode_outer("terms").alias("term"))
    known = F.broadcast(lexicon.select("term", F.lit(True).alias("known")))
    held = terms.join(known, "term", "left").groupBy(*key).agg(
        F.sort_array(F.collect_set(F.when(F.col("known"), F.col("term")))).alias("band"),
        F.bit_xor("term").alias("all"))
    rate = F.expr("cast(greatest(0, round(log2(size(band)) - 0.5)) as int)")
    # A subset at the next rate lies inside the one at this rate, so only the few terms kept are looked at again.
    inside = "(shiftrightunsigned(xxhash64(t, k), 8) & (shiftleft(1L, {}) - 1)) = 0"
    kept = F.expr(f"transform(sequence(0, {subsets - 1}), k -> filter(band, t -> {inside.format('rate')}))")
    fewer = F.expr(f"transform(kept, (terms, k) -> filter(terms, t -> {inside.format('rate + 1')}))")
    marks = F.expr("""map_from_arrays(array(rate, rate + 1), transform(array(kept, fewer),
                      subsets -> transform(subsets, terms -> if(size(terms) = 0, null, hash(terms)))))""")
    whole = F.create_map(F.lit(-1), F.array(F.hash("all")))
    held = held.withColumn("rate", rate).withColumn("kept", kept).withColumn("fewer", fewer)
    return held.select(*key, F.when(F.size("band") > 0, marks).otherwise(whole).alias("marks"))


def likeness(one: str, other: str) -> Column:
    """Share of subsets with equal hashes, among those that keep a term of either, at the best common rate."""
    return F.expr(f"""coalesce(array_max(transform(array_intersect(map_keys({one}), map_keys({other})), r ->
        aggregate(zip_with({one}[r], {other}[r], (a, b) -> struct(cast(a <=> b and a is not null as int) as same,
                                                                 cast(a is not null or b is not null as int) as kept)),
                  struct(0 as same, 0 as kept), (s, x) -> struct(s.same + x.same as same, s.kept + x.kept as kept),
                  s -> if(s.kept = 0, 1D, s.same / s.kept)))), 0D)""")


def neighbours(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, previous_id, wanted): the neighbours by id, in a ring; ``wanted`` is a quarter of the
    characters of the previous document.

    Ids are dealt by range and numbered by partition in a written table, so no task sees all of them.
    """
    ids = docs.select("doc_id", F.length("text").alias("n")).repartitionByRange("doc_id")
    ids = written(ids.select("doc_id", "n", F.spark_partition_id().alias("part")), "document-order")
    ids = ids.groupBy("doc_id", "part").agg(F.max("n").alias("n"))  # rows of one id are in one part
    within = Window.partitionBy("part").orderBy("doc_id")
    ring = Window.orderBy("part")  # one row per partition
    edges = ids.groupBy("part").agg(F.min("doc_id").alias("first"), F.max(F.struct("doc_id", "n")).alias("last"))
    edges = edges.select("part", F.lead("first").over(ring).alias("following"), F.lag("last").over(ring).alias("preceding"))
    ends = ids.agg(F.min("doc_id").alias("lowest"), F.max(F.struct("doc_id", "n")).alias("highest"))
    before = F.coalesce(F.lag(F.struct("doc_id", "n")).over(within), "preceding", "highest")
    return ids.join(edges, "part").crossJoin(ends).select(  # ``ends`` is one row
        "doc_id", F.coalesce(F.lead("doc_id").over(within), "following", "lowest").alias("next_id"),
        before["doc_id"].alias("previous_id"), F.floor(before["n"] / 4).cast("int").alias("wanted"))


def fingerprint_edits(docs: DataFrame, subsets: int = 24) -> DataFrame:
    """Fingerprint every document and a copy whose last quarter is the beginning of the next document.

    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).
    Missing texts are empty; of rows that share an id, the longest text is taken, the last in order
    among equally long ones.
    """
    docs = texts_of(docs)
    lexicon = written(band_lexicon(docs), "lexicon")
    single = docs.groupBy("doc_id").agg(F.max(F.struct(F.length("text").alias("n_chars"), "text")).alias("t")).select("doc_id", "t.*")
    placed = single.join(written(neighbours(docs), "neighbours"), "doc_id")
    heads = placed.select(F.col("previous_id").alias("doc_id"), F.expr("substring(text, 1, wanted)").alias("head"))
    kept = F.expr("substring(text, 1, n_chars - cast(floor(n_chars / 4) as int))")
    versions = placed.join(heads, "doc_id").select("doc_id", "next_id", "n_chars", "text", F.concat(kept, "head").alias("edited"))
    both = versions.select("doc_id", F.posexplode(F.array("text", "edited")).alias("edit", "text"))
    marks = fingerprints(both, lexicon, subsets, ("doc_id", "edit"))
    marks = marks.groupBy("doc_id").agg(F.max(F.when(F.col("edit") == 0, F.to_json("marks"))).alias("fingerprint"),
                                        F.max(F.when(F.col("edit") == 1, F.to_json("marks"))).alias("edited_fingerprint"))
    marks = written(marks, "fingerprints")  # read twice: for a document and for the one before it
    facts = versions.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "next_id")
    own = facts.join(marks, "doc_id")
    following = marks.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    read = lambda name: F.from_json(name, "map<string,array<int>>")
    near = own.join(following, "next_id").withColumns(
        {"one": read("fingerprint"), "two": read("edited_fingerprint"), "three": read("next_fingerprint")})
    return near.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness("one", "two").alias("near_edited"), likeness("one", "three").alias("near_next"))
