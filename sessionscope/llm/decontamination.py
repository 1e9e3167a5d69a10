"""Finds benchmark questions in documents, also with other numbers, names or units in them.

Texts become templates: numbers, units after a number and capitalised words inside a sentence
turn into typed placeholders, other words are lower-cased without punctuation. Neighbouring names
or numbers share one placeholder, so that a value may have more words than the one it replaces.
Windows of template words are joined by hash. What stands in the slots must then agree: each value of the
question must always be replaced by the same value.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscope.llm.texts import texts_of, written

#: Units that follow a number in exercises.
UNITS = ("km", "m", "cm", "mm", "kg", "g", "mg", "t", "l", "ml", "s", "min", "h", "hours", "minutes", "seconds", "days",
         "weeks", "months", "years", "miles", "feet", "inches", "pounds", "dollars", "euros", "cents", "percent", "%", "$", "€")
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
#: Hashes of the questions' windows are sent to every task up to this number at once; more take turns.
BROADCAST_WINDOWS = 4_000_000


def raw_words(text: Column) -> Column:
    """Words with a blank after digits that a unit follows directly, so that ``5km`` is two words."""
    spaced = F.regexp_replace(text, r"(?<=\d)(?=\p{L}|[%$€])", " ")
    return F.array_remove(F.split(spaced, r"[\s\p{Z}]+"), "")


def template_words(words: str) -> Column:
    """The template of an array column of raw words, word for word; punctuation alone stays as it is.

    A column ``digits`` tells whether the text has any; without them most words need one look. A
    column ``inside`` tells whether the text is read as if it stood inside a sentence.
    """
    units = "|".join("\\" + u if u == "$" else u for u in UNITS)
    return F.expr(rf"""transform({words}, (w, i) -> case
        when not digits and w rlike '^\\p{{Ll}}+$' then w
        when w rlike '^[^\\p{{L}}]*[0-9][^\\p{{L}}]*$' then '{NUMBER}'
        when i > 0 and {words}[i - 1] rlike '[0-9][^\\p{{L}}]*$' and lower(w) rlike '^({units})[.,;:!?]*$' then '{UNIT}'
        when (i > 0 or inside) and w rlike '^\\p{{Lu}}\\p{{Ll}}' and (i = 0 or not get({words}, i - 1) rlike '[.!?:]["»)]*$') then '{NAME}'
        when w rlike '^[\\p{{L}}]+$' then lower(w)
        else coalesce(nullif(regexp_replace(lower(w), '[^\\p{{L}}\\p{{N}}]+', ''), ''), w) end)""")


def templates_of(texts: DataFrame, key: str, inside: Column) -> DataFrame:
    """Per text its raw words, their template, where each placeholder or word starts, and hashes of these."""
    words = texts.select(key, inside.alias("inside"), raw_words(F.col("text")).alias("words"), F.col("text").rlike("[0-9]").alias("digits"))
    words = words.select(key, "inside", "words", template_words("words").alias("template"))
    starts = F.expr(f"""if(size(words) = 0, array(), filter(sequence(1, size(words)), i -> not (
        template[i - 1] in ('{NAME}', '{NUMBER}') and i > 1 and get(template, i - 2) = template[i - 1]
        and not get(words, i - 2) rlike '[.,;:!?)]$')))""")
    return words.select("*", starts.alias("starts")).select(
        "*", F.expr("transform(starts, i -> xxhash64(template[i - 1]))").alias("codes"))


def windows_of(templates: DataFrame, lengths: list[int]) -> DataFrame:
    """A row per window of a template: the columns of the template, at, length, window."""
    def of_length(n: int) -> DataFrame:
        spans = F.expr(f"""if(size(codes) < {n}, array(),
                           transform(sequence(1, size(codes) - {n} + 1), i -> xxhash64(slice(codes, i, {n}))))""")
        # As a column first, the windows become rows in compiled code, which doesn't copy the rest of the
        # row for each. The outer form keeps the optimizer from computing them once more to skip short texts.
        return templates.select("*", spans.alias("spans")).select(
            *templates.columns, F.lit(n).alias("length"), F.posexplode_outer("spans").alias("place", "window")).withColumn(
            "at", F.col("place") + 1).drop("place")

    return reduce(DataFrame.union, map(of_length, lengths))


def slots_of() -> Column:
    """The slot values in a window, in order."""
    return F.expr(f"""transform(filter(sequence(at, at + length - 1), i -> template[starts[i - 1] - 1] in ('{NUMBER}', '{NAME}', '{UNIT}')),
                      i -> regexp_replace(array_join(slice(words, starts[i - 1], coalesce(get(starts, i), size(words) + 1) - starts[i - 1]), ' '),
                                          '[.,;:!?]+$', ''))""")


def known_windows(windows: DataFrame, own: DataFrame) -> DataFrame:
    """The windows that questions hold too: (doc_id, window, length, at, slots, first_code, around).

    ``around`` holds the codes from place ``first_code`` on, as far as a question with this window may
    reach. Only hashes are looked up in the windows of documents, which are never shuffled with their text.
    """
    reach = own.groupBy("window").agg(F.max("item_at").alias("before"), F.max(F.col("item_size") - F.col("item_at")).alias("after"))
    reach, found = written(reach, "question-windows"), []
    turns = max(1, ceil(reach.count() / BROADCAST_WINDOWS))
    for turn in range(turns):
        looked_up = F.broadcast(reach.where(F.pmod("window", F.lit(turns)) == turn))
        met = windows.join(looked_up, "window").withColumn("first_code", F.greatest(F.col("at") - F.col("before"), F.lit(0))).select(
            "doc_id", "window", "length", "at", slots_of().alias("slots"), "first_code",
            F.expr("slice(codes, first_code + 1, before + after)").alias("around"))
        found.append(written(met, "known-windows"))
    return reduce(DataFrame.union, found)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_share: float = 0.5, drift: int = 4) -> DataFrame:
    """Questions held by documents: (doc_id, item_id, share, exact, slots).

    A question of fewer words than ``window`` is one window. A capitalised first word looks like a
    name in a document where no sentence ends before it, so such questions are also read that way,
    and the word itself must then stand there. Where a window stands in a document,
    the whole question is laid beside it, also at distances up to ``drift`` words further on where
    other windows stand, as after an inserted word. ``share`` is one less the missing words per
    window of the question, so a passage counts by its windows and an altered word by one. A
    document holds a question from ``least_share`` if no value of a slot is replaced by two.
    ``exact`` is true where all slots kept their values. Missing and empty texts hold nothing and
    are never held; repeated rows give one row; other columns are ignored. Questions of equal
    texts are searched as one.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id is not null and text is not null").dropDuplicates(["item_id"])
    alike = written(items.withColumn("searched", F.min("item_id").over(Window.partitionBy("text"))), "questions")
    items = alike.where("item_id = searched").select("item_id", "text")
    readings = F.when(F.col("text").rlike(r"^[\s\p{Z}]*\p{Lu}\p{Ll}"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    items = written(templates_of(items.withColumn("reading", F.explode(readings)), "item_id", F.col("reading")), "question-templates")
    sized = items.select("item_id", "inside", F.least(F.size("codes"), F.lit(window)).alias("length")).where("length > 0")
    lengths = sorted(r.length for r in sized.select("length").distinct().collect())  # at most `window` rows
    if not lengths:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double, exact boolean, slots int")
    first = F.when(F.col("inside") & (F.col("at") == 1), F.regexp_replace(F.col("words")[0], "[.,;:!?]+$", ""))
    own = (windows_of(items, lengths).join(sized, ["item_id", "inside", "length"])
           .select("item_id", F.col("inside").alias("reading"), "length", F.col("at").alias("item_at"), "window",
                   F.expr(f"at = 1 and template[0] in ('{NAME}', '{NUMBER}')").alias("opens"),
                   F.expr(f"at + length > size(codes) and template[size(template) - 1] in ('{NAME}', '{NUMBER}')").alias("closes"),
                   F.size("codes").alias("item_size"), slots_of().alias("item_slots"), first.alias("first")))
    whole_items = items.select("item_id", F.col("inside").alias("reading"), F.col("codes").alias("item_codes"))
    met = (known_windows(windows_of(templates_of(texts_of(docs), "doc_id", F.lit(False)), lengths), own).join(own, ["window", "length"])
           # Names or numbers right before or after the question share a placeholder with its own.
           .withColumn("slots", F.expr("""transform(slots, (v, i) -> case
               when opens and i = 0 and endswith(v, concat(' ', item_slots[0])) then item_slots[0]
               when closes and i = size(slots) - 1 and startswith(v, concat(item_slots[i], ' ')) then item_slots[i]
               else v end)"""))
           .select("doc_id", "item_id", "reading", "length", (F.col("at") - F.col("item_at")).alias("distance"),
                   F.expr("transform(sequence(0, item_size - 1), i -> get(around, i + at - item_at - first_code))").alias("beside"),
                   F.expr("first is null or contains(concat(' ', slots[0], ' '), concat(' ', first, ' '))").alias("opened"),
                   F.arrays_zip("item_slots", "slots").alias("pairs")))
    placed = met.groupBy("doc_id", "item_id", "reading", "length", "distance").agg(
        F.bool_and("opened").alias("opened"), F.first("beside").alias("beside"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    placed = placed.where("opened").join(whole_items, ["item_id", "reading"]).select(
        "doc_id", "item_id", "reading", "distance", "pairs", (F.size("item_codes") - F.col("length") + 1).alias("windows"), F.size("item_codes").alias("words"),
        F.expr("filter(sequence(0, size(item_codes) - 1), i -> item_codes[i] = beside[i])").alias("found"))
    near = Window.partitionBy("doc_id", "item_id", "reading").orderBy("distance").rangeBetween(0, drift)
    joined = [F.array_distinct(F.flatten(F.collect_list(c).over(near))).alias(c) for c in ("found", "pairs")]
    placed = placed.select("doc_id", "item_id", "windows", "words", F.struct("found", "pairs").alias("alone"), F.struct(*joined).alias("joined"))
    placed = placed.select("doc_id", "item_id", "windows", "words", F.explode(F.array("alone", "joined")).alias("held")).select("*", "held.*")
    whole = placed.select(
        "doc_id", "item_id", (1 - (F.col("words") - F.size("found")) / F.col("windows")).alias("share"),
        F.expr("size(array_distinct(transform(pairs, p -> p.item_slots))) = size(pairs)").alias("consistent"),
        F.expr("forall(pairs, p -> p.item_slots <=> p.slots)").alias("exact"), F.size("pairs").alias("slots"))
    whole = whole.where((F.col("share") >= least_share) & F.col("consistent"))
    best = F.max(F.struct("share", "exact", "slots")).alias("best")
    found = whole.groupBy("doc_id", "item_id").agg(best).select("doc_id", F.col("item_id").alias("searched"), "best.*")
    return found.join(alike.select("item_id", "searched"), "searched").select("doc_id", "item_id", "share", "exact", "slots")


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Documents that hold no question; those without an id stay."""
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
