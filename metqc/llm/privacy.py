"""Personal data in texts, and the words around it that give it away.

Mail addresses, IP addresses, card numbers and phone numbers are protected entities. Corpus
statistics then tell how much a word next to an entity reveals of it: the pointwise mutual
information of the two, as a share of the entity's own information content. It is 1 if the word
occurs only in documents with the entity. Single values rarely recur, so the same is asked for
the classes they belong to: the kind, and the mail domain or the first digits. Words above a threshold are generalised, those above
a higher one removed, wherever they stand in the corpus.

Everything is built from DataFrame functions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metqc.llm.storage import materialise

GENERALISE_AT = 0.5
REMOVE_AT = 0.9
MIN_CONTEXTS = 3
CONTEXT_CHARACTERS = 60

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Possessive repeats and starts only at the head of a run keep the search linear in the text;
# a run may also begin where the last match ended.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_TERM = r"\p{L}{4,}+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def _running_totals(values: Column) -> Column:
    """Running totals of an array, first within blocks and then over the blocks' sums."""

    def totals(block: Column) -> Column:
        start = F.array().cast("array<bigint>")
        return F.aggregate(block, start, lambda done, x: F.concat(done, F.array(F.when(F.size(done) == 0, x).otherwise(F.get(done, F.size(done) - 1) + x))))

    def joined(blocks: Column) -> Column:
        sums = totals(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return _let(sums, lambda s: F.flatten(F.transform(blocks, lambda b, i: F.transform(b, lambda x: x + F.when(i == 0, F.lit(0)).otherwise(F.get(s, i - 1))))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(256))
    return _let(F.transform(starts, lambda s: totals(F.slice(values, s, 256))), joined)


def find_all(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches as ``value, start, end, left, right``.

    Positions count code points, ``end`` is exclusive; ``left`` and ``right`` are the texts
    between a match and its neighbours.
    """
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))

    def place(p: Column) -> Column:
        steps = F.transform(p["found"], lambda m, i: (F.char_length(F.get(p["gaps"], i)) + F.char_length(m)).cast("bigint"))

        def row(m: Column, i: Column, ends: Column) -> Column:
            end = F.get(ends, i)
            return F.struct(m.alias("value"), (end - F.char_length(m)).alias("start"), end.alias("end"), F.get(p["gaps"], i).alias("left"), F.get(p["gaps"], i + 1).alias("right"))

        return _let(_running_totals(steps), lambda ends: F.transform(p["found"], lambda m, i: row(m, i, ends)))

    return _let(parts, place)


def _passes_luhn(digits: Column) -> Column:
    padded = F.lpad(digits, 20, "0")

    def value(i: Column) -> Column:
        digit = F.substring(padded, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(13, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def find_entities(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key`` and for each kind of entity an array of its matches; null reads as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    found = []
    for kind, pattern in PATTERNS.items():
        valid = F.filter(find_all(F.col("text"), pattern), lambda m: _is_valid(kind, m["value"]))
        likely = F.col("text").contains(_HINTS[kind]) & F.col("text").rlike(pattern if kind == "email" else "[0-9]")
        found.append(F.when(likely, valid).otherwise(F.filter(F.array(F.struct(F.lit("").alias("value"), F.lit(0).cast("bigint").alias("start"), F.lit(0).cast("bigint").alias("end"), F.lit("").alias("left"), F.lit("").alias("right"))), lambda _: F.lit(False))).alias(kind))
    return rows.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), *found)


def _with_classes(kind: str, value: Column) -> Column:
    """An entity's kind, its mail domain or number prefix, and the entity itself."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    shared = {
        "email": F.lower(F.substring_index(value, "@", -1)),
        "ip": F.substring_index(value, ".", 2),
        "card": F.substring(digits, 1, 6),
        "phone": F.substring(digits, 1, 4),
    }
    return F.array(F.lit(kind), F.concat(F.lit(f"{kind}~"), shared[kind]), F.concat(F.lit(f"{kind}:"), value))


def _nearby_terms(found: DataFrame) -> DataFrame:
    """``doc_key, entity, context, term`` for the words around each entity and its classes."""
    each = F.concat(*(F.transform(kind, lambda m: F.struct(_with_classes(kind, m["value"]).alias("entities"), *(m[c].alias(c) for c in ("left", "right")))) for kind in PATTERNS))
    rows = found.select("doc_key", F.explode(each).alias("m")).select("doc_key", "m.*")
    rows = rows.withColumn("before", F.expr(f"right(left, {CONTEXT_CHARACTERS})")).withColumn("after", F.substring("right", 1, CONTEXT_CHARACTERS))
    rows = rows.withColumn("context", F.xxhash64("before", "after"))
    # A word cut by the edge of the context is not a term.
    before = F.filter(find_all(F.col("before"), _TERM), lambda t: (t["start"] > 0) | (F.char_length("left") <= CONTEXT_CHARACTERS))
    after = F.filter(find_all(F.col("after"), _TERM), lambda t: (t["end"] < CONTEXT_CHARACTERS) | (F.char_length("right") <= CONTEXT_CHARACTERS))
    terms = F.array_distinct(F.transform(F.concat(before, after), lambda t: F.lower(t["value"])))
    rows = rows.select("doc_key", "entities", "context", F.explode(terms).alias("term"))
    return rows.select("doc_key", F.explode("entities").alias("entity"), "context", "term")


def _distinct_words(text: Column) -> Column:
    """Hashes of the different words of a text; shuffles then carry numbers only."""
    words = F.array_distinct(F.split(F.lower(text.cast("string")), r"[^\p{L}]+"))
    return F.transform(words, lambda w: F.xxhash64(w))


def disclosing_terms(docs: DataFrame, nearby: DataFrame) -> DataFrame:
    """``entity, term, disclosure`` of words that reveal an entity or a class, over all documents.

    Only pairs seen in at least ``MIN_CONTEXTS`` different surroundings count, so that copies of
    one text are no evidence. A pair's disclosure is its mutual information divided by the
    entity's information content.
    """
    pairs = nearby.groupBy("entity", "term", "context").agg(F.min("doc_key").alias("doc_key")).groupBy("entity", "term").agg(F.count("*").alias("contexts"))
    pairs = pairs.where(F.col("contexts") >= MIN_CONTEXTS).select("entity", "term")
    both = nearby.select("entity", "term", "doc_key").distinct().groupBy("entity", "term").agg(F.count("*").alias("n_both"))
    entities = nearby.select("entity", "doc_key").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    counted = docs.select(F.explode(_distinct_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n_term"))
    total = docs.agg(F.count("*").alias("n_docs"))
    scored = pairs.join(both, ["entity", "term"]).join(entities, "entity").withColumn("word", F.xxhash64("term")).join(counted, "word")
    n_docs = F.lit(total.first()[0]).cast("double")
    information = F.log2(n_docs / F.col("n_entity"))
    shared = F.log2(n_docs * F.col("n_both") / (F.col("n_entity").cast("double") * F.greatest("n_term", "n_both")))
    return scored.select("entity", "term", F.when(information > 0, shared / information).otherwise(F.lit(0.0)).alias("disclosure"))


def _marked_terms(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """``doc_key, terms``: every place of the words of ``telling`` in each text that has any."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select(F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    hits = rows.select("doc_key", F.explode(_distinct_words(F.col("text"))).alias("word")).join(telling.withColumn("word", F.xxhash64("term")), "word")
    hits = hits.groupBy("doc_key").agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("telling"))
    places = F.transform(find_all(F.col("text"), _TERM), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.try_element_at("telling", F.lower(t["value"])).alias("disclosure")))
    return rows.join(hits, "doc_key").select("doc_key", F.filter(places, lambda t: t["disclosure"].isNotNull()).alias("terms")).dropDuplicates(["doc_key"])


def find_disclosures(docs: DataFrame) -> DataFrame:
    """Entities and disclosing words of every whole text.

    Returns ``doc_id, doc_key``, the arrays ``email, ip, card, phone`` and ``terms``, each with
    ``start`` and ``end`` in code points, the latter also with ``disclosure``. A disclosing word
    is marked at each place outside an entity, in any document. Null texts are empty and have no spans. Repeated rows get equal results; other columns are ignored.
    """
    found = materialise(find_entities(docs), "entities")
    nearby = materialise(_nearby_terms(found), "nearby-terms")
    telling = disclosing_terms(docs, nearby).where(F.col("disclosure") >= GENERALISE_AT).groupBy("term").agg(F.max("disclosure").alias("disclosure"))
    marked = _marked_terms(docs, materialise(telling, "telling-terms"))

    def is_free(term: Column) -> Column:
        return reduce(and_, (~F.exists(kind, lambda m: (m["start"] < term["end"]) & (term["start"] < m["end"])) for kind in PATTERNS))

    plain = [F.transform(kind, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))).alias(kind) for kind in PATTERNS]
    none = F.array().cast("array<struct<start:bigint,end:bigint,disclosure:double>>")
    return found.join(marked, "doc_key", "left").select("doc_id", "doc_key", *plain, F.coalesce(F.filter("terms", is_free), none).alias("terms"))


def sanitise_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with entities and disclosing words replaced by their kind or removed.

    An entity becomes ``[email]``, ``[ip]``, ``[card]`` or ``[phone]``; a word becomes
    ``[term]``, or nothing from ``REMOVE_AT`` on. Of overlapping spans the first one counts.
    """
    found = find_disclosures(docs).dropDuplicates(["doc_key"]).drop("doc_id")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("doc_key", F.xxhash64("doc_id", "text"))
    marks = [F.transform(k, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(f"[{k}]").alias("mark"))) for k in PATTERNS]
    marks.append(F.transform("terms", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.when(m["disclosure"] >= REMOVE_AT, "").otherwise("[term]").alias("mark"))))

    def add(done: Column, m: Column) -> Column:
        piece = F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), (m["start"] - done["at"]).cast("int")), m["mark"])
        return F.when(m["start"] < done["at"], done).otherwise(F.struct(m["end"].alias("at"), piece.alias("text")))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(F.sort_array(F.concat(*marks)), begin, add, lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.char_length("text"))))
    return rows.join(found, "doc_key").select("doc_id", clean.alias("text"))
