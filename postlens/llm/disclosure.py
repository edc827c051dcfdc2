"""Remove personal data, and the words that give it away.

Patterns find the data itself: e-mail and IP addresses, card and phone numbers, and the
values of passwords and keys.  Each value but these last is a protected entity.  The corpus then tells how strongly a word discloses an
entity: their pointwise mutual information over whole documents, as a share of the
entity's own information, nears 1 when the word occurs only in documents that hold the
entity.  Whether a word gives an entity away in a document is judged by the other
documents, so a word that was seen once proves nothing in a corpus of any size.  Words at or above the threshold are generalised (digits masked) or removed
wherever they stand, also in documents without the entity, which they would reveal there.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.stored import row_key, run_folder, stored
from postlens.llm.tasks import map_values

KINDS = ("email", "ip", "card", "phone", "term", "secret")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive and anchored to whole digit runs, so that long runs cost linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Names of what is secret, and such a name with the value that it is given.
_SECRET_NAMES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "private_key")
_SECRET = re.compile(rf"""(?:{"|".join(_SECRET_NAMES)})["']?\s*[:=]\s*["']?([^\s"']{{16,}})""", re.IGNORECASE)
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM = re.compile(TERM)


@dataclass(frozen=True)
class Disclosure:
    """``threshold``: share of the entity's information.  ``smoothing``: how many further
    documents with the word are assumed, which hold the entity as often as any other; they
    keep few observations from counting as certainty."""

    threshold: float = 0.9
    smoothing: float = 0.5


# Rows and words that a join needs are first told by buckets of their hashes, so that what
# is broadcast stays bounded and little else is shuffled.
BUCKETS = 1 << 22
# Fewer buckets tell which words to count: a word too many costs one count, not all its rows.
COUNT_BUCKETS = 1 << 20


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _is_ip(found: str) -> bool:
    return all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in found.split(".")))


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()] if len(found) <= 37 else []
    if not 14 <= len(digits) <= 19:
        return False
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(found.count, "0123456789")) <= 15


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of personal data in code points, kinds as numbers of ``KINDS``."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern, valid in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(spans)


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the values of passwords, tokens and keys; they mix letters and digits."""
    lowered = text.lower()
    if not any(name in lowered for name in _SECRET_NAMES):
        return []
    found = (m for m in _SECRET.finditer(text) if re.search("[0-9]", m[1]) and re.search("[A-Za-z]", m[1]))
    return [(m.start(1), KINDS.index("secret"), m.end(1)) for m in found]


def _holdings(text: str | None) -> tuple:
    """The distinct entities of a text and, if it has any, its distinct words."""
    spans = personal_spans(text or "")
    entities = {xxhash.xxh3_64_intdigest(f"{kind}:{text[start:end].lower()}") >> 1 for start, kind, end in spans}
    return list(entities), list(set(_TERM.findall(text.lower()))) if entities else []


def _bucket(column: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets))


def words_among(words: DataFrame, terms: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The rows of ``words`` with a word of ``terms``, and few others: those in the same bucket."""
    some = F.broadcast(terms.select(_bucket("term", buckets).alias("_bucket")).distinct())
    return words.withColumn("_bucket", _bucket("term", buckets)).join(some, "_bucket", "left_semi").drop("_bucket")


def disclosing_terms(texts: DataFrame, rules: Disclosure) -> DataFrame | None:
    """``_row, terms`` for documents ``_row, _text`` with words that disclose an entity.

    None when no document holds an entity.
    """
    folder = run_folder(texts.sparkSession, "disclosure")
    seen = map_values(texts, "_text", {"entities": "array<long>", "terms": "array<string>"}, lambda: _holdings)
    seen = stored(seen.where(F.size("entities") > 0), folder, "seen")
    if seen.isEmpty():
        return None
    # Entities of the same documents have the same scores, so each set of documents counts once.
    holds = seen.select("_row", F.explode("entities").alias("entity"))
    low, high = F.pmod("_row", F.lit(1 << 31)), F.shiftrightunsigned("_row", 33)
    sets = holds.groupBy("entity").agg(F.count("*").alias("n"), F.sum(low).alias("low"), F.sum(high).alias("high"))
    # An entity of one document occurs together with no word twice.
    sets = holds.join(sets.where("n > 1"), "entity").select("_row", "n", "low", "high").distinct()
    pairs = seen.select("_row", "terms").join(sets, "_row").select("n", "low", "high", F.explode("terms").alias("term"))
    pairs = pairs.groupBy("n", "low", "high", "term").agg(F.count("*").alias("together")).where("together > 1")
    # The words of a set of documents differ only in how often they occur together.
    pairs = pairs.select("n", "together", "term").distinct()
    total = F.lit(float(texts.count()))

    def discloses(count: str) -> Column:
        """Whether a word of ``count`` documents discloses, judged without the document at hand, which holds both."""
        # PMI(entity; word) / information(entity) = 1 - log p(entity | word) / log p(entity)
        known = (F.col("together") - 1 + rules.smoothing * F.col("n") / total) / (F.col(count) - 1 + rules.smoothing)
        return 1 - F.log(known) / F.log(F.col("n") / total) >= rules.threshold

    held = seen.select("_row", F.explode("terms").alias("term"))
    inside = held.groupBy("term").agg(F.count("*").alias("held"))
    # A word occurs in all documents at least as often as in those with entities; if it is too
    # frequent there already, it need not be counted in the others.
    pairs = stored(pairs.where(F.col("n") < total).join(inside, "term").where(discloses("held")), folder, "pairs")
    words = texts.select("_row", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("_text"), F.lit(TERM), F.lit(0)))).alias("term"))
    counts = words_among(words, pairs, COUNT_BUCKETS).groupBy("term").count()
    strong = pairs.join(counts, "term").where(discloses("count"))
    strong = strong.select("term", (F.col("count") > F.col("held")).alias("outside")).distinct()
    strong = stored(strong, folder, "strong")
    # Only words that also stand in documents without any entity are looked for in all documents.
    outside = strong.where("outside").select("term")
    found = words_among(words, outside).join(outside, "term").select("_row", "term")
    found = found.unionByName(held.join(strong, "term").select("_row", "term"))
    return stored(found.groupBy("_row").agg(F.sort_array(F.collect_set("term")).alias("terms")), folder, "terms")


def _all_spans(text: str, terms: list[str] | None) -> tuple[list, list]:
    base = personal_spans(text)
    found = base + secret_spans(text)
    if terms:
        wanted = set(terms)
        more = [(m.start(), 4, m.end()) for m in _TERM.finditer(text) if m[0].lower() in wanted]
        found += [x for x in more if not any(s < x[2] and x[0] < e for s, _, e in found)]
    return base, sorted(found)


def _joined(spans: list) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _report(value: dict) -> tuple:
    base, spans = _all_spans(value["text"] or "", value["terms"])
    kinds = [kind for _, kind, _ in spans]
    digest = hashlib.sha256(_joined(base).encode()).hexdigest()
    return *(kinds.count(k) for k in range(len(KINDS))), digest, _joined(spans)


def _sanitised(value: dict) -> tuple:
    if value["text"] is None:
        return (None,)
    text, parts, done = value["text"], [], 0
    for start, kind, end in _all_spans(text, value["terms"])[1]:
        if start >= done:
            found = text[start:end]
            general = re.sub(r"[0-9]", "#", found) if kind == 4 else ""
            parts += [text[done:start], general if general != found and general else f"[{KINDS[kind]}]"]
        done = max(done, end)
    return ("".join(parts) + text[done:],)


def _with_terms(docs: DataFrame, id_col: str, text_col: str, rules: Disclosure) -> DataFrame:
    """The documents with ``_value``: their text and the words to treat in it."""
    keyed = docs.withColumn("_row", row_key(id_col, text_col))
    terms = disclosing_terms(keyed.select("_row", F.col(text_col).alias("_text")), rules)
    none = F.lit(None).cast("array<string>")
    if terms is None:
        keyed = keyed.withColumn("_terms", none)
    else:
        some = F.broadcast(terms.select(_bucket("_row").alias("_bucket")).distinct())
        keyed = keyed.withColumn("_bucket", _bucket("_row"))
        treated = keyed.join(some, "_bucket", "left_semi").join(terms.withColumnRenamed("terms", "_terms"), "_row", "left")
        keyed = treated.unionByName(keyed.join(some, "_bucket", "left_anti").withColumn("_terms", none)).drop("_bucket")
    return keyed.withColumn("_value", F.struct(F.col(text_col).alias("text"), F.col("_terms").alias("terms"))).drop("_row", "_terms")


def find_personal_data(docs: DataFrame, rules: Disclosure = Disclosure(), *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts by kind, a digest of the pattern matches, and all spans.

    Spans are ``kind:start:end`` in code points, by start and then kind.  A null text is
    empty; repeated rows give repeated results, an empty table gives none, and other columns
    are not read.
    """
    results = {"n_email": "long", "n_ip": "long", "n_card": "long", "n_phone": "long", "n_term": "long", "n_secret": "long", "base_sha256": "string", "spans": "string"}
    found = _with_terms(docs.select(id_col, text_col), id_col, text_col, rules).select(id_col, "_value")
    return map_values(found, "_value", results, lambda: _report)


def sanitise(docs: DataFrame, rules: Disclosure = Disclosure(), *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, with personal data and disclosing words replaced."""
    found = map_values(_with_terms(docs, id_col, text_col, rules).drop(text_col), "_value", {text_col: "string"}, lambda: _sanitised)
    return found.select(*docs.columns)
