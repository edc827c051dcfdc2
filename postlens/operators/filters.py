"""Feed filters: language, location box and tracked term, alone or as subscriptions.

A subscription is language AND (inside its box OR containing its tracked term), of the
conditions it defines; with neither box nor term it filters on language alone.
Stored subscriptions are few and small; they are compiled into one projection that
tags each post with the ids of the subscriptions it satisfies, so posts are scanned
once and never joined pairwise with subscriptions.  Very long subscription lists are
compiled in bounded chunks, each one more pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from postlens.functions.geo import in_box
from postlens.sources.tables import WIDE_BOX

SUBSCRIPTIONS_PER_PASS = 512


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose ``lang`` equals ``lang`` exactly; null never matches."""
    return posts.where(F.col("lang") == F.lit(lang))


def filter_bbox(posts: DataFrame, box: tuple[float, float, float, float] = WIDE_BOX) -> DataFrame:
    """Geotagged posts (``lon``, ``lat``) inside ``(west, south, east, north)``, edges included."""
    return posts.where(in_box(F.col("lon"), F.col("lat"), *box))


def feed_flags(lang: str = "en", box=WIDE_BOX, term: str = "#") -> dict[str, Column]:
    lang_ok = F.coalesce(F.col("lang") == F.lit(lang), F.lit(False))
    inside = in_box(F.col("lon"), F.col("lat"), *box)
    has_term = F.coalesce(F.col("text").contains(F.lit(term)), F.lit(False))
    return {"lang_ok": lang_ok, "in_box": inside, "has_term": has_term}


def filter_feed(posts: DataFrame, lang: str = "en", box=WIDE_BOX, term: str = "#") -> DataFrame:
    """The whole subscription: ``lang`` and (inside ``box`` or containing ``term``).

    Adds the flags ``in_box`` and ``has_term``.
    """
    f = feed_flags(lang, box, term)
    flagged = posts.withColumn("in_box", f["in_box"]).withColumn("has_term", f["has_term"])
    return flagged.where(f["lang_ok"] & (F.col("in_box") | F.col("has_term")))


def subscription_condition(sub: Row | dict) -> Column:
    """The filter of one stored subscription over ``lang``, ``text``, ``lon``, ``lat``."""
    sub = sub.asDict() if isinstance(sub, Row) else sub
    lang_ok = F.lit(True) if sub.get("lang") is None else F.coalesce(F.col("lang") == F.lit(sub["lang"]), F.lit(False))
    bounds = [sub.get(b) for b in ("west", "south", "east", "north")]
    conditions = []
    if all(b is not None for b in bounds):
        conditions.append(in_box(F.col("lon"), F.col("lat"), *bounds))
    if sub.get("track") is not None:
        conditions.append(F.coalesce(F.col("text").contains(F.lit(sub["track"])), F.lit(False)))
    matched = reduce(lambda a, b: a | b, conditions) if conditions else F.lit(True)
    return lang_ok & matched


def subscription_matches(subscriptions: DataFrame, posts: DataFrame, key: str = "id") -> DataFrame:
    """``sub_id, key`` for every (subscription, post) the subscription would deliver."""
    subs = [r.asDict() for r in subscriptions.orderBy("sub_id").collect()]
    out = None
    for start in range(0, len(subs), SUBSCRIPTIONS_PER_PASS):
        chunk = subs[start:start + SUBSCRIPTIONS_PER_PASS]
        tags = F.array(*[F.when(subscription_condition(s), F.lit(s["sub_id"]).cast("long")) for s in chunk])
        part = posts.select(F.explode(F.array_compact(tags)).alias("sub_id"), key)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return posts.select(F.lit(None).cast("long").alias("sub_id"), key).limit(0)
    return out
