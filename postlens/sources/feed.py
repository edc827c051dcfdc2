"""Lines of the live feed and of lookup responses, parsed into posts.

Each line is parsed once with ``from_json`` against the declared post schema; the
JSON text never leaves the JVM.  All functions work on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sources.tables import POST, POST_FIELDS, point_lat, point_lon

# Declared schema of a lookup response: the post fields and the label some lists carry.
RESPONSE = T.StructType(
    [
        *POST.fields,
        T.StructField("label", T.IntegerType()),
    ]
)
# Fields kept from a lookup response, in the order the labelled corpus stores them.
KEPT_FIELDS = [
    "id", "text", "label", "created_at", "truncated", "user", "geo",
    "coordinates", "retweet_count", "favorite_count", "lang",
]
# The notice that an author deleted a post.
DELETION = T.StructType(
    [T.StructField("delete", T.StructType([T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))]))]
)
# Read JSON as written by the standard: no single quotes, no NaN or Infinity.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The white space JSON allows around a document.
_JSON_SPACE = " \t\n\r"


def _as_parsed(schema: T.StructType) -> T.StructType:
    """The schema to parse with: top-level string fields become variants, so their JSON
    type can be checked (nested strings are read as Spark reads them)."""
    fields = [
        T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
        for f in schema.fields
    ]
    return T.StructType(fields)


def _typed(raw, schema: T.StructType):
    """The parsed object with the declared types: a string only from a JSON string."""

    def field(f):
        value = raw[f.name]
        if isinstance(f.dataType, T.StringType):
            value = F.when(F.schema_of_variant(value) == F.lit("STRING"), value.cast("string"))
        return value.alias(f.name)

    return F.when(raw.isNotNull(), F.struct(*[field(f) for f in schema.fields]))


def _is_object(value) -> F.Column:
    """The line is shaped as one JSON object, optionally padded with JSON white space."""
    trimmed = F.trim(value, F.lit(_JSON_SPACE))
    return trimmed.startswith("{") & trimmed.endswith("}")


def _only_objects(value, schema: T.DataType):
    """The line parsed as one JSON object, in an array; null when anything else stands beside it.

    Read as the only element of an array, since the parser stops after a first object.
    """
    wrapped = F.concat(F.lit("["), value, F.lit("]"))
    parsed = F.when(_is_object(value), F.from_json(wrapped, T.ArrayType(schema), _STRICT_JSON))
    # Filtered rather than tested, which would parse the line once more.
    return F.get(F.filter(F.array(parsed), lambda objects: F.size(objects) == 1), 0)


def _only_object(value, schema: T.DataType):
    """The line parsed as one JSON object; null when it is anything else."""
    return F.get(_only_objects(value, schema), 0)


def with_post(lines: DataFrame, value_col: str = "value", schema: T.StructType = POST) -> DataFrame:
    """Add a ``post`` struct parsed from the JSON line (null when the line is not an object).

    Fields of the wrong JSON type are null: a number is not read as text.
    """
    value = F.col(value_col)
    # Exploded, so that no condition on the post moves below the parser and parses the line again.
    raw = lines.select("*", F.explode_outer(_only_objects(value, _as_parsed(schema))).alias("_raw_post"))
    return raw.withColumn("post", _typed(F.col("_raw_post"), schema)).drop("_raw_post")


def post_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that hold a post: a JSON object whose ``text`` is a non-null string."""
    return with_post(lines, value_col).where(F.col("post.text").isNotNull())


def parse_posts(lines: DataFrame) -> DataFrame:
    """Typed posts from raw feed lines: seq, received_at, id, text, lang, created_at, user_id, lon, lat."""
    p = F.col("post")
    return post_lines(lines).select(
        "seq",
        "received_at",
        p["id"].alias("id"),
        p["text"].alias("text"),
        p["lang"].alias("lang"),
        p["created_at"].alias("created_at"),
        p["user"]["id"].alias("user_id"),
        point_lon(p["coordinates"]).alias("lon"),
        point_lat(p["coordinates"]).alias("lat"),
    )


def scan_json_posts(lines: DataFrame) -> DataFrame:
    """Each JSON-lines post: seq, id, text (escapes resolved, white space kept)."""
    return post_lines(lines).select("seq", F.col("post.id").alias("id"), F.col("post.text").alias("text"))


def geo_messages(lines: DataFrame) -> DataFrame:
    """Posts that carry a coordinates object, as ``seq, text, lon, lat``."""
    p = F.col("post")
    return (
        post_lines(lines)
        .where(p["coordinates"].isNotNull())
        .select(
            "seq",
            p["text"].alias("text"),
            point_lon(p["coordinates"]).alias("lon"),
            point_lat(p["coordinates"]).alias("lat"),
        )
    )


def geo_message_json(messages: DataFrame) -> DataFrame:
    """The ``{text, coordinates}`` message of each geo post as one JSON line in ``value``."""
    point = F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates"))
    return messages.select(
        "seq", F.to_json(F.struct("text", F.when(F.col("lon").isNotNull(), point).alias("coordinates"))).alias("value")
    )


def geotagged_post_lines(lines: DataFrame) -> DataFrame:
    """Post lines whose coordinates hold exactly two numbers: seq, id, text, lang, lon, lat."""
    p = F.col("post")
    return (
        post_lines(lines)
        .select(
            "seq",
            p["id"].alias("id"),
            p["text"].alias("text"),
            p["lang"].alias("lang"),
            point_lon(p["coordinates"]).alias("lon"),
            point_lat(p["coordinates"]).alias("lat"),
        )
        .where(F.col("lon").isNotNull())
    )


def responses(lines: DataFrame) -> DataFrame:
    """Lines that parse as a JSON object, with their top-level keys in ``keys``.

    The object is read with the same strict rules as posts (a map of raw values, so
    nested content is checked but not typed).
    """
    value = F.col("value")
    keys = F.map_keys(_only_object(value, T.MapType(T.StringType(), T.StringType())))
    return lines.withColumn("keys", keys).where(F.col("keys").isNotNull())


def filter_available(lines: DataFrame) -> DataFrame:
    """Responses that hold a post: no top-level key starts with ``er`` (such as ``errors``)."""
    reported = F.exists(F.col("keys"), lambda k: k.startswith("er"))
    return responses(lines).where(~reported).drop("keys")


def project_post_fields(lines: DataFrame) -> DataFrame:
    """The eleven wanted fields of each available response, in fixed order; absent ones null."""
    available = with_post(filter_available(lines), schema=RESPONSE)
    return available.select("seq", *[F.col("post")[c].alias(c) for c in KEPT_FIELDS])


def deleted_ids(lines: DataFrame) -> DataFrame:
    """Ids of the posts that the feed says their authors deleted, each once: ``id``."""
    notice = _only_object(F.col("value"), DELETION)
    return lines.select(notice["delete"]["status"]["id"].alias("id")).where(F.col("id").isNotNull()).distinct()


def refreshed_archive(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """The newest copy of each post from the archive and the feed, without deleted posts.

    A feed copy counts as fetched when it was received.  Of copies fetched at the same
    time a feed copy wins over an archived one, and the later line over the earlier.  A
    deletion holds wherever it stands in the feed, so a second refresh changes nothing.
    """
    p, fetched = F.col("post"), archive.schema["fetched_at"].dataType
    received = post_lines(lines).where(p["id"].isNotNull()).select(
        *[p[c].alias(c) for c in POST_FIELDS], F.col("received_at").cast(fetched).alias("fetched_at"), "seq"
    )
    copies = archive.select(*POST_FIELDS, "fetched_at", F.lit(None).cast("long").alias("seq")).unionByName(received)
    values = [c for c in [*POST_FIELDS, "fetched_at"] if c != "id"]
    newest = copies.groupBy("id").agg(F.max_by(F.struct(*values), F.struct("fetched_at", "seq")).alias("newest"))
    return newest.join(deleted_ids(lines), "id", "left_anti").select("id", "newest.*")


def preview_posts(lines: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` valid posts by id, then seq."""
    posts = scan_json_posts(lines).where(F.col("id").isNotNull())
    return posts.orderBy("id", "seq").limit(n)
