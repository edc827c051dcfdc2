"""SQL (DuckDB dialect) stating what some jobs return, for tests.

Tables are views named after the tables.  Each constant computes one job's result
from the raw tables; the tests compare the Spark jobs with them.
"""

# The current archive (latest copy of each post) and its geotagged posts.
_CURRENT = """
WITH current_posts AS (
    SELECT * FROM post_archive WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), located AS (
    SELECT *,
        CASE WHEN len(coordinates.coordinates) = 2 AND coordinates.coordinates[1] IS NOT NULL
                  AND coordinates.coordinates[2] IS NOT NULL THEN coordinates.coordinates[1] END AS lon,
        CASE WHEN len(coordinates.coordinates) = 2 AND coordinates.coordinates[1] IS NOT NULL
                  AND coordinates.coordinates[2] IS NOT NULL THEN coordinates.coordinates[2] END AS lat
    FROM current_posts
)
"""

POSTS_IN_LANGUAGE_SQL = _CURRENT + "SELECT id, lang FROM located WHERE lang = 'en'"

POSTS_IN_WIDE_BOX_SQL = _CURRENT + """
SELECT id, lon, lat FROM located
WHERE lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50
"""

FEED_SUBSCRIPTION_SQL = _CURRENT + """
SELECT id,
       coalesce(lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50, false) AS in_box,
       coalesce(contains(text, '#'), false) AS has_term
FROM located
WHERE lang = 'en' AND (coalesce(lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50, false)
                       OR coalesce(contains(text, '#'), false))
"""

SUBSCRIPTION_DELIVERIES_SQL = _CURRENT + """
SELECT s.sub_id, p.id
FROM subscriptions s, located p
WHERE (s.lang IS NULL OR coalesce(p.lang = s.lang, false))
  AND (
    (s.west IS NULL OR s.south IS NULL OR s.east IS NULL OR s.north IS NULL) AND s.track IS NULL
    OR (s.west IS NOT NULL AND s.south IS NOT NULL AND s.east IS NOT NULL AND s.north IS NOT NULL
        AND coalesce(p.lon BETWEEN s.west AND s.east AND p.lat BETWEEN s.south AND s.north, false))
    OR (s.track IS NOT NULL AND coalesce(contains(p.text, s.track), false))
  )
"""

HYDRATED_LABELS_SQL = _CURRENT + """
SELECT l.id, CAST(l.label AS INTEGER) AS label, l.list_name, p.text, p.lang, p."user".id AS user_id
FROM label_list l JOIN current_posts p ON l.id = p.id
WHERE l.label IN (0, 1)
"""

STACKED_CORPORA_SQL = """
SELECT t.row_no, t.corpus, t.text
FROM topic_corpora t
JOIN (VALUES ('politics'), ('products'), ('products'), ('weather')) AS listed(name) ON t.corpus = listed.name
"""

_TOKENS = _CURRENT + r"""
, tokens AS (
    SELECT id, list_filter(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]'), lambda x: x <> '') AS tokens
    FROM current_posts WHERE text IS NOT NULL
)
"""

WHITESPACE_TOKENS_SQL = _TOKENS + "SELECT id, tokens FROM tokens"

_STOP_LIST = (
    "['i','me','my','myself','we','our','ours','ourselves','you','your','yours','yourself','yourselves','he',"
    "'him','his','himself','she','her','hers','herself','it','its','itself','they','them','their','theirs',"
    "'themselves','what','which','who','whom','this','that','these','those','am','is','are','was','were','be',"
    "'been','being','have','has','had','having','do','does','did','doing','a','an','the','and','but','if','or',"
    "'because','as','until','while','of','at','by','for','with','about','against','between','into','through',"
    "'during','before','after','above','below','to','from','up','down','in','out','on','off','over','under',"
    "'again','further','then','once','here','there','when','where','why','how','all','any','both','each','few',"
    "'more','most','other','some','such','no','nor','not','only','own','same','so','than','too','very','s','t',"
    "'can','will','just','don','should','now','i''ll','you''ll','he''ll','she''ll','we''ll','they''ll','i''d',"
    "'you''d','he''d','she''d','we''d','they''d','i''m','you''re','he''s','she''s','it''s','we''re','they''re',"
    "'i''ve','we''ve','you''ve','they''ve','isn''t','aren''t','wasn''t','weren''t','haven''t','hasn''t',"
    "'hadn''t','don''t','doesn''t','didn''t','won''t','wouldn''t','shan''t','shouldn''t','mustn''t','can''t',"
    "'couldn''t','cannot','could','here''s','how''s','let''s','ought','that''s','there''s','what''s','when''s',"
    "'where''s','who''s','why''s','would']"
)

_FILTERED = _TOKENS + f"""
, filtered AS (
    SELECT id, list_filter(tokens, lambda x: NOT list_contains({_STOP_LIST}, lower(x))) AS tokens FROM tokens
), tf AS (
    SELECT id, term, count(*) AS count
    FROM (SELECT id, unnest(tokens) AS term FROM filtered)
    GROUP BY id, term
), df AS (
    SELECT term, count(*) AS df,
           ln(((SELECT count(*) FROM tokens) + 1.0) / (count(*) + 1.0)) AS idf
    FROM tf GROUP BY term
)
"""

WITHOUT_STOP_WORDS_SQL = _FILTERED + "SELECT id, tokens FROM filtered"

TERM_COUNTS_SQL = _FILTERED + "SELECT id, term, count FROM tf"

DOCUMENT_FREQUENCIES_SQL = _FILTERED + "SELECT term, df, idf FROM df"

TERM_WEIGHTS_SQL = _FILTERED + "SELECT tf.id, tf.term, tf.count, tf.count * df.idf AS weight FROM tf JOIN df USING (term)"

HANDLES_REMOVED_SQL = _CURRENT + r"""
SELECT id, regexp_replace(text, '(^|[^A-Za-z0-9_@])@[A-Za-z0-9_]{1,15}', '\1 ', 'g') AS value
FROM current_posts WHERE text IS NOT NULL
"""

NORMALIZED_TEXT_SQL = _CURRENT + r"""
SELECT id, trim(regexp_replace(lower(text), '[\t\n\x0B\f\r \x{85}\p{Z}]+', ' ', 'g')) AS value
FROM current_posts WHERE text IS NOT NULL
"""

FIRST_FEED_POSTS_SQL = """
WITH parsed AS (
    SELECT seq, try_cast(value AS JSON) AS j FROM feed_lines
)
SELECT seq, CAST(j->>'$.id' AS BIGINT) AS id, j->>'$.text' AS text
FROM parsed
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
ORDER BY id, seq
LIMIT 20
"""

AVAILABLE_RESPONSES_SQL = """
WITH parsed AS (SELECT seq, try_cast(value AS JSON) AS j FROM feed_lines)
SELECT seq FROM parsed
WHERE json_type(j) = 'OBJECT' AND NOT list_bool_or([starts_with(k, 'er') FOR k IN json_keys(j)])
"""

_FEED_POSTS = """
WITH parsed AS (
    SELECT seq, received_at, try_cast(value AS JSON) AS j FROM feed_lines
), posts AS (
    SELECT seq, received_at, j FROM parsed
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'
), typed AS (
    SELECT seq, received_at,
        CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.id' AS BIGINT) END AS id,
        j->>'$.text' AS text,
        CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN j->>'$.lang' END AS lang,
        CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN j->>'$.created_at' END AS created_at,
        CASE WHEN json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.user.id' AS BIGINT) END
            AS user_id,
        json_type(j, '$.coordinates') AS coordinates_type,
        CASE WHEN json_type(j, '$.coordinates.coordinates') = 'ARRAY'
                  AND json_array_length(j, '$.coordinates.coordinates') = 2
                  AND json_type(j, '$.coordinates.coordinates[0]') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  AND json_type(j, '$.coordinates.coordinates[1]') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
             THEN true ELSE false END AS has_point,
        CAST(j->>'$.coordinates.coordinates[0]' AS DOUBLE) AS lon_value,
        CAST(j->>'$.coordinates.coordinates[1]' AS DOUBLE) AS lat_value
    FROM posts
)
"""

FEED_POST_IDS_SQL = _FEED_POSTS + "SELECT seq, id, text FROM typed"

FEED_POSTS_SQL = _FEED_POSTS + """
SELECT seq, CAST(received_at AS TIMESTAMP) AS received_at, id, text, lang, created_at, user_id,
       CASE WHEN has_point THEN lon_value END AS lon, CASE WHEN has_point THEN lat_value END AS lat
FROM typed
"""

GEO_MESSAGES_SQL = _FEED_POSTS + """
SELECT seq, text, CASE WHEN has_point THEN lon_value END AS lon, CASE WHEN has_point THEN lat_value END AS lat
FROM typed
WHERE coordinates_type IS NOT NULL AND coordinates_type <> 'NULL'
"""
